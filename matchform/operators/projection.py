"""Season projections from results to date and forecasts of the remaining games.

Expected wins are sums of probabilities. Division winners depend on head-to-head games, so they are
estimated by Monte Carlo simulation. Each random draw is a hash of the game and trial number. Both
teams therefore get the same outcome without a join, regardless of retries or partitioning.
"""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from matchform.operators.history import own_value, stack_sides, explode_sides
from matchform.operators.salting import (
    SALT,
    SALTS,
    explode_salts,
    find_skewed_keys,
    salted_join,
    with_salt_count,
)
from matchform.sources.scratch import stage

# Each trial in a batch is a column. Batches are small enough for Spark to compile into one loop.
_TRIALS_PER_BATCH = 32
_RANDOM_DRAW_RANGE = 1 << 32


def project_season(
    games: DataFrame,
    forecasts: DataFrame,
    teams: DataFrame,
    trials: int = 4_096,
    seed: int = 42,
) -> DataFrame:
    """Return each team's wins, remaining games, expected final wins and division win probability.

    ``games`` holds the season's results, and ``forecasts`` its remaining games with the home win
    ``probability``. Teams tied for first place share the title equally. The division win
    probability is null for a team with no division, and its standard error is at most
    ``0.5 / sqrt(trials)``.
    """
    is_home = col("is_home") == 1
    remaining_games = explode_sides(forecasts).select(
        own_value("team").alias("team_id"),
        xxhash64(lit(seed), "game_id").alias("game"),
        "is_home",
        "probability",
    )
    current_wins = (
        stack_sides(games).groupBy("team_id").agg(F.sum("win").alias("wins_n"))
    )
    sim_inputs = stage(
        remaining_games.unionByName(current_wins, allowMissingColumns=True).fillna(
            {"wins_n": 0}
        )
    )
    divisions = teams.select("team_id", "team_division")
    sim_inputs = stage(
        salted_join(sim_inputs, divisions, ["team_id"], ["game"], "left")
    )

    win_prob = zeroifnull(
        when(is_home, col("probability")).otherwise(1 - col("probability"))
    )
    # Use decimals so that the sum does not depend on row order.
    expected_wins = (col("wins_n") + win_prob).cast("decimal(28, 12)")
    projections = sim_inputs.groupBy("team_id", "team_division").agg(
        F.sum("wins_n").alias("wins_n"),
        count("game").alias("remaining_n"),
        F.sum(expected_wins).cast("double").alias("expected_wins"),
    )
    division_win_rates = _simulate_division_win_rates(
        sim_inputs.dropna(subset="team_division"), trials
    )
    division_win_prob = when(
        col("team_division").isNotNull(), zeroifnull("division_win_prob")
    )
    return projections.join(division_win_rates, "team_id", "left").withColumn(
        "division_win_prob", division_win_prob
    )


def _simulate_division_win_rates(sim_inputs: DataFrame, trials: int) -> DataFrame:
    """Return each team's division win rate across the trials, omitting teams that never win."""
    batch_keys = ["team_division", SALT, "batch"]
    offsets = range(_TRIALS_PER_BATCH)
    win_totals = []
    for offset in offsets:
        draw = xxhash64("game", col("batch") + offset).bitwiseAND(
            _RANDOM_DRAW_RANGE - 1
        )
        is_win = (draw < col("probability") * _RANDOM_DRAW_RANGE).eqNullSafe(
            col("is_home") == 1
        )
        simulated_win = (col("is_home").isNotNull() & is_win).cast("bigint")
        win_totals.append(F.sum(col("wins_n") + simulated_win).alias(f"wins_{offset}"))
    standings = (
        _explode_trial_batches(sim_inputs, trials)
        .groupBy(*batch_keys, "team_id")
        .agg(*win_totals)
    )

    division_window = Window.partitionBy(*batch_keys)
    leader_flags = (
        col(f"wins_{offset}") == F.max(f"wins_{offset}").over(division_window)
        for offset in offsets
    )
    with_leader_flags = standings.select(
        *batch_keys, "team_id", array(*leader_flags).alias("leads")
    )
    leader_flags = (col("leads")[offset] for offset in offsets)
    leader_counts = array(
        *(when(flag, count_if(flag).over(division_window)) for flag in leader_flags)
    )
    title_share = (1 / col("leaders_n")).cast("decimal(25, 24)") * col("count").cast(
        "int"
    )
    return (
        with_leader_flags.withColumn("leaders", leader_counts)
        .select("team_id", "batch", posexplode("leaders").alias("offset", "leaders_n"))
        .filter(col("leaders_n").isNotNull() & (col("batch") + col("offset") < trials))
        .groupBy("team_id", "leaders_n")
        .count()
        .groupBy("team_id")
        .agg((F.sum(title_share).cast("double") / trials).alias("division_win_prob"))
    )


def _explode_trial_batches(sim_inputs: DataFrame, trials: int) -> DataFrame:
    """Replicate each row once per ``batch`` of trials, exploding the batches after the shuffle.

    Each division goes to one task, unless it is skewed and salting spreads its batches over several.
    """
    division_keys = ["team_division"]
    batches_n = ceil(trials / _TRIALS_PER_BATCH)
    salt_count = least(SALTS, lit(batches_n)).cast("int")
    salted = with_salt_count(
        sim_inputs, find_skewed_keys(sim_inputs, division_keys), division_keys
    )
    salted = salted.withColumns(
        {SALTS: salt_count, "stride": salt_count * _TRIALS_PER_BATCH}
    )
    batch_starts = sequence(col(SALT) * _TRIALS_PER_BATCH, lit(trials - 1), "stride")
    partitions = int(sim_inputs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = explode_salts(salted).repartition(partitions, *division_keys, SALT)
    return repartitioned.withColumn("batch", explode(batch_starts))
