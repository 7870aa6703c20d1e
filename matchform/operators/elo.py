"""Elo ratings, updated one match week at a time.

Each week's ratings depend on the previous week's, and inter-league games connect all teams, so
weeks must be processed sequentially. Games are written once, partitioned by week. Each iteration
joins one week's games to the current ratings, salting skewed team keys, and writes the next
week's ratings. Finally, all rating partitions are read together and joined back to the games.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    explode,
    lit,
    signum,
    stack,
    zeroifnull,
)

from matchform.functions.games import home_margin
from matchform.operators.salting import (
    SALT,
    SALTS,
    explode_salts,
    find_skewed_keys,
    with_salt_per_key,
    with_salt_count,
)
from matchform.schemas import to_ddl
from matchform.sources.folders import COMPRESSION, join_path
from matchform.sources.literal import create_literal_dataframe
from matchform.sources.scratch import create_scratch_folder, stage, stage_result

_CALENDAR_SCHEMA = {"season": "int", "week": "int", "step": "int"}
# Games are stored from the home team's perspective.
_TEAM_COLUMN_BY_SIDE = {"home": "team_id", "away": "opponent_team"}
_GAME_SCHEMA = {
    "game_id": "string",
    "result": "double",
    **dict.fromkeys(_TEAM_COLUMN_BY_SIDE.values(), "string"),
    **{team_col + SALT: "bigint" for team_col in _TEAM_COLUMN_BY_SIDE.values()},
}
_RATING_SCHEMA = {"team_id": "string", "rating": "double", SALTS: "bigint"}


@dataclass(frozen=True)
class EloConfig:
    """Elo parameters. ``scale`` is the rating difference that gives 10:1 odds of winning."""

    initial_rating: float = 1500.0
    k_factor: float = 20.0
    scale: float = 400.0

    def expected_home(self) -> Column:
        return 1 / (
            1 + F.pow(10, (col("away_rating") - col("home_rating")) / self.scale)
        )


STANDARD_ELO = EloConfig()


def elo_ratings(games: DataFrame, config: EloConfig = STANDARD_ELO) -> DataFrame:
    """Return both teams' start-of-week ratings and the expected home result for each game.

    A team's rating is updated by the mean of its per-game changes that week, so a pooled team
    code with many games has the same maximum update as any other team. Ratings never reset.
    """
    return stage_result(
        games.sparkSession, lambda: _compute_weekly_ratings(games, config)
    )


def _compute_weekly_ratings(games: DataFrame, config: EloConfig) -> DataFrame:
    spark = games.sparkSession
    games_folder = create_scratch_folder(spark)
    ratings_folder = create_scratch_folder(spark)
    weeks = sorted(games.select("season", "week").distinct().collect())
    games = _games_by_step(games, weeks)

    sides = games.select(
        "step", explode(array(*_TEAM_COLUMN_BY_SIDE.values())).alias("team_id")
    )
    skewed_keys = stage(find_skewed_keys(sides, ["team_id"], within="step"))
    teams = with_salt_count(
        sides.select("team_id").distinct(), skewed_keys, ["team_id"]
    )
    teams = teams.withColumn("rating", lit(float(config.initial_rating)))
    teams.write.parquet(join_path(ratings_folder, "step=0"))
    salted_games = with_salt_per_key(
        games, skewed_keys, list(_TEAM_COLUMN_BY_SIDE.values()), spread_by=["game_id"]
    )
    salted_games.hint("rebalance", "step").write.parquet(
        games_folder, mode="append", partitionBy="step", compression=COMPRESSION
    )

    games_reader = spark.read.schema(to_ddl(_GAME_SCHEMA))
    ratings_reader = spark.read.schema(to_ddl(_RATING_SCHEMA))
    home_change = config.k_factor * (col("result") - config.expected_home())
    changes = stack(
        lit(2),
        _TEAM_COLUMN_BY_SIDE["home"],
        home_change,
        _TEAM_COLUMN_BY_SIDE["away"],
        -home_change,
    )
    updated_rating = (F.max("rating") + zeroifnull(avg("change"))).alias("rating")
    for step in range(len(weeks) - 1):
        ratings = ratings_reader.parquet(join_path(ratings_folder, f"step={step}"))
        rated_games = _join_ratings(
            games_reader.parquet(join_path(games_folder, f"step={step}")), ratings
        )
        (
            rated_games.select(changes.alias("team_id", "change"))
            .unionByName(ratings, allowMissingColumns=True)
            .groupBy("team_id")
            .agg(updated_rating, F.max(SALTS).alias(SALTS))
            .write.parquet(
                join_path(ratings_folder, f"step={step + 1}"), compression=COMPRESSION
            )
        )

    all_games = spark.read.schema(to_ddl({**_GAME_SCHEMA, "step": "int"})).parquet(
        games_folder
    )
    all_ratings = spark.read.schema(to_ddl({**_RATING_SCHEMA, "step": "int"})).parquet(
        ratings_folder
    )
    return _join_ratings(all_games, all_ratings, "step").select(
        "game_id",
        "home_rating",
        "away_rating",
        config.expected_home().alias("expected_home"),
    )


def _games_by_step(games: DataFrame, weeks: list[tuple[int, int]]) -> DataFrame:
    """Return each game with its teams, the home ``result`` and its week index as ``step``."""
    calendar_rows = [(*week, step) for step, week in enumerate(weeks)]
    # Safe to broadcast: the calendar has one row per week regardless of the number of games.
    calendar = create_literal_dataframe(
        games.sparkSession, _CALENDAR_SCHEMA, calendar_rows
    )
    team_cols = (
        col(f"{side}_team").alias(team_col)
        for side, team_col in _TEAM_COLUMN_BY_SIDE.items()
    )
    result = ((signum(home_margin()) + 1) / 2).alias("result")
    games_with_step = games.join(broadcast(calendar), ["season", "week"])
    return games_with_step.select("step", "game_id", *team_cols, result)


def _join_ratings(games: DataFrame, ratings: DataFrame, *keys: str) -> DataFrame:
    """Add both teams' ratings to each game."""
    # Force a sort-merge join: each week looks small enough to broadcast, but across all weeks
    # that would broadcast the entire table.
    salted_ratings = (
        explode_salts(ratings).select(*keys, "team_id", SALT, "rating").hint("merge")
    )
    for side, team_col in _TEAM_COLUMN_BY_SIDE.items():
        join_keys = [*keys, team_col, team_col + SALT]
        games = games.join(salted_ratings.toDF(*join_keys, f"{side}_rating"), join_keys)
    return games
