"""Team histories and pregame form features.

A history contains a team's games in ``game_order`` and spans seasons. A game's features use
only preceding rows, so no score leaks into the features of the same or an earlier game. A tie
counts as a loss for both sides.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lead,
    least,
    lit,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from matchform.functions.form import (
    RECENT_GAMES,
    margin_per_game,
    per_game,
    rest_days,
    win_rate,
)
from matchform.functions.games import compact_for_shuffle, game_id, game_order, win_flag
from matchform.operators.lookback import Lag, RollingTotal, RunningTotal, look_back
from matchform.operators.per_key import last_per_key
from matchform.schemas import FORM, SIDE, TEAM_GAMES
from matchform.sources.scratch import stage

# Maps each rolling total over a team's recent games to the column it sums.
RECENT_TOTALS = {
    "recent_wins": "win",
    "recent_points_for": "points_for",
    "recent_points_against": "points_against",
}


def explode_sides(games: DataFrame) -> DataFrame:
    """Explode each row into a home row (``is_home`` = 1) and an away row (``is_home`` = 0)."""
    return games.withColumn("is_home", explode(lit([1, 0])))


def own_value(name: str) -> Column:
    """Return ``home_<name>`` for home rows and ``away_<name>`` for away rows."""
    return when(col("is_home") == 1, col(f"home_{name}")).otherwise(col(f"away_{name}"))


def opponent_value(name: str) -> Column:
    """Return ``away_<name>`` for home rows and ``home_<name>`` for away rows."""
    return when(col("is_home") == 1, col(f"away_{name}")).otherwise(col(f"home_{name}"))


def stack_sides(games: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Unpivot each game into one row per team (a "side") in a single scan."""
    sides = explode_sides(games).withColumns(
        {
            "team_id": own_value("team"),
            "opponent_team": opponent_value("team"),
            "points_for": own_value("score"),
            "points_against": opponent_value("score"),
        }
    )
    return sides.withColumn("win", win_flag("points_for", "points_against")).select(
        *SIDE, *keep
    )


def career_increments() -> dict[str, Column]:
    """Return the per-game increment for each of a team's running totals."""
    return {
        "games_played_before": lit(1),
        "cum_wins_before": col("win"),
        "cum_points_for_before": col("points_for"),
        "cum_points_against_before": col("points_against"),
    }


def career_form(prefix: str = "") -> dict[str, Column]:
    """Derive form features from the career totals, using ``prefix`` on input and output names."""
    games, wins, scored, allowed = (col(prefix + name) for name in career_increments())
    return {
        f"{prefix}cum_losses_before": games - wins,
        f"{prefix}pregame_win_pct": win_rate(wins, games),
        f"{prefix}pregame_points_for_pg": per_game(scored, games),
        f"{prefix}pregame_points_against_pg": per_game(allowed, games),
        f"{prefix}pregame_point_diff_pg": margin_per_game(scored, allowed, games),
    }


def form_from_totals() -> dict[str, Column]:
    """Derive the remaining form features from a team's pregame totals.

    Requires the ``career_increments`` totals, the ``RECENT_TOTALS`` and ``previous_gameday``.
    """
    recent_games = least("games_played_before", lit(RECENT_GAMES))
    recent_scored = "recent_points_for"
    recent_allowed = "recent_points_against"
    return {
        **career_form(),
        "pregame_last3_points_for_pg": per_game(recent_scored, recent_games),
        "pregame_last3_points_against_pg": per_game(recent_allowed, recent_games),
        "pregame_last3_win_pct": win_rate("recent_wins", recent_games),
        "pregame_last3_point_diff_pg": margin_per_game(
            recent_scored, recent_allowed, recent_games
        ),
        "days_rest_calc": rest_days("gameday", "previous_gameday"),
    }


def _add_form(
    sides: DataFrame, keys: Sequence[str], increments: Mapping[str, Column]
) -> DataFrame:
    measures = {
        **{name: RunningTotal(increment) for name, increment in increments.items()},
        **{
            name: RollingTotal(col(source_col), RECENT_GAMES)
            for name, source_col in RECENT_TOTALS.items()
        },
        "previous_gameday": Lag(col("gameday")),
    }
    compact_id, full_id = compact_for_shuffle("game_id", _default_game_id())
    *calendar_order, _ = game_order()
    totals = look_back(
        sides.withColumn("game_id", compact_id),
        keys,
        [*calendar_order, full_id],
        measures,
    )
    return totals.withColumns({"game_id": full_id, **form_from_totals()})


def _default_game_id() -> Column:
    """Reconstruct the default ``game_id`` from a side's other columns."""
    id_if_home = game_id("team_id", "opponent_team")
    id_if_away = game_id("opponent_team", "team_id")
    return when(col("is_home") == 1, id_if_home).otherwise(id_if_away)


def add_pregame_form(sides: DataFrame, reset_each_season: bool = False) -> DataFrame:
    """Add pregame form features to complete team histories, as produced by ``stack_sides``."""
    keys = ["team_id", "season"] if reset_each_season else ["team_id"]
    return _add_form(sides, keys, career_increments()).select(*sides.columns, *FORM)


def build_team_games(games: DataFrame, reset_each_season: bool = False) -> DataFrame:
    """Build the team_games table: two rows per game, each with that team's pregame form."""
    return add_pregame_form(stack_sides(games), reset_each_season)


def build_incremental_team_games(
    team_games: DataFrame, new_sides: DataFrame
) -> DataFrame:
    """Build team_games rows for ``new_sides``, which must follow all of their team's stored rows.

    Only each team's last few stored rows are shuffled. They supply the recent form and the
    previous gameday, and the latest one seeds the team's running totals.
    """
    recent_stored = last_per_key(
        team_games, ["team_id"], game_order(), RECENT_GAMES, rank_as="age"
    )
    sides = stage(
        recent_stored.select(*SIDE, *career_increments(), "age").unionByName(
            new_sides, allowMissingColumns=True
        )
    )
    is_new = col("age").isNull()
    is_last_stored = col("age") == 1
    increments = {
        name: when(is_new, increment).when(is_last_stored, col(name) + increment)
        for name, increment in career_increments().items()
    }
    return _add_form(sides, ["team_id"], increments).filter(is_new).select(*TEAM_GAMES)


def carried_totals(sides: DataFrame) -> dict[str, Column]:
    """Return each row's totals carried forward from games dropped by ``compact_history``."""
    if "carried" not in sides.columns:
        return dict.fromkeys(career_increments(), lit(0))
    return {name: zeroifnull(col("carried")[name]) for name in career_increments()}


def full_increments(sides: DataFrame) -> dict[str, Column]:
    """Return each row's running-total increments: its own game plus any carried totals."""
    carried = carried_totals(sides)
    return {
        name: increment + carried[name]
        for name, increment in career_increments().items()
    }


def compact_history(sides: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compact the history to the last ``RECENT_GAMES`` sides per team and ``keys``.

    The oldest retained row stores the totals of the dropped rows in ``carried``. Subsequent form
    is the same as with the full history, and the output can be compacted again.
    """
    group_keys = ["team_id", *keys]
    increments = full_increments(sides)
    totals = sides.groupBy(*group_keys).agg(
        *(F.sum(v).alias(name) for name, v in increments.items())
    )
    recent_sides = last_per_key(
        sides.select(*SIDE, *keys), group_keys, game_order(), RECENT_GAMES, "age"
    )
    window = Window.partitionBy(*group_keys)
    game_increments = career_increments()
    dropped_totals = struct(
        *(
            (col(name) - F.sum(game_increments[name]).over(window)).alias(name)
            for name in game_increments
        )
    )
    carried = when(col("age") == F.max("age").over(window), dropped_totals)
    return recent_sides.join(totals, group_keys).select(
        *SIDE, *keys, carried.alias("carried")
    )


def compact_history_before(sides: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Return every team's compacted history before each of ``seasons``, keyed by ``as_of``.

    After per-season compaction, a team has few enough rows for one window over all seasons.
    """
    compacted = compact_history(sides.withColumn("as_of", col("season")), ["as_of"])
    window = Window.partitionBy("team_id").orderBy(*game_order())
    carried = carried_totals(compacted)
    prior_totals = [
        (RunningTotal(v).over(window) + carried[n]).alias(n)
        for n, v in full_increments(compacted).items()
    ]
    windowed = compacted.withColumns(
        {
            "before": struct(*prior_totals),
            "is_first": row_number().over(window) == 1,
            "oldest_after": lead("season", RECENT_GAMES - 1).over(window),
            "recent_until": lead("season", RECENT_GAMES).over(window),
        }
    )
    as_of = col("as_of")
    recent_until = col("recent_until")
    is_oldest = col("is_first") | (as_of > col("oldest_after"))
    return (
        windowed.withColumn("as_of", explode(lit(list(seasons))))
        .filter(
            (as_of > col("season")) & (recent_until.isNull() | (as_of <= recent_until))
        )
        .select(*SIDE, "as_of", when(is_oldest, col("before")).alias("carried"))
    )


def current_form(sides: DataFrame) -> DataFrame:
    """Compute each team's form after its latest game, from a full or compacted history.

    Both the totals and the recent games are reduced before the shuffle, so a long history
    does not cause task skew.
    """
    total_cols = ("games_n", "wins_n", "points_for", "points_against")
    increments = zip(total_cols, full_increments(sides).values(), strict=True)
    career_totals = sides.groupBy("team_id").agg(
        *(F.sum(value).alias(name) for name, value in increments)
    )
    recent_games = count("*")
    recent_margin = margin_per_game(
        F.sum("points_for"), F.sum("points_against"), recent_games
    )
    recent_form = (
        last_per_key(sides, ["team_id"], game_order(), RECENT_GAMES, rank_as="age")
        .groupBy("team_id")
        .agg(
            win_rate(F.sum("win"), recent_games).alias("last3_win_pct"),
            recent_margin.alias("last3_point_diff_pg"),
            min_by("game_id", "age").alias("last_game_id"),
            min_by("gameday", "age").alias("last_gameday"),
        )
    )
    return career_totals.select(
        "team_id",
        "games_n",
        "wins_n",
        (col("games_n") - col("wins_n")).alias("losses_n"),
        "points_for",
        "points_against",
        win_rate("wins_n", "games_n").alias("win_pct"),
        margin_per_game("points_for", "points_against", "games_n").alias(
            "point_diff_pg"
        ),
    ).join(recent_form, "team_id")
