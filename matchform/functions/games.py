"""Column expressions for game keys, chronological ordering and outcomes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    substr,
    try_subtract,
    unix_date,
    when,
)

_NULL_DAY_SORT_KEY = 2**31 - 1


def game_id(
    home_team: Column | str = "home_team", away_team: Column | str = "away_team"
) -> Column:
    """Build a game key such as ``2023_W01_BBB_at_AAA``. Long week numbers are not truncated."""
    week_prefix = when(col("week") < 10, "_W0").otherwise("_W")
    return concat(
        col("season").cast("string"),
        week_prefix,
        col("week").cast("string"),
        lit("_"),
        away_team,
        lit("_at_"),
        home_team,
    )


def compact_for_shuffle(col_name: str, expected: Column) -> tuple[Column, Column]:
    """Return ``(encode, decode)`` expressions that reduce a string column's shuffle size.

    Values equal to ``expected``, which is derived from other columns, are encoded as an empty
    string. Other values are kept in full with a ``=`` prefix.
    """
    value = col(col_name)
    return (
        when(value == expected, "").otherwise(concat(lit("="), value)),
        when(value == "", expected).otherwise(substr(value, lit(2))),
    )


def game_order() -> list[Column]:
    """Return ascending sort keys for games: season, gameday (nulls last), week and game_id."""
    day = coalesce(unix_date("gameday"), lit(_NULL_DAY_SORT_KEY))
    return [col("season"), day, col("week"), col("game_id")]


def has_result() -> Column:
    """Check whether both final scores are non-null."""
    return col("home_score").isNotNull() & col("away_score").isNotNull()


def win_flag(points_col: str, opponent_points_col: str) -> Column:
    """Return 1 if the team outscored its opponent, else 0. A tie is 0 for both teams."""
    return (col(points_col) > col(opponent_points_col)).cast("int")


def home_win() -> Column:
    """Return 1 if the home team won, else 0."""
    return win_flag("home_score", "away_score")


def winner_team(home_win_flag: Column) -> Column:
    """Return the home team if the flag is 1, otherwise the away team (including for ties)."""
    return when(home_win_flag == 1, col("home_team")).otherwise(col("away_team"))


def margin(points_col: str, opponent_points_col: str) -> Column:
    """Return points minus opponent points, computed as bigint to avoid overflow."""
    return col(points_col).cast("bigint") - col(opponent_points_col)


def home_margin() -> Column:
    """Return the home score minus the away score."""
    return margin("home_score", "away_score")


def scheduled_rest_diff() -> Column:
    """Return home minus away rest days as reported by the source, or null on overflow."""
    return try_subtract("home_rest", "away_rest")


def is_before_gameday(timestamp_col: str) -> Column:
    """Check whether a ``timestamp_ntz`` column is before 00:00 on ``gameday``."""
    return col(timestamp_col) < col("gameday").cast("timestamp_ntz")
