"""Consecutive game numbers, computed without sorting a table in a single partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, lit

from matchform.functions.games import game_order
from matchform.operators.lookback import RunningTotal, look_back


def add_game_number(df: DataFrame, key: str, output_column: str) -> DataFrame:
    """Add a 1-based row number in game order, partitioned by ``key``."""
    with_prior_count = look_back(
        df, [key], game_order(), {output_column: RunningTotal(lit(1))}
    )
    return with_prior_count.withColumn(output_column, col(output_column) + 1)


def number_games(games: DataFrame) -> DataFrame:
    """Return each game's sequence number, both overall and within its season."""
    earlier_games = (
        RunningTotal(col("count")).over(Window.orderBy("season")).alias("earlier_games")
    )
    # Safe to broadcast: one row per loaded season, regardless of the number of games.
    season_offsets = broadcast(
        games.groupBy("season").count().select("season", earlier_games)
    )
    game_no = (col("earlier_games") + col("season_game_no")).alias("game_no")
    return (
        add_game_number(games, "season", "season_game_no")
        .join(season_offsets, "season")
        .select("game_id", "season", "gameday", "week", game_no, "season_game_no")
    )
