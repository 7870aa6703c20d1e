"""Calibration and accuracy metrics for the betting market."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from matchform.functions.games import home_margin
from matchform.functions.scoring import probability_bin
from matchform.operators.per_key import top_n_per_key


def market_calibration(games: DataFrame) -> DataFrame:
    """Compare implied and actual home win rates per decile, with and without the overround."""
    home_prob = col("market_home_implied_prob")
    away_prob = col("market_away_implied_prob")
    return (
        games.filter(home_prob.isNotNull() & away_prob.isNotNull())
        .groupBy(probability_bin(home_prob).alias("bin_no"))
        .agg(
            count("*").alias("games_n"),
            avg(home_prob).alias("mean_implied_prob"),
            avg(try_divide(home_prob, home_prob + away_prob)).alias("mean_fair_prob"),
            avg(home_prob + away_prob - 1).alias("mean_overround"),
            avg("home_win").alias("home_win_rate"),
        )
    )


def line_error_summary(games: DataFrame) -> DataFrame:
    """Compute the mean absolute error and outcome counts of spread and total lines per season."""

    def build_error_metrics(
        line_type: str, actual: Column, above_col: str, below_col: str
    ) -> list[Column]:
        error = actual - col(f"{line_type}_line")
        return [
            count_if(error > 0).alias(above_col),
            count_if(error == 0).alias(f"{line_type}_push_n"),
            count_if(error < 0).alias(below_col),
            avg(F.abs(error)).alias(f"{line_type}_mae"),
        ]

    total_points = col("home_score").cast("bigint") + col("away_score")
    return games.groupBy("season").agg(
        *build_error_metrics("spread", home_margin(), "home_cover_n", "away_cover_n"),
        *build_error_metrics("total", total_points, "over_n", "under_n"),
    )


def top_upsets(games: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` wins with the lowest market-implied probability in each season."""

    def when_home_won(column: str, otherwise: str) -> Column:
        return when(col("home_win") == 1, col(column)).otherwise(col(otherwise))

    wins = games.select(
        "season",
        "game_id",
        "winner_team",
        when_home_won("away_team", "home_team").alias("loser_team"),
        when_home_won("market_home_implied_prob", "market_away_implied_prob").alias(
            "winner_prob"
        ),
        F.abs(home_margin()).alias("margin"),
    ).filter((col("margin") > 0) & col("winner_prob").isNotNull())
    upsets = top_n_per_key(
        wins, ["season"], ["winner_prob", "game_id"], top_n, "upset_no"
    )
    return upsets.select("season", "upset_no", *wins.columns[1:])
