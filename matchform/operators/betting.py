"""Backtest betting on model forecasts at the listed moneylines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, try_divide, when

from matchform.functions.market import implied_probability
from matchform.operators.history import opponent_value, own_value, explode_sides

GAME_COLUMNS = (
    "season",
    "gameday",
    "home_score",
    "away_score",
    "home_moneyline",
    "away_moneyline",
)

# Smaller edges over the market are treated as rounding error.
_MIN_EDGE = 1e-9


def backtest(forecasts: DataFrame) -> DataFrame:
    """Compute bet counts, profit, ROI and maximum drawdown per model and season.

    ``forecasts`` has one row per model and game, including the ``GAME_COLUMNS``. One unit is staked
    on each side whose predicted probability exceeds its implied probability; a tie returns the
    stake. The balance starts at 0 and is computed daily, so each window partition is bounded by
    the number of days in a season.
    """
    side_probs = {
        "home_chance": col("probability"),
        "away_chance": 1 - col("probability"),
    }
    line = own_value("moneyline")
    score = own_value("score")
    opponent_score = opponent_value("score")
    is_bet = own_value("chance") - implied_probability(line) > _MIN_EDGE
    is_won = is_bet & (score > opponent_score)
    is_lost = is_bet & (score < opponent_score)
    payout = when(line > 0, line / 100).otherwise(try_divide(lit(-100), line))
    is_home = col("is_home") == 1
    count_conditions = {
        "games_n": is_home,
        "bets_n": is_bet,
        "won_n": is_won,
        "lost_n": is_lost,
    }
    daily_totals = (
        explode_sides(forecasts.withColumns(side_probs))
        .groupBy("model", "season", "gameday")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.sum(when(is_won, payout).when(is_lost, -1.0).otherwise(0.0)).alias(
                "gain"
            ),
        )
    )
    cumulative_window = Window.partitionBy("model", "season").orderBy("gameday")
    return (
        daily_totals.withColumn("balance", F.sum("gain").over(cumulative_window))
        .withColumn(
            "peak", greatest(F.max("balance").over(cumulative_window), lit(0.0))
        )
        .groupBy("model", "season")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            F.sum("gain").alias("profit"),
            try_divide(F.sum("gain"), F.sum("bets_n")).alias("roi"),
            F.max(col("peak") - col("balance")).alias("max_drawdown"),
        )
    )
