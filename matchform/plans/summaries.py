"""Descriptive reports on home advantage, form, standings and the betting market."""

from pyspark.sql import DataFrame, SparkSession

from matchform.operators import market, summaries
from matchform.plans import inputs
from matchform.schemas import RESULT


def season_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the game count, home win rate and mean scores by season."""
    return summaries.season_summary(inputs.games(spark, folder))


def spread_bucket_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the game count and home win rate by spread bucket."""
    return summaries.spread_bucket_summary(inputs.games(spark, folder))


def recent_form_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the home win rate by which team had better form over its previous three games."""
    return summaries.recent_form_summary(inputs.load_matchups(spark, folder, RESULT))


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart data points for home win rate by season and by spread bucket."""
    return summaries.chart_series(inputs.games(spark, folder))


def division_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's win-loss record and division rank per season."""
    return summaries.division_standings(
        inputs.games(spark, folder), inputs.load_teams(spark, folder)
    )


def form_reliability_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often form and the spread predict the winner, by week of the season."""
    matchups_df = inputs.load_matchups(spark, folder, [*RESULT, "spread_line"])
    return summaries.form_reliability_by_week(matchups_df)


def home_advantage_by_context(spark: SparkSession, folder: str) -> DataFrame:
    """Compute home advantage by rest, division game, roof, surface and weather."""
    return summaries.home_advantage_by_context(inputs.games(spark, folder))


def market_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare moneyline-implied probabilities with observed home win rates."""
    return market.market_calibration(inputs.games(spark, folder))


def line_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise spread and total line errors against the final scores, by season."""
    return market.line_error_summary(inputs.games(spark, folder))


def top_upsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten wins with the lowest implied probability in each season."""
    return market.top_upsets(inputs.games(spark, folder))
