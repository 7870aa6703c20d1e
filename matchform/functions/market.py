"""Column expressions for betting odds and point spreads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when


def implied_probability(moneyline: Column) -> Column:
    """Convert finite American odds to an implied win probability, including the bookmaker's margin.

    Returns null for odds of zero, which are invalid.
    """
    stake = when(moneyline > 0, 100.0).when(moneyline < 0, -moneyline)
    return stake / (F.abs(moneyline) + 100)


def spread_bucket(spread: Column) -> Column:
    """Bucket a spread by favourite and size. A positive spread favours the home team."""
    return (
        when(spread.isNull(), "missing_spread")
        .when(spread >= 7, "home_favored_7_plus")
        .when(spread >= 3, "home_favored_3_to_6_5")
        .when(spread > 0, "home_favored_under_3")
        .when(spread == 0, "pickem")
        .when(spread > -3, "away_favored_under_3")
        .when(spread > -7, "away_favored_3_to_6_5")
        .otherwise("away_favored_7_plus")
    )
