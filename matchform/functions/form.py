"""Team form metrics, with neutral defaults for teams that have no history.

Means are always computed as an integer sum divided by a count, before any subtraction. This keeps
results bit-identical across batch, incremental and streaming jobs.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, datediff, lit, try_divide, when

RECENT_GAMES = 3

# Defaults for a team with no prior games.
NEUTRAL_WIN_RATE = 0.5
NEUTRAL_POINTS = 0.0
NEUTRAL_REST_DAYS = 7


def win_rate(wins: Column | str, games: Column | str) -> Column:
    """Return wins per game."""
    return coalesce(try_divide(wins, games), lit(NEUTRAL_WIN_RATE))


def per_game(points: Column | str, games: Column | str) -> Column:
    """Return points per game."""
    return coalesce(try_divide(points, games), lit(NEUTRAL_POINTS))


def margin_per_game(
    scored: Column | str, allowed: Column | str, games: Column | str
) -> Column:
    """Return mean points scored minus mean points allowed."""
    return per_game(scored, games) - per_game(allowed, games)


def rest_days(gameday: Column | str, previous_gameday: Column | str) -> Column:
    """Return days since the previous game, uncapped across the off-season."""
    return coalesce(datediff(gameday, previous_gameday), lit(NEUTRAL_REST_DAYS))


def recent_form_group(home_form_diff: Column) -> Column:
    """Label which team has better recent form. Only a difference of exactly zero is equal."""
    return (
        when(home_form_diff < 0, "home_recent_form_worse")
        .when(home_form_diff == 0, "recent_form_equal")
        .when(home_form_diff > 0, "home_recent_form_better")
    )
