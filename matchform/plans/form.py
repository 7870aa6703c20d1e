"""Queries for team form and ratings beyond the standard features."""

from pyspark.sql import DataFrame, SparkSession

from matchform.operators import elo, form_views, history, margins, upcoming
from matchform.plans import inputs
from matchform.sources.raw import read_schedules


def upcoming_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Build model features for scheduled games that have no result yet."""
    return upcoming.build_upcoming_matchups(
        *upcoming.split_schedule(read_schedules(spark, folder))
    )


def current_team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's form after its latest game."""
    return history.current_form(history.stack_sides(inputs.stage_games(spark, folder)))


def season_reset_form(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pregame form, resetting it at the start of each season."""
    return history.build_team_games(
        inputs.stage_games(spark, folder), reset_each_season=True
    )


def form_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute form over rolling windows of the previous 3, 5 and 10 games."""
    return form_views.form_windows(inputs.stage_games(spark, folder))


def venue_form(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the home team's prior home record and the away team's prior away record."""
    return form_views.venue_form(inputs.stage_games(spark, folder))


def head_to_head_form(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the two teams' head-to-head record before each game."""
    return form_views.head_to_head_form(inputs.games(spark, folder))


def strength_of_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Average the pregame win rates of each team's prior opponents, as of when it played them."""
    return form_views.strength_of_schedule(inputs.stage_games(spark, folder))


def elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute both teams' Elo ratings before each game, updated weekly."""
    return elo.elo_ratings(inputs.stage_games(spark, folder))


def margin_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's opponent-adjusted point differential per season."""
    return margins.margin_ratings(inputs.games(spark, folder))
