"""Run each streaming job against a fresh store until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from matchform.plans import inputs
from matchform.schemas import to_ddl
from matchform.streaming.deliveries import ScheduleFiles
from matchform.streaming.forecasts import ForecastAccuracy, ForecastResults
from matchform.streaming.scoring import WIN_PROBABILITIES_SCHEMA, WinProbability
from matchform.streaming.updates import (
    FeedActivity,
    GameUpdates,
    SpreadBuckets,
    TeamForm,
)


def stream_game_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the update feed to the stored games table and return the result."""
    return GameUpdates(inputs.create_games_store(spark, folder), folder).catch_up()


def stream_team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each team's form features as results are inserted, updated or deleted."""
    return TeamForm(inputs.create_games_store(spark, folder), folder).catch_up()


def stream_spread_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running home win rate per spread bucket from the results in the feed."""
    return SpreadBuckets(inputs.create_scratch_store(spark), folder).catch_up()


def stream_feed_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the total, valid and late-arriving updates in the feed per day."""
    return FeedActivity(inputs.create_scratch_store(spark), folder).catch_up()


def stream_schedule_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest schedule files as they arrive and return the season summary."""
    return ScheduleFiles(inputs.create_scratch_store(spark), folder).catch_up()


def stream_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each model's weekly accuracy as forecasts and revisions arrive."""
    return ForecastAccuracy(inputs.create_games_store(spark, folder), folder).catch_up()


def stream_forecast_results(spark: SparkSession, folder: str) -> DataFrame:
    """Join streaming forecasts to the results reported within the following seven days."""
    return ForecastResults(inputs.create_scratch_store(spark), folder).catch_up()


@inputs.empty_if_no_training_data(to_ddl(WIN_PROBABILITIES_SCHEMA))
def stream_win_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Score each upcoming game with a saved model whenever its betting lines change."""
    store = inputs.create_games_store(spark, folder)
    model_folder = inputs.save_logistic_model(store.games.read())
    return WinProbability(store, folder, model_folder=model_folder).catch_up()
