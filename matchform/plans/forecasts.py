"""Queries that evaluate external model forecasts against game results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchform.jobs.modelling import select_forecaster
from matchform.operators import betting, bootstrap, forecasts, metrics, roc
from matchform.operators.forecasts import MODEL_SPLIT
from matchform.plans import inputs
from matchform.seasons import DEFAULT_SPLIT, SEASONS, TEST, VALIDATION, in_split
from matchform.sources.raw import read_feed
from matchform.sources.scratch import create_scratch_folder, stage

_HELD_OUT_SEASONS = (*DEFAULT_SPLIT.validation, *DEFAULT_SPLIT.test)


def grade_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest pregame probability per model and game, with the actual outcome."""
    return _load_graded_forecasts(spark, folder)


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy, Brier score and log loss per model and split."""
    return metrics.accuracy_and_losses(
        _load_graded_forecasts(spark, folder), MODEL_SPLIT
    )


def forecast_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed home win rates."""
    return metrics.calibration(_load_graded_forecasts(spark, folder), MODEL_SPLIT)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact area under the ROC curve per model and split."""
    return roc.roc_auc(_load_graded_forecasts(spark, folder), MODEL_SPLIT)


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a fast approximate AUC per model and split, with bounds on the exact value."""
    return roc.approx_roc_auc(_load_graded_forecasts(spark, folder), MODEL_SPLIT)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's ROC curve points on the test split."""
    return roc.roc_curve(
        _load_graded_forecasts(spark, folder, DEFAULT_SPLIT.test), ["model"]
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count each model's test games by actual and predicted class."""
    return metrics.confusion_matrix(
        _load_graded_forecasts(spark, folder, DEFAULT_SPLIT.test), ["model"]
    )


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's precision, recall and F1 on the test split."""
    return metrics.classification_report(
        _load_graded_forecasts(spark, folder, DEFAULT_SPLIT.test), ["model"]
    )


def bootstrap_metric_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each model's test accuracy and AUC."""
    return bootstrap.bootstrap_intervals(
        _load_graded_forecasts(spark, folder, DEFAULT_SPLIT.test), ["model"]
    )


def select_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the test predictions of the model with the highest validation AUC."""
    return select_forecaster(
        _load_graded_forecasts(spark, folder, _HELD_OUT_SEASONS),
        create_scratch_folder(spark),
    )


def tune_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Tune each model's threshold on the validation split and compare it with 0.5 on test."""
    graded_df = stage(
        _load_graded_forecasts(spark, folder, _HELD_OUT_SEASONS).drop(
            "game_id", "forecast_id"
        )
    )
    validation_df = graded_df.filter(in_split(VALIDATION))
    test_df = graded_df.filter(in_split(TEST))
    return roc.tune_threshold(validation_df, test_df, ["model"])


def forecasts_versus_market(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model with the betting market on the same set of games."""
    forecasts_df = read_feed(spark, folder, "forecasts")
    return forecasts.forecasts_versus_market(forecasts_df, inputs.games(spark, folder))


def moneyline_betting_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest moneyline bets, reporting profit and maximum drawdown per model and season."""
    forecasts_df = read_feed(spark, folder, "forecasts")
    games_df = inputs.games(spark, folder)
    return betting.backtest(
        forecasts.grade_forecasts(forecasts_df, games_df, keep=betting.GAME_COLUMNS)
    )


def _load_graded_forecasts(
    spark: SparkSession, folder: str, seasons: Sequence[int] = SEASONS
) -> DataFrame:
    """Load graded forecasts for ``seasons``; the filter is pushed down to both scans."""
    forecasts_df = read_feed(spark, folder, "forecasts")
    return forecasts.grade_forecasts(forecasts_df, inputs.games(spark, folder, seasons))
