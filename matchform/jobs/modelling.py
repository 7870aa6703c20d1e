"""Jobs for model training, model selection and batch inference."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchform.functions.games import winner_team
from matchform.jobs.progress import logged_job
from matchform.ml.comparison import FOREST, LOGISTIC, predict_all, scoreboard
from matchform.ml.forest import DEFAULT_FOREST, ForestSettings, fit_forest
from matchform.ml.frame import model_frame
from matchform.ml.logistic import fit_logistic
from matchform.ml.training import TrainingSet, load_model
from matchform.operators.forecasts import rank_models, selected_predictions
from matchform.operators.metrics import classification_report, confusion_matrix
from matchform.operators.replay import build_game_day_features
from matchform.operators.roc import roc_curve
from matchform.operators.upcoming import build_upcoming_matchups
from matchform.seasons import DEFAULT_SPLIT, SEASONS, SeasonSplit
from matchform.session import map_concurrently, run_concurrently
from matchform.sources.export import Export
from matchform.sources.folders import join_path
from matchform.sources.scratch import stage
from matchform.sources.store import write_table

log = logging.getLogger(__name__)


@logged_job
def train_and_select(
    export: Export,
    output_folder: str,
    split: SeasonSplit = DEFAULT_SPLIT,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Fit both classifiers on the exported matchups and select the best by validation AUC.

    Writes and returns the ``scoreboard``. For the selected model, which is not refitted, it also
    writes ``model``, ``test_predictions``, ``classification_report``, ``confusion_matrix`` and
    ``roc_curve``.
    """
    features = model_frame(export.read("matchups"), split)
    training_set = TrainingSet.from_frame(features)
    trainers = {LOGISTIC: fit_logistic, FOREST: partial(fit_forest, settings=forest)}
    fitted_models = map_concurrently(
        export.spark, lambda fit: fit(training_set), trainers.values()
    )
    models = dict(zip(trainers, fitted_models, strict=True))
    predictions = stage(predict_all(models, training_set, features))

    def write_output(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, output_folder, name)

    model_metrics = write_output(
        "scoreboard", scoreboard(predictions, list(models), training_set.rows_n)
    )
    selected_name = _log_selected_model(model_metrics)
    test_predictions = write_output(
        "test_predictions", selected_predictions(predictions, model_metrics)
    )
    run_concurrently(
        export.spark,
        lambda: models[selected_name]
        .write()
        .overwrite()
        .save(join_path(output_folder, "model")),
        lambda: write_output(
            "classification_report", classification_report(test_predictions, ["model"])
        ),
        lambda: write_output(
            "confusion_matrix", confusion_matrix(test_predictions, ["model"])
        ),
        lambda: write_output("roc_curve", roc_curve(test_predictions, ["model"])),
    )
    return model_metrics


@logged_job
def select_forecaster(graded: DataFrame, output_folder: str) -> DataFrame:
    """Select the best external model and return its test predictions.

    Writes each model's validation AUC and selection flag to ``candidates``.
    """
    graded = stage(graded)
    candidates = write_table(rank_models(graded), output_folder, "candidates")
    _log_selected_model(candidates)
    return selected_predictions(graded, candidates)


def _log_selected_model(candidates: DataFrame) -> str | None:
    selected = candidates.filter("selected").first()
    if selected is None:
        log.warning("no model was selected, since none has a validation AUC")
        return None
    log.info(
        "selected %s, with validation AUC %s", selected.model, selected.validation_auc
    )
    return selected.model


@logged_job
def forecast_upcoming(
    games: DataFrame,
    upcoming: DataFrame,
    model_folder: str,
    output_folder: str,
    first_week: int = DEFAULT_SPLIT.first_week,
) -> DataFrame:
    """Score unplayed games with a saved model and write the results to ``upcoming_forecasts``."""
    features = build_upcoming_matchups(
        games, upcoming.filter(col("week") >= first_week)
    )
    scored = load_model(model_folder).transform(features)
    winner = winner_team(col("prediction")).alias("predicted_winner")
    forecasts = scored.select(
        "game_id", "season", "week", "home_team", "away_team", "probability", winner
    )
    return write_table(forecasts, output_folder, "upcoming_forecasts")


@logged_job
def replay_forecasts(
    listings: DataFrame,
    updates: DataFrame,
    model_folder: str,
    output_folder: str,
    seasons: Sequence[int] = SEASONS,
) -> DataFrame:
    """Backtest a saved model over the feed's date range, using features as of each game day.

    Writes and returns ``game_day_forecasts``, which contains the point-in-time features, ``label``
    and ``probability``.
    """
    features = build_game_day_features(listings, updates, seasons)
    scored = load_model(model_folder).transform(features)
    forecasts = scored.select(*features.columns, "probability")
    return write_table(forecasts, output_folder, "game_day_forecasts")
