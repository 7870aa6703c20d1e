"""Compare the fitted models with each other and with a baseline, and select the best model."""

from collections.abc import Mapping
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from matchform.functions.scoring import predicted_class
from matchform.ml.training import TrainingSet, predict_held_out
from matchform.operators.forecasts import MODEL_SPLIT, mark_best
from matchform.operators.metrics import CELLS, confusion_counts
from matchform.operators.roc import roc_auc
from matchform.schemas import LABEL
from matchform.seasons import TEST, VALIDATION, in_split
from matchform.sources.literal import create_literal_dataframe

# Ties on validation AUC are broken alphabetically by name, which selects the simpler model.
BASELINE = "Majority Baseline"
LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"

SCOREBOARD_SCHEMA = {
    "model": "string",
    **dict.fromkeys(("train_n", "validation_n", "test_n"), "bigint"),
    **dict.fromkeys(("validation_accuracy", "validation_auc"), "double"),
    **dict.fromkeys(("test_accuracy", "test_auc"), "double"),
    **dict.fromkeys(CELLS, "bigint"),
    "selected": "boolean",
}


def predict_all(
    models: Mapping[str, PipelineModel], training_set: TrainingSet, df: DataFrame
) -> DataFrame:
    """Return the held-out predictions of the baseline and each named model in long format."""
    majority_class = predicted_class(
        lit(training_set.home_wins_n / training_set.rows_n)
    )
    baseline = df.filter(in_split(VALIDATION, TEST)).select(
        "game_id",
        "split",
        col(LABEL).alias("label"),
        majority_class.cast("double").alias("probability"),
        majority_class.alias("prediction"),
    )
    predictions = {name: predict_held_out(model, df) for name, model in models.items()}
    tagged_predictions = (
        prediction_df.select(lit(name).alias("model"), "*")
        for name, prediction_df in {BASELINE: baseline, **predictions}.items()
    )
    return reduce(DataFrame.unionByName, tagged_predictions)


def scoreboard(
    predictions: DataFrame, model_names: list[str], train_count: int
) -> DataFrame:
    """Return one row of metrics for the baseline and for each of ``model_names``.

    The best non-baseline model on the validation split is marked ``selected``.
    """
    game_count = sum(map(col, CELLS))
    metrics = (
        confusion_counts(predictions, MODEL_SPLIT)
        .join(roc_auc(predictions, MODEL_SPLIT), list(MODEL_SPLIT))
        .withColumns(
            {"n": game_count, "accuracy": (col("tn") + col("tp")) / game_count}
        )
    )

    def get_metric(split: str, metric: str) -> Column:
        return F.max(when(in_split(split), col(metric)))

    eval_splits = (VALIDATION, TEST)
    model_rows = [(name, train_count) for name in (BASELINE, *model_names)]
    summary = (
        create_literal_dataframe(
            predictions.sparkSession,
            {"model": "string", "train_n": "bigint"},
            model_rows,
        )
        .join(metrics, "model", "left")
        .groupBy("model", "train_n")
        .agg(
            *(
                zeroifnull(get_metric(split, "n")).alias(f"{split}_n")
                for split in eval_splits
            ),
            *(
                get_metric(s, m).alias(f"{s}_{m}")
                for s in eval_splits
                for m in ("accuracy", "auc")
            ),
            *(zeroifnull(get_metric(TEST, cell)).alias(cell) for cell in CELLS),
        )
    )
    return mark_best(summary, "model", eligible=col("model") != BASELINE)
