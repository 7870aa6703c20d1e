"""Feature profiling: missing values, drift, correlation and predictive power."""

from collections.abc import Sequence
from itertools import combinations
from math import isnan

from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, try_divide, when

from matchform.ml.frame import unpivot_features, name_features
from matchform.ml.stages import FEATURE_VECTOR, FeaturePreparer
from matchform.ml.statistics import value_moments
from matchform.operators.roc import roc_auc
from matchform.schemas import FEATURES, LABEL
from matchform.seasons import TRAIN, in_split
from matchform.sources.literal import create_literal_dataframe

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def feature_profile(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute null counts, summary statistics and drift per feature and split.

    ``mean_shift`` is the difference from the training mean, in training standard deviations.
    """
    values = unpivot_features(df, features, keep=["split"])
    profile = name_features(
        values.groupBy("feature", "split").agg(*value_moments()), features
    )
    varies_in_training = in_split(TRAIN) & (col("min_value") < col("max_value"))
    train_mean, train_std_dev = (
        F.max(when(varies_in_training, col(name))).over(Window.partitionBy("feature"))
        for name in ("mean", "std_dev")
    )
    return profile.withColumn(
        "mean_shift", try_divide(col("mean") - train_mean, train_std_dev)
    )


def feature_auc(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute the exact univariate AUC per feature and split.

    An AUC below 0.5 means that higher values favour the away team.
    """
    labelled = df.withColumnRenamed(LABEL, "label")
    values = unpivot_features(labelled, features, keep=["split", "label"])
    return name_features(roc_auc(values, ["feature", "split"], score="value"), features)


def approx_quartiles(
    df: DataFrame, features: Sequence[str] = FEATURES, accuracy: int = 2_000
) -> DataFrame:
    """Estimate feature quartiles in one pass, with relative rank error at most ``1 / accuracy``."""
    quartiles = percentile_approx("value", list(_QUARTILES.values()), accuracy)
    estimates = [quartiles[index].alias(name) for index, name in enumerate(_QUARTILES)]
    # Add a null row per feature so that every feature appears even when the input is empty.
    null_rows = df.sparkSession.range(len(features)).select(
        col("id").cast("int").alias("feature")
    )
    values = unpivot_features(df, features).unionByName(
        null_rows, allowMissingColumns=True
    )
    summary = values.groupBy("feature").agg(
        count("value").alias("values_n"), *estimates
    )
    return name_features(summary, features)


def feature_correlations(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute Pearson correlations among the imputed features and the label, one row per pair.

    All pairs come from one distributed Gram matrix. A constant or all-null column yields null.
    """
    columns = sorted([*features, LABEL])
    preparation = FeaturePreparer(tuple(columns), standardize=True).fit(df)
    correlations = {}
    if df.count() > 1:
        matrix = Correlation.corr(preparation.transform(df), FEATURE_VECTOR).first()[0]
        for (i, col_a), (j, col_b) in combinations(
            enumerate(preparation.vector_features()), 2
        ):
            if not isnan(correlation := float(matrix[i, j])):
                correlations[col_a, col_b] = max(-1.0, min(1.0, correlation))
    return create_literal_dataframe(
        df.sparkSession,
        {"column_a": "string", "column_b": "string", "correlation": "double"},
        [(*pair, correlations.get(pair)) for pair in combinations(columns, 2)],
    )
