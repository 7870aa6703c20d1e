"""The model frame: one row per modelled game with its split, its label and its features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    try_divide,
    when,
)

from matchform.functions.scoring import predicted_class
from matchform.schemas import FEATURES, LABEL
from matchform.seasons import DEFAULT_SPLIT, TEST, TRAIN, SeasonSplit, in_split


def model_frame(
    matchups: DataFrame,
    split: SeasonSplit = DEFAULT_SPLIT,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Select the games covered by ``split``. Only the label depends on a game's own score."""
    return matchups.filter(split.covers()).select(
        "season", "week", "game_id", split.name().alias("split"), LABEL, *features
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot feature columns into rows with a ``feature`` index and a nullable double ``value``.

    In long format, one small aggregation handles any number of features. Indices hash much
    faster than names; use ``name_features`` to restore the names afterwards.
    """
    values = expr(f"array({', '.join(f'double({name})' for name in features)})")
    return df.select(*keep, posexplode(values).alias("feature", "value"))


def name_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Replace each index in the ``feature`` column with the feature's name."""
    return df.withColumn("feature", lit(list(features))[col("feature")])


def split_summary(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return each split's size, season range, home win rate and count of rows with all features."""
    return df.groupBy("split").agg(
        count("*").alias("rows_n"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.sum(LABEL).alias("home_wins_n"),
        avg(LABEL).alias("home_win_rate"),
        expr(f"count({', '.join(features)})").alias("complete_n"),
    )


def majority_baseline(df: DataFrame) -> DataFrame:
    """Compute the test accuracy of always predicting the training split's majority class."""
    train_label, test_label = (
        when(in_split(name), col(LABEL)) for name in (TRAIN, TEST)
    )
    majority_class = coalesce(predicted_class(avg(train_label)), lit(0))
    correct_count = when(majority_class == 1, F.sum(test_label)).otherwise(
        F.sum(1 - test_label)
    )
    return df.agg(
        avg(train_label).alias("train_home_win_rate"),
        majority_class.alias("predicted_class"),
        count(test_label).alias("test_n"),
        try_divide(correct_count, count(test_label)).alias("test_accuracy"),
    )
