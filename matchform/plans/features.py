"""Queries for the model frame, feature preprocessing and feature profiling."""

from pyspark.sql import DataFrame, SparkSession

from matchform.ml import frame, profiling
from matchform.ml.stages import FeaturePreparer
from matchform.ml.statistics import learn_statistics, statistics_table
from matchform.plans import inputs
from matchform.schemas import FEATURES, LABEL
from matchform.seasons import TRAIN, in_split
from matchform.sources.scratch import stage


def model_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 43 pregame features and the label from week 3 onward, split by season."""
    return inputs.load_model_frame(spark, folder)


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the row count, season range and home win rate of each split."""
    return frame.split_summary(inputs.load_model_frame(spark, folder))


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the test accuracy of always predicting the training set's majority class."""
    labelled_df = inputs.games(spark, folder).withColumnRenamed("home_win", LABEL)
    return frame.majority_baseline(frame.model_frame(labelled_df, features=()))


def training_feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's exact median, mean and scale on the training split."""
    return statistics_table(
        spark, learn_statistics(stage(_load_training_rows(spark, folder)))
    )


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing values in all splits with training medians, as for the random forest."""
    model_df = inputs.load_compact_model_frame(spark, folder)
    preparer = FeaturePreparer().fit(model_df.filter(in_split(TRAIN)))
    imputed_df = model_df.withColumns(
        {**preparer.columns(), "imputed_n": preparer.filled_count()}
    )
    return imputed_df.select("game_id", "split", LABEL, *FEATURES, "imputed_n")


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Impute and standardize all splits with training statistics for logistic regression."""
    model_df = inputs.load_compact_model_frame(spark, folder)
    preparer = FeaturePreparer(standardize=True).fit(model_df.filter(in_split(TRAIN)))
    return model_df.withColumns(preparer.columns()).select(
        "game_id", "split", LABEL, *FEATURES
    )


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each feature's missing values, distribution and drift from training, per split."""
    return profiling.feature_profile(inputs.load_model_frame(spark, folder))


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label on the training split."""
    return profiling.feature_correlations(stage(_load_training_rows(spark, folder)))


def feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's univariate AUC for predicting a home win."""
    return profiling.feature_auc(inputs.load_model_frame(spark, folder))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's approximate training quartiles in a single pass."""
    return profiling.approx_quartiles(_load_training_rows(spark, folder))


def _load_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.load_model_frame(spark, folder).filter(in_split(TRAIN))
