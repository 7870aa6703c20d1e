"""Compute each feature's exact median, and its mean and scale after median imputation."""

from collections.abc import Iterable, Mapping, Sequence
from math import hypot, inf, isfinite, sqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    percentile_approx,
    stddev_pop,
    when,
)

from matchform.ml.frame import unpivot_features, name_features
from matchform.operators.quantiles import medians_from_counts
from matchform.schemas import FEATURES
from matchform.sources.literal import create_literal_dataframe

_SKETCH_ACCURACY = 1_000
_UNBOUNDED = (-inf, inf)


class FeatureStatistics(NamedTuple):
    """Fitted statistics for one feature. If it has no values, all but ``missing_n`` are None."""

    missing_n: int
    median: float | None = None
    mean: float | None = None
    scale: float | None = None


Statistics = Mapping[str, FeatureStatistics]


def value_moments() -> list[Column]:
    """Return summary aggregates for the ``value`` column produced by ``unpivot_features``."""
    return [
        count("*").alias("rows_n"),
        count_if(isnull("value")).alias("missing_n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean"),
        stddev_pop("value").alias("std_dev"),
    ]


def learn_statistics(
    df: DataFrame, features: Sequence[str] = FEATURES, num_std_errors: float = 5.0
) -> Statistics:
    """Compute exact statistics for all features.

    As in Floyd-Rivest selection (1975), bounds on each median are first estimated from a sample,
    extending ``num_std_errors`` standard errors each way. A full pass then counts every value
    within the bounds and collapses the rest into one bucket per side, so few distinct values are
    shuffled. If a median falls outside its bounds, it is recomputed without them.
    """
    by_feature = unpivot_features(df, features).groupBy("feature")
    moments = name_features(by_feature.agg(*value_moments()), features).collect()
    if not moments:
        return dict.fromkeys(features, FeatureStatistics(missing_n=0))

    medians = _compute_medians(
        df, _estimate_median_bounds(df, moments[0].rows_n, features, num_std_errors)
    )
    out_of_bounds = [name for name, median in medians.items() if not isfinite(median)]
    medians |= _compute_medians(df, dict.fromkeys(out_of_bounds, _UNBOUNDED))
    return {
        name: _imputed_statistics(
            (row for row in moments if row.feature == name), medians.get(name)
        )
        for name in features
    }


def _estimate_median_bounds(
    df: DataFrame, row_count: int, features: Sequence[str], num_std_errors: float
) -> dict[str, Sequence[float]]:
    """Estimate lower and upper bounds that contain each feature's median with high probability."""
    sample_size = row_count ** (2 / 3)
    margin = min(num_std_errors / (2 * sqrt(sample_size)) + 1 / _SKETCH_ACCURACY, 0.5)
    bounds = percentile_approx("value", [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY)
    sample = unpivot_features(
        df.sample(sample_size / row_count, seed=0), features
    ).dropna()
    estimates = name_features(sample.groupBy("feature").agg(bounds), features).collect()
    return dict.fromkeys(features, _UNBOUNDED) | dict(estimates)


def _compute_medians(
    df: DataFrame, bounds: Mapping[str, Sequence[float]]
) -> dict[str, float]:
    """Compute the median of each feature with values. Out-of-bounds medians are non-finite."""
    if not bounds:
        return {}
    features, value = list(bounds), col("value")
    low, high = (lit(list(limits))[col("feature")] for limits in zip(*bounds.values()))
    bucketed = (
        when(value < low, -inf).when(value > high, inf).otherwise(value).alias("value")
    )
    counts = (
        unpivot_features(df, features).dropna().groupBy("feature", bucketed).count()
    )
    return dict(
        name_features(medians_from_counts(counts, ["feature"]), features).collect()
    )


def learn_statistics_before(
    df: DataFrame, seasons: Sequence[int], features: Sequence[str] = FEATURES
) -> dict[int, Statistics]:
    """For each of ``seasons``, compute statistics over all earlier seasons, in two passes total.

    The statistics are meant for scoring ``df`` itself, so medians are only computed for features
    that have nulls in ``df``.
    """
    by_season = unpivot_features(df, features, keep=["season"]).groupBy(
        "feature", "season"
    )
    moments = name_features(by_season.agg(*value_moments()), features).collect()
    medians = {}
    if impute_cols := sorted({row.feature for row in moments if row.missing_n}):
        counts = (
            unpivot_features(df, impute_cols, keep=["season"])
            .dropna()
            .groupBy("feature", "season", "value")
            .count()
            .withColumn("before", explode(lit(list(seasons))))
            .filter(col("season") < col("before"))
            .groupBy("before", "feature", "value")
            .agg(F.sum("count").alias("count"))
        )
        medians_df = name_features(
            medians_from_counts(counts, ["before", "feature"]), impute_cols
        )
        medians = {
            (season, name): median for season, name, median in medians_df.collect()
        }

    def get_prior_stats(season: int, name: str) -> FeatureStatistics:
        prior_moments = (
            row for row in moments if row.feature == name and row.season < season
        )
        return _imputed_statistics(prior_moments, medians.get((season, name)))

    return {
        season: {name: get_prior_stats(season, name) for name in features}
        for season in seasons
    }


def _imputed_statistics(
    moments: Iterable[Row], median: float | None
) -> FeatureStatistics:
    """Merge a feature's per-group moments, treating its nulls as an extra group at the median."""
    moments = list(moments)
    null_count = sum(row.missing_n for row in moments)
    observed = [row for row in moments if row.mean is not None]
    if not observed:
        return FeatureStatistics(null_count)
    min_value = min(row.min_value for row in observed)
    if min_value == max(row.max_value for row in observed):
        return FeatureStatistics(null_count, median, min_value, 1.0)

    groups = [(row.rows_n - row.missing_n, row.mean, row.std_dev) for row in observed]
    if null_count:
        groups.append((null_count, median, 0.0))
    row_count = sum(row.rows_n for row in moments)
    mean = sum(n * mu for n, mu, _ in groups) / row_count
    scale = hypot(
        *(sqrt(n / row_count) * hypot(sigma, mu - mean) for n, mu, sigma in groups)
    )
    return FeatureStatistics(null_count, median, mean, scale or 1.0)


def statistics_table(spark: SparkSession, statistics: Statistics) -> DataFrame:
    """Convert the statistics to a DataFrame with one row per feature."""
    schema = {"feature": "string", "missing_n": "bigint"}
    schema |= dict.fromkeys(("median", "mean", "scale"), "double")
    return create_literal_dataframe(
        spark, schema, [(name, *stats) for name, stats in statistics.items()]
    )
