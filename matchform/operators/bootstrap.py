"""Bootstrap confidence intervals for accuracy and AUC, without copying rows per resample.

Sampling n rows with replacement is a multinomial draw over the class counts of each distinct score.
The draw is split into two steps that give the same distribution: first across score ranges, then
within each range. Each task resamples one range and emits four partial aggregates per resample,
which Spark combines into every resample's exact accuracy and AUC.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    lit,
    percentile,
    row_number,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from matchform.functions.scoring import predicted_class
from matchform.operators.roc import area_under_curve, count_scores, rank_scores
from matchform.operators.salting import salted_join
from matchform.sources.scratch import stage

# These control how a group is partitioned across tasks, not the distribution of its resamples.
_MIN_RANGE_ROWS, _MAX_RANGES = 4_096, 4_096
_DRAWS_PER_BATCH = 1 << 21
_TOTALS_SCHEMA = "range_no long, resample long, positives double, negatives double, won double, correct double"


def bootstrap_intervals(
    predictions: DataFrame,
    keys: Sequence[str],
    confidence_level: float = 0.95,
    num_resamples: int = 2_000,
    seed: int = 42,
) -> DataFrame:
    """Compute each group's exact accuracy and AUC, with percentile bootstrap intervals.

    A single-class resample has no AUC and is excluded from the AUC interval.
    """
    keys = list(keys)
    positives = col("positives")
    negatives = col("negatives")
    ranked = rank_scores(count_scores(predictions, keys), keys)
    ranked = stage(ranked.withColumn("prediction", predicted_class(col("score"))))
    game_count = F.sum(positives + negatives)
    correct_count = F.sum(when(col("prediction") == 1, positives).otherwise(negatives))
    accuracy = try_divide(correct_count, game_count).alias("accuracy")
    auc = area_under_curve().alias("auc")
    point_estimates = stage(
        ranked.groupBy(*keys).agg(game_count.alias("games_n"), accuracy, auc)
    )

    range_size = greatest(ceil(col("games_n") / _MAX_RANGES), lit(_MIN_RANGE_ROWS))
    range_no = floor((col("positives_below") + col("negatives_below")) / range_size)
    scores = salted_join(
        ranked.filter(positives + negatives > 0), point_estimates, keys, ["score"]
    )
    totals = _resample_ranges(
        scores.withColumn("range_no", range_no), keys, num_resamples, seed
    )

    cumulative_window = Window.partitionBy(*keys, "resample").orderBy("range_no")
    negatives_below = F.sum(negatives).over(cumulative_window) - negatives
    metrics = (
        totals.withColumn("won", col("won") + positives * negatives_below)
        .groupBy(*keys, "resample")
        .agg(
            (F.sum("correct") / game_count).alias("accuracy"),
            try_divide(F.sum("won"), F.sum(positives) * F.sum(negatives)).alias("auc"),
        )
    )

    def build_bounds(metric: str) -> list[Column]:
        quantiles = {
            "low": (1 - confidence_level) / 2,
            "high": (1 + confidence_level) / 2,
        }
        return [
            percentile(metric, q).alias(f"{metric}_{side}")
            for side, q in quantiles.items()
        ]

    intervals = metrics.groupBy(*keys).agg(
        *build_bounds("accuracy"), *build_bounds("auc")
    )
    return point_estimates.join(intervals, keys, "left").select(
        *keys,
        "games_n",
        "accuracy",
        "accuracy_low",
        "accuracy_high",
        "auc",
        "auc_low",
        "auc_high",
    )


def _resample_ranges(
    scores: DataFrame, keys: list[str], num_resamples: int, seed: int
) -> DataFrame:
    """Compute partial aggregates per score range and resample.

    These count the sampled positives and negatives, the concordant pairs within the range
    (``won``, with ties counting half), and the correct predictions.
    """
    sizes = scores.groupBy(*keys, "range_no").agg(
        expr("sum(positives + negatives) AS rows_n")
    )
    ordered_window = Window.partitionBy(*keys).orderBy("range_no")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_info = sizes.withColumn("place", row_number().over(ordered_window) - 1)
    range_info = range_info.withColumn(
        "sizes", collect_list("rows_n").over(full_window)
    )
    schema = StructType(
        [*(scores.schema[key] for key in keys), *StructType.fromDDL(_TOTALS_SCHEMA)]
    )

    # Nested functions are pickled by value, so executors do not need this package installed.
    def resample(
        key: tuple[pa.Scalar, ...], range_info: pa.Table, bins: pa.Table
    ) -> pa.Table:
        range_idx = range_info["place"][0].as_py()
        sizes = np.array(range_info["sizes"][0].as_py())
        # Every task in a group repeats this seeded draw and takes the sample sizes for its range.
        shared_rng = np.random.default_rng(seed)
        sample_sizes = shared_rng.multinomial(
            sizes.sum(), sizes / sizes.sum(), num_resamples
        )[:, range_idx]
        bins = bins.sort_by("score")
        counts = np.concatenate([bins["positives"], bins["negatives"]])
        predicts_win = bins["prediction"].to_numpy() == 1
        rng = np.random.default_rng([seed, range_idx])
        batch_size = max(1, _DRAWS_PER_BATCH // len(counts))
        totals = []
        for start in range(0, num_resamples, batch_size):
            draws = rng.multinomial(
                sample_sizes[start : start + batch_size], counts / counts.sum()
            )
            positives, negatives = np.hsplit(draws.astype(float), 2)
            concordant = positives * (negatives.cumsum(axis=1) - negatives / 2)
            correct = np.where(predicts_win, positives, negatives)
            totals.append(
                [arr.sum(axis=1) for arr in (positives, negatives, concordant, correct)]
            )
        key_columns = [pa.repeat(value, num_resamples) for value in key]
        return pa.table(
            [*key_columns, np.arange(num_resamples), *np.hstack(totals)], schema.names
        )

    bins = scores.select(
        *keys, "range_no", "score", "prediction", "positives", "negatives"
    )
    ranges = (
        stage(range_info)
        .groupBy(*keys, "range_no")
        .cogroup(bins.groupBy(*keys, "range_no"))
    )
    return ranges.applyInArrow(resample, schema)
