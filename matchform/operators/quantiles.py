"""Exact medians that, unlike Spark's ``median``, never collect a column into a single buffer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from matchform.operators.lookback import RunningTotal, look_back
from matchform.sources.scratch import stage


def medians_from_counts(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ``median`` from the ``count`` of each distinct non-null ``value``.

    For an even number of values, the median is the mean of the two middle ones.
    """
    value_counts = stage(value_counts)
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("count").alias("size"))
    cumulative_counts = look_back(
        value_counts, keys, ["value"], {"below": RunningTotal(col("count"))}
    )
    count_below = col("below")
    group_size = col("size")
    is_middle = (2 * count_below <= group_size) & (
        2 * (count_below + col("count")) >= group_size
    )
    return (
        cumulative_counts.join(group_sizes, list(keys))
        .filter(is_middle)
        .groupBy(*keys)
        .agg(avg("value").alias("median"))
    )
