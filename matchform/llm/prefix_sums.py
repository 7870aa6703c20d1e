"""Skew-resistant running totals that stay distributed even if one key has most or all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct, zeroifnull

from matchform.sources.scratch import stage

_RANGE = "_range"
_SLICE = "_slice"
_OPENING = "_opening"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column
) -> DataFrame:
    """Add a per-key cumulative sum, including the current row, for each of ``values``.

    Rows are range-partitioned evenly regardless of key skew, and no window spans two partitions:
    each is offset by the key's totals in the preceding ones. Null is treated as a regular key.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        _RANGE, spark_partition_id()
    )
    # Range boundaries are resampled on every evaluation, so materialize to keep them stable.
    staged_df = stage(partitioned_df).withColumn(_SLICE, struct(*keys, _RANGE))

    def cumsum(value: Column | str, window: WindowSpec, frame_end: int) -> Column:
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    subtotals_df = staged_df.groupBy(*keys, _RANGE).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    key_window = Window.partitionBy(*keys).orderBy(_RANGE)
    offsets_df = subtotals_df.select(
        struct(*keys, _RANGE).alias(_SLICE),
        struct(*(cumsum(name, key_window, -1).alias(name) for name in values)).alias(
            _OPENING
        ),
    )
    slice_window = Window.partitionBy(_SLICE).orderBy(*order_by)
    totals = {
        name: zeroifnull(col(_OPENING)[name])
        + cumsum(value, slice_window, Window.currentRow)
        for name, value in values.items()
    }
    return (
        staged_df.join(offsets_df, _SLICE)
        .withColumns(totals)
        .drop(_RANGE, _SLICE, _OPENING)
    )
