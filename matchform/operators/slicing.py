"""Range-partition the oversized groups of an ordered table into slices of similar size.

Slice boundaries come from a random sample, so they follow the data distribution: a skewed team key
can be split within a single busy day as well as across its history. The sample only affects how
work is distributed. Every row is processed, and results do not depend on the boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    floor,
    from_json,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from matchform.operators.sizing import estimate_task_count

MIN_SLICE_ROWS_SETTING = "spark.matchform.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 10_000

# Bounds the sample size, boundary count and per-slice state, regardless of table size.
MAX_SLICES = 32_768

_SLICES_PER_PARTITION = 8
_SAMPLED_ROWS_PER_SLICE = 32
# A group is split once it would fill this many slices, which is half an average shuffle partition.
_OVERSIZED_GROUP_FACTOR = 4


@dataclass(frozen=True)
class SlicingPlan:
    """Expressions that assign each row of a table to a slice."""

    is_sliced: Column
    """Whether the row's group is split into slices."""

    slice_no: Column
    """Slice number, consecutive within a split group and constant within an unsplit one."""


def plan_slicing(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    min_length: int = 0,
    rows_n: int | None = None,
) -> SlicingPlan | None:
    """Plan how to split groups too large for one task, or return None if there are none.

    Every slice except a group's last has at least ``min_length`` rows, provided that ``order``
    is unique within a group. Triggers a count of ``df`` unless ``rows_n`` is given.
    """
    conf = df.sparkSession.conf
    rows_n = df.count() if rows_n is None else rows_n
    partitions = max(
        int(conf.get("spark.sql.shuffle.partitions")), estimate_task_count(rows_n)
    )
    min_slice_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    slices_n = min(partitions * _SLICES_PER_PARTITION, MAX_SLICES)
    slice_rows = max(min_slice_rows, min_length, rows_n // slices_n)
    if rows_n < slice_rows * _OVERSIZED_GROUP_FACTOR:
        return None

    sort_columns = [
        col(column) if isinstance(column, str) else column for column in (*keys, *order)
    ]
    sort_key = struct(
        *(column.alias(f"part_{index}") for index, column in enumerate(sort_columns))
    )
    key_hash = xxhash64(*keys)

    stride = min(slice_rows, max(_SAMPLED_ROWS_PER_SLICE, min_length))
    sample = df.sample(stride / slice_rows, seed=0).select(
        *keys, sort_key.alias("position")
    )
    boundaries = (
        _compute_slice_boundaries(sample, keys, stride)
        .select(key_hash, to_json("position"))
        .collect()
    )
    if not boundaries:
        return None

    key_hashes, starts = zip(*boundaries, strict=True)
    starts_type = ArrayType(sample.schema["position"].dataType)
    sorted_starts = sort_array(from_json(lit(f"[{','.join(starts)}]"), starts_type))
    is_sliced = key_hash.isin(sorted(set(key_hashes)))
    slice_no = when(
        is_sliced, _count_at_most(sorted_starts, len(starts), sort_key)
    ).otherwise(0)
    return SlicingPlan(is_sliced, slice_no)


def _compute_slice_boundaries(
    sample: DataFrame, keys: Sequence[str], stride: int
) -> DataFrame:
    """Return the lower bound of each slice after the first, at ``stride`` sampled rows per slice."""
    group_window = Window.partitionBy(*keys)
    numbered = sample.withColumns(
        {
            "slice_no": floor(
                (row_number().over(group_window.orderBy("position")) - 1) / stride
            ),
            "sampled_n": F.count("*").over(group_window),
        }
    )
    is_oversized = col("sampled_n") >= stride * _OVERSIZED_GROUP_FACTOR
    return (
        numbered.filter(is_oversized & (col("slice_no") > 0))
        .groupBy(*keys, "slice_no")
        .agg(F.min("position").alias("position"))
    )


def _count_at_most(sorted_values: Column, length: int, value: Column) -> Column:
    """Count how many of the ``length`` sorted values are at most ``value``, using binary search."""
    steps = array(*(lit(1 << bit) for bit in reversed(range(length.bit_length()))))

    def advance(count: Column, step: Column) -> Column:
        return count + when(
            get(sorted_values, count + step - 1) <= value, step
        ).otherwise(0)

    return aggregate(steps, lit(0), advance)
