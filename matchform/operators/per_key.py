"""Select the first or last N rows per key.

Spark runs a filtered ``row_number`` as a window group limit on both sides of the shuffle. Each map
task emits at most ``count`` rows per key, so even a heavily skewed key costs no more after the
shuffle than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

_RANK_COLUMN = "_rank"


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int = 1,
    rank_as: str | None = None,
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based rank in ``rank_as`` if given."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = rows.withColumn(_RANK_COLUMN, rank).filter(col(_RANK_COLUMN) <= count)
    return (
        top_rows.withColumnRenamed(_RANK_COLUMN, rank_as)
        if rank_as
        else top_rows.drop(_RANK_COLUMN)
    )


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int = 1,
    rank_as: str | None = None,
) -> DataFrame:
    """Return the last ``count`` rows per key by ``order``, treating null as the lowest value."""
    return top_n_per_key(rows, keys, [desc(column) for column in order], count, rank_as)
