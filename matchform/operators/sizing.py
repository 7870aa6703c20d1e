"""Size shuffle partitions so that each can be sorted in memory.

Spark sizes a task by its compressed input. Narrow rows that are later widened and sorted need many
times that much memory, so large tables are partitioned based on row count instead.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_TASK = 600_000


def estimate_task_count(rows_n: int) -> int:
    """Return the number of tasks needed to process ``rows_n`` rows."""
    return ceil(rows_n / ROWS_PER_TASK)


def spread(df: DataFrame, keys: Sequence[str], rows_n: int) -> DataFrame:
    """Repartition about ``rows_n`` rows by ``keys``. Spark sizes the partitions of small tables."""
    spark = df.sparkSession
    tasks_n = estimate_task_count(rows_n)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if tasks_n <= min(partitions, spark.sparkContext.defaultParallelism):
        return df.repartition(*keys)
    return df.repartition(tasks_n, *keys)
