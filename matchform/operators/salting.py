"""Salted joins for tables with skewed keys.

The rows of a skewed key are distributed across several salt values, and the few matching lookup
rows are replicated for each salt. The join then uses both the key and the salt.
"""

from collections.abc import Sequence
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Caps the broadcast, which takes 16 bytes per key. Any excluded key has under 0.01% of the rows.
MAX_SKEWED_KEYS = 10_000
SALT, SALTS = "_salt", "_salts"

_ROWS_PER_SALT = 64
_KEY_HASH_COLUMN = "_key_hash"


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting skewed keys by a hash of ``spread_by``.

    ``lookup`` should have few rows per key, and key types must match on both sides. Skew detection
    scans ``rows`` an extra time, so pass a stored or staged table, or supply one with the same keys
    through ``counted_in``.
    """
    skewed_keys = find_skewed_keys(rows if counted_in is None else counted_in, keys)
    salted = _assign_salt(with_salt_count(rows, skewed_keys, keys), spread_by)
    replicated_lookup = explode_salts(with_salt_count(lookup, skewed_keys, keys))
    return salted.join(replicated_lookup, [*keys, SALT], how).drop(SALT)


def with_salt_per_key(
    rows: DataFrame,
    skewed_keys: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add a salt column named ``key + SALT`` for each of ``keys``, for reuse across joins."""
    for key in keys:
        rows = with_salt_count(rows, skewed_keys, [key]).withColumnRenamed(
            SALTS, key + SALTS
        )
    count_columns = [key + SALTS for key in keys]
    # A salt that is uniform over the product of the counts is also uniform modulo each count.
    salted = _assign_salt(
        rows.withColumn(SALTS, prod(map(col, count_columns))), spread_by
    )
    salt_columns = {key + SALT: pmod(SALT, key + SALTS) for key in keys}
    return salted.withColumns(salt_columns).drop(SALT, *count_columns)


def compute_salt_count(spark: SparkSession, rows_n: Column) -> Column:
    """Return ``SALTS`` for a key with ``rows_n`` rows, capped at the shuffle partition count."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return least(ceil(rows_n / _ROWS_PER_SALT), lit(partitions)).alias(SALTS)


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], within: str | None = None
) -> DataFrame:
    """Return the hashes of the most frequent keys, each with its salt count in ``SALTS``.

    If ``within`` is given, a key's frequency is its largest row count for any value of that column.
    """
    key_hash = xxhash64(*keys).alias(_KEY_HASH_COLUMN)
    if within is None:
        counts = rows.groupBy(key_hash).count()
    else:
        subgroup_counts = rows.groupBy(key_hash, within).count()
        counts = subgroup_counts.groupBy(_KEY_HASH_COLUMN).agg(
            F.max("count").alias("count")
        )
    return (
        counts.filter(col("count") > _ROWS_PER_SALT)
        .orderBy(desc("count"), _KEY_HASH_COLUMN)
        .limit(MAX_SKEWED_KEYS)
        .select(_KEY_HASH_COLUMN, compute_salt_count(rows.sparkSession, col("count")))
    )


def with_salt_count(
    rows: DataFrame, skewed_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the ``SALTS`` column, defaulting to 1 for keys that are not in ``skewed_keys``."""
    joined = rows.join(
        broadcast(skewed_keys), xxhash64(*keys) == col(_KEY_HASH_COLUMN), "left"
    )
    return joined.withColumn(SALTS, coalesce(SALTS, lit(1))).drop(_KEY_HASH_COLUMN)


def _assign_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Assign each row a ``SALT`` by hashing ``spread_by``, then drop ``SALTS``."""
    return rows.withColumn(SALT, pmod(xxhash64(*spread_by), col(SALTS))).drop(SALTS)


def explode_salts(rows: DataFrame) -> DataFrame:
    """Replicate each row once per ``SALT`` value, then drop ``SALTS``."""
    return rows.withColumn(SALT, explode(sequence(lit(0), col(SALTS) - 1))).drop(SALTS)
