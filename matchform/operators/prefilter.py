"""Bloom-style prefilters that reduce the shuffle for joins in which few rows match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Caps the broadcast at 2**25 bits. With about that many distinct keys, the filter stops helping.
_MAX_BITMAP_WORDS = 2**19
_WORD, _BITS = "_word", "_bits"


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``keys`` may occur in ``lookup``, without shuffling ``df``.

    False positives are possible, so an exact join must follow. Key types must match on both sides.
    ``lookup`` is scanned an extra time, so pass a stored or staged table.
    """
    return split_candidate_matches(df, lookup, keys)[0]


def split_candidate_matches(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``lookup`` and rows that definitely do not."""
    word_index, bit_mask = _get_bitmap_position(xxhash64(*keys))
    return _split_by_bitmap(
        df,
        keys,
        lookup.groupBy(word_index.alias(_WORD)).agg(bit_or(bit_mask).alias(_BITS)),
    )


def split_candidate_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may have duplicate ``keys`` and rows that are definitely unique.

    Only a hash of each row's keys is shuffled. ``df`` is scanned three times.
    """
    # Most keys are unique, so map-side aggregation would only waste memory.
    hashes = df.select(xxhash64(*keys).alias("key_hash")).repartition("key_hash")
    counts = hashes.groupBy("key_hash").count()
    word_index, bit_mask = _get_bitmap_position(col("key_hash"))
    duplicate_bits = (
        counts.filter(col("count") > 1)
        .select(word_index.alias(_WORD), bit_mask.alias(_BITS))
        .distinct()
    )
    return _split_by_bitmap(
        df, keys, duplicate_bits.groupBy(_WORD).agg(F.sum(_BITS).alias(_BITS))
    )


def _get_bitmap_position(key_hash: Column) -> tuple[Column, Column]:
    """Return the bitmap word index and bit mask for a hash."""
    bit_index = shiftrightunsigned(key_hash, 58).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    return pmod(key_hash, lit(_MAX_BITMAP_WORDS)), bit_mask


def _split_by_bitmap(
    df: DataFrame, keys: Sequence[str], bitmap: DataFrame
) -> tuple[DataFrame, DataFrame]:
    word_index, bit_mask = _get_bitmap_position(xxhash64(*keys))
    is_set = (word_index == col(_WORD)) & (col(_BITS).bitwiseAND(bit_mask) != 0)
    bitmap = broadcast(bitmap)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")
