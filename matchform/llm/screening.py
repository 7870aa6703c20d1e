"""Bitmap pre-filtering for joins, to avoid shuffling texts that cannot match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    zeroifnull,
)

# Caps the size of the broadcast bitmap. More keys than bits only raises the false positive rate.
_BITMAP_WORDS = 1 << 21


def split_by_bitmap_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on the integer join ``key``.

    ``keys_df`` grows with the corpus and cannot be broadcast, but a fixed-size bitmap of its keys
    can. Only rows that pass the filter need to be shuffled for the exact join.
    """
    word_index = pmod(shiftright(key, 6), lit(_BITMAP_WORDS))
    bit_mask = expr(f"shiftleft(1L, int({key} & 63))")
    bitmap_df = keys_df.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    joined_df = df.join(broadcast(bitmap_df), word_index == col("word"), "left")
    may_match = zeroifnull(col("bits").bitwiseAND(bit_mask)) != 0
    return joined_df.filter(may_match).select(df.columns), joined_df.filter(
        ~may_match
    ).select(df.columns)
