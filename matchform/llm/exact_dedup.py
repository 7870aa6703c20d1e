"""Exact deduplication using salted aggregation to handle skew.

Duplicates are aggregated in three steps, each of which groups by the full text rather than by
its digest alone:

1. each input partition reduces its duplicates to one representative before the shuffle;
2. these are aggregated by digest and salt, so even a text in a third of all rows overloads no task;
3. the per-salt results for each digest are merged.

A non-skewed digest has a single salt and skips the last step, so most text is shuffled only
once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    max_by,
    sha2,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from matchform.llm.expressions import text_or_empty
from matchform.operators.salting import (
    SALTS,
    find_skewed_keys,
    salted_join,
    with_salt_count,
)
from matchform.sources.scratch import stage

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 text as lowercase hex."""
    return sha2(text, 256)


def exact_duplicates(docs: DataFrame, hash_fn: Digest = sha256) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text ``digest`` per row.

    Duplicates are identical texts of any length, with null treated as empty. The largest ``doc_id``
    in each group is kept. A null id ranks last and is kept only if all ids in its group are null.
    Repeated rows are each counted and get the same result. Other columns are ignored, and empty
    input returns no rows. Hash collisions do not merge distinct texts.
    """
    hashed = _hash_contents(docs, hash_fn, struct("doc_id"))
    members = stage(hashed.select("row.doc_id", "digest"))
    deduped = _deduplicate_contents(
        hashed, stage(find_skewed_keys(members, ["digest"]))
    ).select("digest", "content", col("row.doc_id").alias("keep_id"), "group_size")
    groups = stage(deduped.drop("content"))
    if groups.groupBy("digest").count().filter(col("count") > 1).isEmpty():
        # Grouping by content found no hash collisions, so the digest alone is a safe join key.
        matched = salted_join(members, groups, ["digest"], spread_by=["doc_id"])
    else:
        members = hashed.select("row.doc_id", "digest", "content")
        matched = salted_join(
            members, deduped, ["digest", "content"], spread_by=["doc_id"]
        )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return matched.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame, hash_fn: Digest = sha256) -> DataFrame:
    """Return exactly one row per distinct text, preserving all columns regardless of their names.

    Keeps the same row as ``exact_duplicates``. Ties on id are broken by a hash of the other
    columns, so the result is deterministic.
    """
    # The text is already shuffled as the grouping key, so the row only records whether it was null.
    placeholder = when(col("text").isNotNull(), lit(""))
    hashed = _hash_contents(docs, hash_fn, struct("*").withField("text", placeholder))
    deduped = _deduplicate_contents(hashed, stage(find_skewed_keys(hashed, ["digest"])))
    restored_row = col("row").withField("text", concat("row.text", "content"))
    return deduped.select(restored_row.alias("row")).select("row.*")


def _hash_contents(docs: DataFrame, hash_fn: Digest, row: Column) -> DataFrame:
    text = text_or_empty()
    return docs.select(
        hash_fn(text).alias("digest"), text.alias("content"), row.alias("row")
    )


def _deduplicate_contents(hashed: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Return each distinct content with its digest, representative ``row`` and ``group_size``."""
    # Salt by partition id so that Spark's partial aggregation deduplicates map-side.
    salted = with_salt_count(hashed, skewed_keys, ["digest"]).withColumns(
        {"salt": spark_partition_id() % col(SALTS), "group_size": lit(1)}
    )
    deduped_per_salt = _select_representatives(
        salted, "digest", SALTS, "salt", "content"
    )
    non_skewed = deduped_per_salt.filter(col(SALTS) == 1).drop(SALTS, "salt")
    skewed = deduped_per_salt.filter(col(SALTS) > 1)
    return non_skewed.unionByName(_select_representatives(skewed, "digest", "content"))


def _select_representatives(df: DataFrame, *keys: str) -> DataFrame:
    precedence = struct("row.doc_id", xxhash64(col("row").cast("string")))
    return df.groupBy(*keys).agg(
        max_by("row", precedence).alias("row"), F.sum("group_size").alias("group_size")
    )
