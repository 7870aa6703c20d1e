"""Near deduplication using LSH forest candidates and exact verification on full shingle sets.

Connected candidates form a cluster (the ``hood`` column), and only clustered documents are read
again. Each cluster is split into blocks of bounded size, and a task computes the shingle overlap of
two blocks as a matrix product. It emits at most one edge per document rather than every pair.

Nearly all clusters fit in one block. A large cluster is first compared along a tree of its blocks,
which connects large groups of duplicates in linear time. Another linear pass prunes documents with
too many unique shingles to match any other, such as pages that only share boilerplate. Remaining
documents outside the largest component (outliers) are then compared against all blocks, so no match
within a cluster is missed. Only this last step can be superlinear: its cost is the number of
outliers times the cluster size.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from matchform.llm.components import EDGE_SCHEMA, connected_components, spanning_edges
from matchform.llm.expressions import text_or_empty
from matchform.llm.lsh_forest import LshForest, candidate_edges, signature
from matchform.llm.screening import split_by_bitmap_filter
from matchform.llm.shingles import exact_sets, intersection_sizes
from matchform.llm.unshared_shingles import count_unshared
from matchform.operators.per_key import top_n_per_key
from matchform.operators.salting import salted_join
from matchform.sources.scratch import stage, stage_result

# Minimum block size when splitting for parallelism, followed by limits on the average block size.
_SMALL_BLOCK_DOCS = 32
_MAX_BLOCK_DOCS = 1024
_MAX_BLOCK_SHINGLES = 500_000
_TREE_FAN_OUT = 8

Sizes = Column | np.ndarray


@dataclass(frozen=True)
class Similarity:
    """Documents match if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``threshold``. The check uses integer arithmetic, so pairs exactly at the threshold match.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle has a word at least, and a threshold lies in (0, 1]"
            )

    def is_reached(self, overlap: Sizes, union_size: Sizes) -> Sizes:
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return overlap * ratio.denominator >= union_size * ratio.numerator


def near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag per row.

    Each component is identified by its smallest id, which is the one kept. Texts of any length are
    compared in full; see ``shingles`` for how they are shingled. Null or blank texts match nothing.
    Rows sharing an id form one document, which can match on any of its texts. Rows with a null id
    get a null component and are kept. Other columns are ignored, and empty input returns no rows.
    """

    def label_documents() -> DataFrame:
        node = col("doc_id").cast("long").alias("node")
        texts = docs.select(node, text_or_empty().alias("text")).withColumn(
            "body", xxhash64("text")
        )
        hashed = texts.withColumn(
            "signature", signature(forest, col("text"), similarity.width)
        )
        hashed = stage(hashed.select("node", "body", "signature.*"))
        eligible = hashed.filter(col("node").isNotNull() & (col("n_shingles") > 0))

        candidates = connected_components(
            candidate_edges(forest, eligible, similarity.threshold)
        )
        clusters = candidates.select("node", col("parent").alias("hood")).union(
            candidates.select("parent", "parent").distinct()
        )
        members = eligible.select("node", "body", "n_shingles").distinct()
        members = stage(members.join(clusters, "node"))
        candidate_texts, _ = split_by_bitmap_filter(texts, members, "node")
        members = stage(candidate_texts.join(members.hint("merge"), ["node", "body"]))
        components = _verify_components(members, similarity)

        component_id = coalesce("parent", "node")
        doc_sizes = hashed.select("node", "body", "n_shingles")
        return salted_join(doc_sizes, components, ["node"], ["body"], "left").select(
            col("node").alias("doc_id"),
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("node")).alias("kept"),
        )

    return stage_result(docs.sparkSession, label_documents)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return the rows ``near_duplicates`` keeps, preserving all columns regardless of their names.

    Rows sharing an id are deduplicated using a hash of their values as the tiebreaker.
    """
    labelled = near_duplicates(docs, similarity, forest).dropna(subset="doc_id")
    dup_ids = stage(
        labelled.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    candidates, passthrough = split_by_bitmap_filter(rows, dup_ids, "doc_id")
    retained = candidates.join(
        dup_ids.filter("NOT kept").hint("merge"), "doc_id", "left_anti"
    )
    retained = top_n_per_key(
        retained, ["doc_id"], [xxhash64(col("row").cast("string"))]
    )
    return retained.union(passthrough).select("row.*")


def _verify_components(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the exact components of each cluster, in the ``connected_components`` format."""
    members = members.withColumn("label", col("node"))
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    layout = members.groupBy("hood").agg(
        _block_count(tasks, lit(True)).alias("blocks"),
        F.min("n_shingles").alias("smallest"),
    )
    layout = stage(layout.filter(col("blocks") > 1))
    blocked = salted_join(members, layout, ["hood"], ["node", "body"], "left").fillna(
        {"blocks": 1}
    )
    blocked = blocked.withColumn("block", _assign_block(col("blocks")))
    initial = connected_components(
        _compare_blocks(blocked, _adjacent_tree_blocks(), similarity)
    )

    large_clusters = blocked.filter(col("blocks") > 2).join(initial, "node", "left")
    large_clusters = large_clusters.withColumn("label", coalesce("parent", "node"))
    # Exact duplicates within a component have the same matches, so keep one representative.
    large_clusters = stage(top_n_per_key(large_clusters, ["label", "text"], ["node"]))
    if large_clusters.isEmpty():
        return initial
    candidates = stage(
        _prune_candidates(large_clusters, similarity).select(members.columns)
    )
    merged = connected_components(_compare_stragglers(candidates, tasks, similarity))
    root_mapping = merged.select(
        col("node").alias("parent"), col("parent").alias("above")
    )
    relabelled = salted_join(initial, root_mapping, ["parent"], ["node"], "left")
    return relabelled.select("node", coalesce("above", "parent").alias("parent")).union(
        merged
    )


def _prune_candidates(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep documents whose Jaccard upper bound meets the threshold. The bound assumes a match that
    has all their shared shingles and is as small as the cluster minimum (``smallest``) allows.
    """
    with_counts = members.join(
        count_unshared(members, similarity.width), ["hood", "body"], "left"
    )
    max_overlap = col("n_shingles") - zeroifnull("unshared_n")
    min_union_size = col("n_shingles") + greatest(col("smallest") - max_overlap, lit(0))
    return with_counts.filter(similarity.is_reached(max_overlap, min_union_size))


def _compare_stragglers(
    members: DataFrame, tasks: int, similarity: Similarity
) -> DataFrame:
    """Compare rows outside a cluster's largest component to all its blocks; return label edges."""
    component_sizes = members.groupBy("hood", "label").count()
    largest = top_n_per_key(component_sizes, ["hood"], [desc("count"), "label"])
    largest = largest.select("hood", col("label").alias("largest"))
    is_outlier = col("label") != col("largest")
    with_largest = salted_join(members, largest, ["hood"], ["node", "body"])
    layout = with_largest.groupBy("hood", "largest").agg(
        _block_count(2 * math.isqrt(tasks), is_outlier).alias("outer"),
        _block_count(2 * math.isqrt(tasks), ~is_outlier).alias("inner"),
    )

    n_outer, n_inner = col("outer"), col("inner")
    blocked = salted_join(
        members, stage(layout.filter(n_outer > 0)), ["hood"], ["node", "body"]
    )
    block = when(is_outlier, _assign_block(n_outer)).otherwise(
        n_outer + _assign_block(n_inner)
    )
    last_block = when(is_outlier, n_outer + n_inner).otherwise(n_outer) - 1
    partners = array_remove(sequence(lit(0), last_block), col("block"))
    return _compare_blocks(blocked.withColumn("block", block), partners, similarity)


def _block_count(parallelism: int, condition: Column) -> Column:
    """Build a block count aggregate that targets ``parallelism``, subject to block size limits."""
    sizes = when(condition, col("n_shingles"))
    return greatest(
        least(ceil(count(sizes) / _SMALL_BLOCK_DOCS), lit(parallelism)),
        ceil(count(sizes) / _MAX_BLOCK_DOCS),
        ceil(F.sum(sizes) / _MAX_BLOCK_SHINGLES),
    )


def _assign_block(blocks: Column) -> Column:
    return pmod(xxhash64("body", "node"), blocks)


def _adjacent_tree_blocks() -> Column:
    """Return the children and parent of each row's block. The root is its own parent."""
    block = col("block")
    children = sequence(block * _TREE_FAN_OUT + 1, (block + 1) * _TREE_FAN_OUT)
    parent = floor(greatest(block - 1, lit(0)) / _TREE_FAN_OUT)
    return array_append(F.filter(children, lambda child: child < col("blocks")), parent)


def _compare_blocks(
    members: DataFrame, partners: Column, similarity: Similarity
) -> DataFrame:
    """Compare each block with its ``partners`` and return edges between matching rows' labels."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        texts = tile["text"].combine_chunks().dictionary_encode()
        shingle_sets = exact_sets(texts.dictionary, similarity.width)
        overlaps = intersection_sizes(shingle_sets)
        union_sizes = shingle_sets.sizes[:, None] + shingle_sets.sizes - overlaps
        left, right = np.nonzero(similarity.is_reached(overlaps, union_sizes))
        # Pick one canonical label per distinct text and connect its duplicates' labels to it.
        labels = tile["label"].to_numpy()
        text_ids = texts.indices.to_numpy()
        canonical = labels[np.unique(text_ids, return_index=True)[1]]
        return spanning_edges(
            np.concatenate([labels, canonical[left]]),
            canonical[np.concatenate([text_ids, right])],
        )

    paired = members.select(
        "hood", "block", "label", "text", explode(partners).alias("partner")
    )
    tiles = paired.withColumn("tile", sort_array(array("block", "partner")))
    return (
        tiles.drop("block", "partner")
        .groupBy("hood", "tile")
        .applyInArrow(compare_tile, EDGE_SCHEMA)
    )
