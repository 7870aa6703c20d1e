"""Approximate nearest neighbour search by inner product, using learned partitions.

A router trained on a bounded sample assigns each vector to one partition. A query probes its most
probable partitions, and all vectors in them are ranked by exact inner product. The probe count is
tuned empirically: a brute-force search for a sample of queries provides the ground truth, and the
smallest count that reaches the target recall is used.

Input tables need ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its
id is null, or if its vector is null, empty or zero or has a null or non-finite component. Shorter
vectors are zero-padded. Rows are deduplicated by id, keeping the vector that sorts last. An empty
table produces an index that returns no matches.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from matchform.llm.batches import list_array, map_slices
from matchform.llm.router import Router, fit_router
from matchform.operators.per_key import top_n_per_key, last_per_key
from matchform.sources.literal import create_literal_dataframe
from matchform.sources.scratch import stage

log = logging.getLogger(__name__)

_MATCH_SCHEMA = "query_id long, vec_id long, score double, partition int"
_SAMPLES_PER_PARTITION = 32
# Per-task limits: vector components on each side of the cogroup, and scores held in memory.
_BLOCK_VALUES, _SCORES_AT_ONCE = 1 << 22, 1 << 21
_ROUTED_BYTES = 1 << 18
_BLOCK_COUNTS_SCHEMA = {
    "partition": "int",
    "row_blocks": "bigint",
    "query_blocks": "bigint",
}


@dataclass(frozen=True)
class Index:
    """A vector index: the router, the valid vectors with their ``partition``, and partition sizes."""

    router: Router
    rows: DataFrame
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        partitions: int | None = None,
        sample_rows: int = 16_384,
    ) -> "Index":
        """Build an index, training the router on up to ``sample_rows`` vectors sampled by id hash.

        ``partitions`` defaults to the square root of the vector count. Each partition needs 32
        sampled vectors, so increase ``sample_rows`` to get more than 512 partitions.
        """
        valid_df = _clean_vectors(vectors)
        num_rows, dimensions = valid_df.agg(
            count("*"), F.max(size("embedding"))
        ).first()
        sample = _sample(valid_df, sample_rows, "router")
        max_partitions = len(sample) // _SAMPLES_PER_PARTITION
        partitions = max(1, min(partitions or math.isqrt(num_rows), max_partitions))
        router = fit_router(
            _to_matrix(sample["embedding"], dimensions or 1), partitions
        )

        def assign_partitions(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                router.assign(_to_matrix(embeddings, router.dimensions)), pa.int32()
            )

        partition = map_slices(col("embedding"), "int", lambda: assign_partitions)
        indexed_df = stage(valid_df.withColumn("partition", partition))
        return cls(router, indexed_df, _count_by_partition(indexed_df, partitions))

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int | None = None,
        recall: float = 0.95,
    ) -> DataFrame:
        """Return the top ``k`` matches per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

        Ties are broken by the smaller id, and a query never matches its own id. If ``probes`` is
        omitted, it is chosen from ``recall_curve`` to reach the target ``recall``. A query probes
        additional partitions if the first ones contain too few vectors.
        """
        queries = stage(_clean_vectors(queries))
        if probes is None:
            curve = self.recall_curve(queries, k)
            probes = min(len(curve), 1 + int(np.searchsorted(curve, recall)))
            log.info(
                "%d of %d partitions recall %.3f", probes, len(curve), curve[probes - 1]
            )
        routed_df = stage(queries.withColumn("routes", self._routes(probes, k + 1)))
        probes_df = routed_df.select(
            "vec_id", "embedding", explode("routes").alias("partition")
        )
        return _top_k_matches(self._rerank(probes_df, k), k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def recall_curve(
        self, queries: DataFrame, k: int, sample_queries: int = 512
    ) -> np.ndarray:
        """Measure recall against brute force for 1, 2, ... probes, on hash-sampled queries."""
        query_sample = _sample(_clean_vectors(queries), sample_queries, "recall")
        router = self.router
        spark = self.rows.sparkSession
        queries_bc = spark.sparkContext.broadcast(query_sample)

        def search_brute_force(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in map(pa.table, batches):
                yield from _find_k_nearest(
                    queries_bc.value, rows, k, router.dimensions
                ).to_batches()

        exact = _top_k_matches(
            self.rows.mapInArrow(search_brute_force, _MATCH_SCHEMA), k
        ).toArrow()
        if not len(exact):
            return np.ones(router.partitions)
        routes = router.rank(_to_matrix(query_sample["embedding"], router.dimensions))
        query_idx = pc.index_in(exact["query_id"], query_sample["vec_id"]).to_numpy()
        probe_ranks = np.argsort(routes, axis=1)[
            query_idx, exact["partition"].to_numpy()
        ]
        return np.cumsum(np.bincount(probe_ranks, minlength=router.partitions)) / len(
            exact
        )

    def _routes(self, probes: int, min_rows: int) -> Column:
        router, sizes = self.router, self.sizes

        def route(vectors: pa.Array) -> pa.Array:
            ranking = router.rank(_to_matrix(vectors, router.dimensions))
            needs_more_rows = sizes[ranking].cumsum(axis=1) - sizes[ranking] < min_rows
            is_probed = (np.arange(router.partitions) < probes) | needs_more_rows
            return list_array(
                ranking[is_probed].astype(np.int32), is_probed.sum(axis=1)
            )

        return map_slices(col("embedding"), "array<int>", lambda: route, _ROUTED_BYTES)

    def _rerank(self, probes_df: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` matches in each block of a partition for every query probing it.

        To handle skew, a partition with too many vectors or queries is split into blocks on that
        side. Each pair of a row block and a query block is then scored independently.
        """
        dimensions = self.router.dimensions
        query_counts = _count_by_partition(probes_df, len(self.sizes))
        block_counts = zip(
            self._block_counts(self.sizes),
            self._block_counts(query_counts),
            strict=True,
        )
        layout = [
            (partition, *counts)
            for partition, counts in enumerate(block_counts)
            if all(counts)
        ]
        # Safe to broadcast: one row per partition, and the sample size bounds the partition count.
        blocks_df = broadcast(
            create_literal_dataframe(
                probes_df.sparkSession, _BLOCK_COUNTS_SCHEMA, layout
            )
        )

        def group_by_block_pair(
            df: DataFrame, salt_col: str, replicate_col: str
        ) -> DataFrame:
            return (
                df.join(blocks_df, "partition")
                .withColumn(salt_col, pmod(xxhash64("vec_id"), col(salt_col)))
                .withColumn(
                    replicate_col, explode(sequence(lit(0), col(replicate_col) - 1))
                )
                .groupBy("partition", "row_blocks", "query_blocks")
            )

        def rerank(queries: pa.Table, rows: pa.Table) -> pa.Table:
            return _find_k_nearest(queries, rows, k, dimensions)

        query_groups = group_by_block_pair(probes_df, "query_blocks", "row_blocks")
        cogrouped = query_groups.cogroup(
            group_by_block_pair(self.rows, "row_blocks", "query_blocks")
        )
        return cogrouped.applyInArrow(rerank, _MATCH_SCHEMA)

    def _block_counts(self, row_counts: np.ndarray) -> list[int]:
        block_size = min(2 * row_counts.mean(), _BLOCK_VALUES / self.router.dimensions)
        return (
            np.ceil(row_counts / max(block_size, _SAMPLES_PER_PARTITION))
            .astype(int)
            .tolist()
        )


def _count_by_partition(df: DataFrame, partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(partitions)])


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < math.inf, lit(False))

    valid_df = vectors.select(col("vec_id").cast("long"), "embedding").filter(
        col("vec_id").isNotNull()
        & forall("embedding", is_finite)
        & exists("embedding", lambda value: value != 0)
    )
    return last_per_key(valid_df, ["vec_id"], ["embedding"])


def _sample(vectors: DataFrame, max_rows: int, salt: str) -> pa.Table:
    return (
        vectors.orderBy(xxhash64(lit(salt), "vec_id"), "vec_id")
        .limit(max_rows)
        .toArrow()
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(matches, ["query_id"], [desc("score"), "vec_id"], k, "rank")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padded or truncated to ``dimensions`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]


def _find_k_nearest(
    queries: pa.Table, rows: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return the exact ``k`` nearest neighbours in ``rows`` for each query.

    A matrix multiplication selects the candidates. Its rounding depends on a vector's position in
    the matrix, so candidates are rescored in component order to give identical vectors equal scores.
    """
    query_matrix, row_matrix = (
        _to_matrix(table["embedding"], dimensions) for table in (queries, rows)
    )
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = rows["vec_id"].to_numpy()
    tolerance = (
        1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(row_matrix).max(initial=0)
    )
    kth = min(k + 1, len(rows))
    batch_size = max(1, _SCORES_AT_ONCE // max(1, len(rows)))
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for start in range(0, len(queries) if kth else 0, batch_size):
        approx_scores = query_matrix[start : start + batch_size] @ row_matrix.T
        cutoff = (
            np.partition(approx_scores, -kth, axis=1)[:, -kth]
            - tolerance[start : start + batch_size]
        )
        is_not_self = query_ids[start : start + batch_size, None] != vec_ids
        query_idx, row_idx = np.nonzero(
            (approx_scores >= cutoff[:, None]) & is_not_self
        )
        query_idx += start
        scores = np.zeros(len(query_idx))
        for component in range(dimensions):
            scores += (
                query_matrix[query_idx, component] * row_matrix[row_idx, component]
            )
        order = np.lexsort([vec_ids[row_idx], -scores, query_idx])
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        results.append((query_idx[top_k], row_idx[top_k], scores[top_k]))
    query_idx, row_idx, scores = map(np.concatenate, zip(*results, strict=True))
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": vec_ids[row_idx],
            "score": scores,
            "partition": rows["partition"].to_numpy()[row_idx],
        }
    )
