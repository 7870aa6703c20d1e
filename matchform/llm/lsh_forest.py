"""Near-duplicate candidate generation with an LSH forest (Bawa, Condie and Ganesan 2005).

Each tree sorts the documents by a few labels from their MinHash signatures, so documents with a
long common prefix are adjacent. There is no fixed band width. Each prefix is extended until its
bucket holds at most ``leaf_size`` documents: one label for distinctive texts, more for texts that
share boilerplate. Candidates are documents in the same leaf, plus adjacent documents, which have
the longest common prefixes and connect neighbouring leaves.

Each additional label also separates some similar pairs. A bucket that is still overfull at the
maximum safe depth for the threshold is therefore connected as a whole, regardless of its size or
the similarity of its documents, and left to exact verification.

The trees are range-partitioned, so skewed buckets are split across tasks like any other key range.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode
from pyspark.sql.pandas.types import from_arrow_schema

from matchform.llm.batches import list_array, map_slices
from matchform.llm.components import EDGE_SCHEMA, spanning_edges
from matchform.llm.shingles import hashed_sets, min_hashes
from matchform.sources.scratch import stage

# A key is the tree id followed by labels. Candidates share the tree id and at least one label.
_LABEL, _SHORTEST_PREFIX = np.dtype(">u2"), 2
# The sketch filter has a false negative rate of about 1 in 50,000 for pairs at the threshold.
_SKETCH_DEVIATIONS = 4.5
# A depth is safe if the probability that every tree separates such a pair is at most that rate.
_BOUNDARY_SPLIT_RATE = 1 / 50_000

# A partition scan emits edges, plus its first and last entries tagged with a boundary id (`seam`).
_SCAN_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "parent": pa.int64(),
        "seam": pa.int64(),
        "key": pa.binary(),
        "sketch": pa.binary(),
    }
)


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters. At depth ``d``, each tree misses a pair with similarity ``s`` with
    probability at most ``1 - s**d``. The pair is a false negative only if every tree misses it.
    """

    trees: int = 16
    max_depth: int = 8
    leaf_size: int = 16
    seed: int = 0

    def safe_depth(self, threshold: float) -> int:
        """Return the maximum depth at which a pair at ``threshold`` collides in some tree with
        high probability, or 1 if there are too few trees for any depth to be safe."""
        depths = range(1, self.max_depth + 1)
        safe = (
            d
            for d in depths
            if (1 - threshold**d) ** self.trees <= _BOUNDARY_SPLIT_RATE
        )
        return max(safe, default=1)


def signature(forest: LshForest, text: Column, width: int) -> Column:
    """Compute a struct of ``n_shingles``, ``keys`` (one per tree) and a 2-bit MinHash ``sketch``."""
    schema = "struct<n_shingles: long, keys: array<binary>, sketch: binary>"
    return map_slices(
        text, schema, lambda: lambda texts: _compute_signatures(forest, texts, width)
    )


def candidate_edges(
    forest: LshForest, signatures: DataFrame, threshold: float
) -> DataFrame:
    """Return edges connecting all candidates in ``signatures``, which has a ``node`` per signature.

    Outside overfull buckets, a pair is dropped if its sketch similarity is far below ``threshold``.
    Identical texts have identical keys and sketches, so they are always connected. Each task emits
    a spanning forest, so there are fewer edges than tree entries.
    """

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        tail = None
        for batch in batches:
            sorted_run = pa.Table.from_batches([batch])
            if tail is None:
                yield _build_scan_batch(sorted_run[: forest.leaf_size], partition_id)
            else:
                sorted_run = pa.concat_tables([tail, sorted_run])
            yield _build_scan_batch(_build_run_edges(forest, sorted_run, threshold))
            tail = sorted_run[-forest.leaf_size :]
        if tail is not None:
            yield _build_scan_batch(tail, partition_id + 1)

    def scan_boundary(entries: pa.Table) -> pa.Table:
        sort_keys = [("key", "ascending"), ("node", "ascending")]
        return _build_run_edges(forest, entries.sort_by(sort_keys), threshold)

    entries = signatures.select("node", explode("keys").alias("key"), "sketch")
    trees = entries.repartitionByRange("key", "node").sortWithinPartitions(
        "key", "node"
    )
    scanned = stage(trees.mapInArrow(scan_partition, from_arrow_schema(_SCAN_SCHEMA)))
    boundaries = scanned.where(col("seam").isNotNull()).groupBy("seam")
    local_edges = scanned.where(col("seam").isNull()).select("node", "parent")
    return local_edges.unionByName(boundaries.applyInArrow(scan_boundary, EDGE_SCHEMA))


def _compute_signatures(forest: LshForest, texts: pa.Array, width: int) -> pa.Array:
    shingle_sets = hashed_sets(texts, width)
    hashes = min_hashes(shingle_sets, forest.trees * forest.max_depth, forest.seed)
    tree_ids = np.tile(np.arange(forest.trees), len(texts))
    keys = np.column_stack([tree_ids, (hashes >> 16).reshape(-1, forest.max_depth)])
    bit_planes = [np.packbits(hashes >> bit & 1 > 0, axis=1) for bit in (15, 14)]
    columns = {
        "n_shingles": pa.array(shingle_sets.sizes),
        "keys": list_array(
            _to_binary(keys.astype(_LABEL)), np.full(len(texts), forest.trees)
        ),
        "sketch": _to_binary(np.hstack(bit_planes)),
    }
    return pa.record_batch(columns).to_struct_array()


def _build_run_edges(
    forest: LshForest, sorted_run: pa.Table, threshold: float
) -> pa.Table:
    """Build spanning edges for the candidate pairs in a run of consecutive entries."""
    keys = _to_matrix(sorted_run["key"], _LABEL)
    left, right = _prefix_neighbours(keys, forest.leaf_size)
    sketches = _to_matrix(sorted_run["sketch"], np.uint8)
    high_diff, low_diff = np.hsplit(sketches[left] ^ sketches[right], 2)
    # Different hashes still collide on both bits with probability 1/4.
    num_hashes = forest.trees * forest.max_depth
    p_mismatch = 0.75 * (1 - threshold)
    stddev = math.sqrt(num_hashes * p_mismatch * (1 - p_mismatch))
    max_mismatches = num_hashes * p_mismatch + _SKETCH_DEVIATIONS * stddev
    is_close = np.bitwise_count(high_diff | low_diff).sum(axis=1) <= max_mismatches
    overfull = _overfull_indices(
        keys[:, : 1 + forest.safe_depth(threshold)], forest.leaf_size
    )
    left = np.append(left[is_close], overfull)
    right = np.append(right[is_close], overfull + 1)
    nodes = sorted_run["node"].to_numpy()
    return spanning_edges(nodes[left], nodes[right])


def _overfull_indices(prefixes: np.ndarray, leaf_size: int) -> np.ndarray:
    """Return the indices of sorted prefixes that share an overfull bucket with the next entry."""
    matches_next = (prefixes[1:] == prefixes[:-1]).all(axis=1)
    bucket_ids = np.append(0, np.cumsum(~matches_next))
    is_overfull = np.bincount(bucket_ids) > leaf_size
    # The first and last buckets may continue in another batch or task, so their size is unknown.
    is_overfull[[0, -1]] = True
    return np.flatnonzero(matches_next & is_overfull[bucket_ids[:-1]])


def _prefix_neighbours(
    keys: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of the candidate pairs among sorted keys."""
    # lcp[lag][i] is the length of the longest common prefix of keys i and i + lag.
    lcp = {1: np.cumprod(keys[1:] == keys[:-1], axis=1).sum(axis=1)}
    for lag in range(2, leaf_size + 1):
        lcp[lag] = np.minimum(lcp[lag - 1][:-1], lcp[1][lag - 1 :])

    # If more than leaf_size keys share a prefix, extend it by one label for all of them.
    overfull_lcp = lcp[leaf_size]
    depth = np.full(len(keys), _SHORTEST_PREFIX)
    for offset in range(leaf_size + 1):
        depth_view = depth[offset : offset + len(overfull_lcp)]
        np.maximum(depth_view, overfull_lcp + 1, out=depth_view)

    left_by_lag = {
        lag: np.flatnonzero(
            lengths >= (_SHORTEST_PREFIX if lag == 1 else depth[: len(lengths)])
        )
        for lag, lengths in lcp.items()
    }
    right_indices = [indices + lag for lag, indices in left_by_lag.items()]
    return np.concatenate(list(left_by_lag.values())), np.concatenate(right_indices)


def _build_scan_batch(
    table: pa.Table, boundary_id: int | None = None
) -> pa.RecordBatch:
    arrays = {name: table[name].combine_chunks() for name in table.column_names}
    arrays["seam"] = pa.repeat(pa.scalar(boundary_id, pa.int64()), len(table))
    columns = [
        arrays.get(field.name, pa.nulls(len(table), field.type))
        for field in _SCAN_SCHEMA
    ]
    return pa.record_batch(columns, _SCAN_SCHEMA)


def _to_binary(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
    return rows.cast(pa.binary())


def _to_matrix(rows: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_numpy()), dtype).reshape(len(rows), -1)
