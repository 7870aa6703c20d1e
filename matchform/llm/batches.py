"""Helpers for processing Arrow arrays in Python workers, a few megabytes at a time."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Intermediate arrays are several times larger than the input text, so slice batches to this size.
_SLICE_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_MAX_CACHE_BYTES = 64 << 20

ArrayFunction = Callable[[pa.Array], pa.Array]


def map_slices(
    values: Column,
    return_type: str,
    make_transform: Callable[[], ArrayFunction],
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply an Arrow UDF to a column of non-null strings or lists, one slice at a time.

    ``make_transform`` is called once per task to build the function applied to each slice.

    Sets the session's Arrow batch limit to 8 MB unless a byte limit is already configured. Spark's
    default of 10,000 rows is large for documents, and both the JVM and the worker hold copies.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            yield from (
                transform(batch[bounds]) for bounds in slice_bounds(batch, slice_bytes)
            )
        # Release memory, since the worker stays alive and idle during JVM-only stages.
        del transform
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so Catalyst does not re-evaluate it per dependent filter or column.
    return arrow_udf(process_batches, return_type).asNondeterministic()(values)


def slice_bounds(values: pa.Array, slice_bytes: int = _SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of about ``slice_bytes`` each for a string or list array."""
    if pa.types.is_list(values.type):
        sizes = (
            pc.list_value_length(values).to_numpy() * values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values).to_numpy()
    slice_ids = lengths_to_offsets(sizes)[:-1] // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts, len(values)])]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


class MemoCache:
    """Memoise the binary results of ``compute`` for distinct strings, computing only cache misses.

    The whole cache is cleared once it reaches ``max_bytes``.
    """

    def __init__(
        self, compute: ArrayFunction, max_bytes: int = _MAX_CACHE_BYTES
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._known = pa.schema(
            {"key": pa.string(), "result": pa.binary()}
        ).empty_table()

    def __call__(self, keys: pa.Array) -> pa.Array:
        cache = self._known if self._known.nbytes < self._max_bytes else self._known[:0]
        # Build the hash table on the input keys (the smaller side) and probe with the cached keys.
        key_indices = pc.index_in(cache["key"], keys).fill_null(-1).to_numpy()
        cache_indices = np.full(len(keys), -1)
        cache_indices[key_indices[key_indices >= 0]] = np.flatnonzero(key_indices >= 0)
        if len(misses := keys.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = np.arange(
                len(cache), len(cache) + len(misses)
            )
            new_entries = pa.table([misses, self._compute(misses)], schema=cache.schema)
            cache = pa.concat_tables([cache, new_entries]).combine_chunks()
        self._known = cache
        return cache["result"].take(cache_indices).combine_chunks()


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts, flattened in input order."""

    vocabulary: pa.Array
    """Each distinct word."""

    codes: np.ndarray
    """The vocabulary index of each word in the texts."""

    counts: np.ndarray
    """The word count of each text."""


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    word_offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    ]
    encoded = tokens.filter(is_word).dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), np.diff(word_offsets))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
