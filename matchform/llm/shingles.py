"""Compute word shingles and MinHash signatures for an Arrow array of texts.

Texts are lowercased (ASCII only) and split on ASCII whitespace. A text with fewer words than the
shingle width yields a single shingle of all its words, and a text with no words yields none.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchform.llm.batches import hash_strings, lengths_to_offsets, split_words

# Odd multipliers derived from the golden ratio, as in Fibonacci hashing.
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_32 = np.uint32(0x9E3779B1)


class ShingleSets(NamedTuple):
    """The distinct shingles of each text, concatenated into a flat array, and each set's size."""

    shingles: np.ndarray
    sizes: np.ndarray


def hashed_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return shingle sets as 64-bit hashes that are consistent across tasks."""
    vocabulary, columns, counts = _shingle_windows(texts, width)
    word_hashes = np.append(hash_strings(vocabulary), np.uint64(0))
    hashes = np.zeros(counts.sum(), np.uint64)
    for codes in columns:
        hashes = ((hashes ^ hashes >> 29) + word_hashes[codes]) * _MIX_64
    return _deduplicate_shingles(hashes, counts)


def exact_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return shingle sets as collision-free integer ids, comparable only within this batch."""
    vocabulary, columns, counts = _shingle_windows(texts, width)
    radix = len(vocabulary) + 1
    shingle_ids = np.zeros(counts.sum(), np.int64)
    for codes in columns:
        if shingle_ids.max(initial=0) >= 2**62 // radix:
            shingle_ids = np.unique(shingle_ids, return_inverse=True)[1]
        shingle_ids = shingle_ids * radix + codes
    return _deduplicate_shingles(shingle_ids, counts)


def min_hashes(sets: ShingleSets, n_hashes: int, seed: int) -> np.ndarray:
    """Return ``n_hashes`` 32-bit MinHashes per set. The match rate estimates Jaccard similarity."""
    multipliers = (
        np.random.default_rng(seed).integers(2**32, size=n_hashes, dtype=np.uint32) | 1
    )
    hashes = (sets.shingles >> 32).astype(np.uint32) | 1
    non_empty = sets.sizes > 0
    starts = lengths_to_offsets(sets.sizes)[:-1][non_empty]
    minima = np.zeros((len(sets.sizes), n_hashes), np.uint32)
    minima[non_empty] = np.stack(
        [np.minimum.reduceat(hashes * m, starts) for m in multipliers], 1
    )
    # Minima tend to have leading zeros. Mix the bits so any prefix is usable as an unbiased hash.
    return minima * _MIX_32


def intersection_sizes(sets: ShingleSets) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    n_sets, chunk_size = len(sets.sizes), 4096
    order = np.argsort(sets.shingles)
    shingles = sets.shingles[order]
    set_ids = np.repeat(np.arange(n_sets), sets.sizes)[order]
    is_first = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_shared = ~(is_first[:-1] & is_first[1:])
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_first[:-1][is_shared]) - 1

    result = np.zeros((n_sets, n_sets), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros((n_sets, columns[chunk][-1] - start + 1), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        result += (incidence @ incidence.T).astype(np.int64)
    return result


def _shingle_windows(
    texts: pa.Array, width: int
) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """Return the vocabulary, word codes per shingle position, and shingle count per text."""
    words = split_words(pc.ascii_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    ends = lengths_to_offsets(words.counts)[1:]
    codes = np.insert(words.codes, np.repeat(ends, padding), len(words.vocabulary))
    lengths = words.counts + padding
    counts = np.maximum(lengths - width + 1, 0)
    starts = np.arange(counts.sum()) + np.repeat(
        lengths_to_offsets(lengths - counts)[:-1], counts
    )
    return (
        words.vocabulary,
        [codes[position:][starts] for position in range(width)],
        counts,
    )


def _deduplicate_shingles(shingles: np.ndarray, counts: np.ndarray) -> ShingleSets:
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return ShingleSets(
        shingles[is_first], np.diff(lengths_to_offsets(is_first)[offsets])
    )
