"""Encode texts as packed binary token ids using a Hugging Face ``tokenizers`` file."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from matchform.llm.batches import (
    ArrayFunction,
    MemoCache,
    list_array,
    map_slices,
    lengths_to_offsets,
    split_words,
)

_WORDS_PER_CALL = 512
# Use large slices, because the lookup cost per slice is proportional to the word cache size.
_SLICE_BYTES = 8 << 20
# Delimits words encoded in the same call. Any rare word that encodes to one token would work.
_SEPARATOR = "^"


def id_type(vocabulary_size: int) -> np.dtype:
    """Return the dtype for packed ids: little-endian uint16 if the vocabulary fits, else uint32."""
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


def pack_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack ``ids`` into a binary array whose i-th element holds the next ``lengths[i]`` ids."""
    offsets = (lengths_to_offsets(lengths) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


class TextEncoder:
    """Encodes texts without truncating or adding special tokens, then appends ``end_id`` to each.

    ``by_word`` encodes each distinct word once per worker, which is many times faster. It requires
    a tokenizer that discards whitespace and encodes words independently; a tokenizer that fails
    a spot check for this is rejected.
    """

    def __init__(
        self, spark: SparkSession, path: str | Path, end_id: int, by_word: bool = False
    ) -> None:
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if by_word:
            _require_independent_words(tokenizer)
        self.vocabulary_size = max(*tokenizer.get_vocab().values(), end_id) + 1
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})
        self._end_id, self._by_word = end_id, by_word

    def encode(self, text: Column) -> Column:
        """Encode a non-null text column as packed token ids."""
        tokenizer_bc = self._shared
        by_word = self._by_word
        dtype = id_type(self.vocabulary_size)
        eos_bytes = np.array([self._end_id], dtype).tobytes()

        def make_encode_fn() -> ArrayFunction:
            # Workers reuse their copy of a broadcast value across tasks, so cache the encoder in it.
            cache = tokenizer_bc.value
            if "encoder" not in cache:
                cache["encoder"] = _WorkerEncoder(
                    Tokenizer.from_str(cache["definition"]), dtype
                )
            encoder = cache["encoder"]
            encode = encoder.by_word if by_word else encoder.one_by_one
            return lambda texts: pc.binary_join_element_wise(
                encode(texts), eos_bytes, b""
            )

        return map_slices(text, "binary", make_encode_fn, _SLICE_BYTES)


class _WorkerEncoder:
    def __init__(self, tokenizer: Tokenizer, kind: np.dtype) -> None:
        self.tokenizer, self.kind = tokenizer, kind
        self.separator_ids = _encode_text(tokenizer, _SEPARATOR)
        self.ids_of_words = MemoCache(self._in_calls)

    def one_by_one(self, texts: pa.Array) -> pa.Array:
        encoded = (
            np.array(_encode_text(self.tokenizer, text), self.kind)
            for text in texts.to_pylist()
        )
        return pa.array([ids.tobytes() for ids in encoded], pa.binary())

    def by_word(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts.cast(pa.string()))
        ids = self.ids_of_words(words.vocabulary).take(words.codes)
        return pc.binary_join(list_array(ids, words.counts), b"")

    def _in_calls(self, words: pa.Array) -> pa.Array:
        batches = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        return pa.concat_arrays([self._together(batch) for batch in batches])

    def _together(self, words: pa.Array) -> pa.Array:
        """Encode words in one call, falling back to per-word calls if the separator is ambiguous."""
        joined = f" {_SEPARATOR} ".join([*words.to_numpy(zero_copy_only=False), ""])
        ids = np.array(_encode_text(self.tokenizer, joined), self.kind)
        word_ends = np.flatnonzero(np.isin(ids, self.separator_ids))
        if len(self.separator_ids) != 1 or len(word_ends) != len(words):
            return self.one_by_one(words)
        return pack_ids(np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1)


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _require_independent_words(tokenizer: Tokenizer) -> None:
    probe = " One of\tthe  it 's 1 2\n\n. , ́e\r\n"
    per_word_ids = [
        token for word in probe.split() for token in _encode_text(tokenizer, word)
    ]
    if _encode_text(tokenizer, probe) != per_word_ids:
        raise ValueError(
            "this tokenizer does not encode words independently; drop by_word"
        )
