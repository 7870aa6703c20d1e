"""Byte-level BPE backed by a SentencePiece model built directly from the merge ranks.

SentencePiece merges characters, not bytes, and always picks the adjacent pair whose merged piece
scores highest. Mapping each byte to a unique character and scoring each piece by its negated rank
reproduces the lowest-rank-first rule of byte-level BPE. Normalisation is the identity, and an
out-of-vocabulary separator after each pre-token prevents merges across pre-token boundaries. No
training is needed.

Most words in a corpus are repeats, so texts are split into fragments at boundaries that no
pre-token can span. Each task then pre-tokenises and encodes each distinct fragment once.
"""

import base64
import string
import struct
from collections.abc import Callable, Iterator, Mapping
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce, lit
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from matchform.llm.batches import (
    ArrayFunction,
    MemoCache,
    list_array,
    map_slices,
    lengths_to_offsets,
)
from matchform.llm.tokenizing import pack_ids

# GPT-2 pre-tokenisation pattern: contractions, then runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A fragment matching this is a single pre-token under SPLIT_PATTERN.
_PLAIN_WORD = "^ ?[A-Za-z]+$"

# Matches code points unassigned in Arrow's Unicode tables, which newer versions may assign.
_UNASSIGNED_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"

# Map byte b to the letter U+0100 + b. None of these has a special meaning in SentencePiece.
_FIRST_LETTER = 0x100
_BYTE_TO_LETTER = {byte: _FIRST_LETTER + byte for byte in range(256)}
_LETTER_TO_BYTE = {letter: byte for byte, letter in _BYTE_TO_LETTER.items()}
# Not mapped to any byte, so it is encoded as the unknown piece.
_SEPARATOR = ord("|")
_PRE_TOKENS_PER_CALL = 64
_ID = np.dtype("<i4")

_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# ASCII control characters and space, plus the UTF-8 lead bytes of all other whitespace.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Enum values from SentencePiece's ModelProto.
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2
_CONTROL_PIECE = 3
_BPE_MODEL = 2


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class _Model(NamedTuple):
    serialised: bytes
    tokens: pa.Array


class ByteBpe:
    """Byte-level BPE encoder and decoder for Spark columns, using merge ranks as token ids.

    All methods are row-wise and shuffle-free, so duplicate rows, null ids, extra columns and empty
    tables need no special handling. The model (under 2 MB per 50,000 tokens) is broadcast.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        model_proto = serialise_model(ranks)
        self._model = spark.sparkContext.broadcast(
            _Model(model_proto, _load_token_bytes(model_proto))
        )
        self._pattern = pattern

    def encode(self, text: Column) -> Column:
        """Encode text to token ids without truncation. Null or empty text returns an empty array.

        Special tokens are not supported: their strings are encoded as ordinary text.
        """
        model, pattern = self._model, self._pattern
        text = coalesce(text.cast("string"), lit(""))
        return map_slices(
            text, "array<int>", lambda: _make_encoder(model.value, pattern)
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes: empty for a null array, null if any id is null or unknown."""
        model = self._model
        ids = coalesce(ids.cast("array<int>"), array())
        return map_slices(ids, "binary", lambda: _make_decoder(model.value))

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text, returning a struct of token ``ids`` and ``decoded`` bytes.

        Uses one Python worker per task, whereas chaining ``encode`` and ``decode`` uses two.
        """
        model, pattern = self._model, self._pattern

        def make_transform() -> ArrayFunction:
            encode = _make_encoder(model.value, pattern)
            decode = _make_decoder(model.value)

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = encode(texts)
                return pa.StructArray.from_arrays(
                    [ids, decode(ids)], ["ids", "decoded"]
                )

            return encode_and_decode

        text = coalesce(text.cast("string"), lit(""))
        return map_slices(
            text, "struct<ids: array<int>, decoded: binary>", make_transform
        )


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise the vocabulary as a SentencePiece model, using ranks as piece ids."""
    if missing_bytes := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(
            f"a byte-level vocabulary needs every byte; {len(missing_bytes)} are missing"
        )
    tokens = {rank: token for token, rank in ranks.items()}
    if len(tokens) < len(ranks) or not 0 <= min(tokens) <= max(tokens) < 2**24:
        raise ValueError(
            "ranks must be distinct, and small enough to be exact as 32-bit floats"
        )

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return _encode_proto_field(
            1,
            _encode_proto_field(1, text.encode())
            + _encode_proto_field(2, float(score))
            + _encode_proto_field(3, piece_type),
        )

    # Control pieces never match text, so they serve as placeholders for unused ranks.
    pieces = [
        (
            encode_piece(_to_letters(tokens[rank]), -rank, _NORMAL_PIECE)
            if tokens.get(rank)
            else encode_piece(f"<free {rank}>", 0, _CONTROL_PIECE)
        )
        for rank in range(max(tokens) + 1)
    ]
    trainer_spec = _encode_proto_field(3, _BPE_MODEL)
    # Disable fields 3 to 5, which would add a leading space, collapse whitespace and escape it.
    normaliser_spec = (
        _encode_proto_field(1, b"identity")
        + _encode_proto_field(3, False)
        + _encode_proto_field(4, False)
        + _encode_proto_field(5, False)
    )
    unk_piece = encode_piece("<unk>", 0, _UNKNOWN_PIECE)
    return b"".join(
        [
            *pieces,
            unk_piece,
            _encode_proto_field(2, trainer_spec),
            _encode_proto_field(3, normaliser_spec),
        ]
    )


def _encode_proto_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode a field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value, 128)
    return (
        bytes([low_bits + 128]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def _to_letters(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_LETTER)


def _to_bytes(piece: str) -> bytes:
    return piece.translate(_LETTER_TO_BYTE).encode("latin-1")


def _flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and each value's byte length."""
    joined = pc.binary_join(list_array(values.cast(pa.binary()), [len(values)]), b"")[0]
    return (
        np.frombuffer(joined.as_buffer(), np.uint8),
        pc.binary_length(values).to_numpy(),
    )


def _split_fragments(texts: pa.Array) -> pa.ListArray:
    """Split each text into fragments without changing its pre-tokens under ``SPLIT_PATTERN``.

    Splits between an ASCII letter and a following ASCII non-letter, and before a space that is
    followed by non-whitespace.
    """
    data, lengths = _flatten_bytes(texts)
    text_offsets = lengths_to_offsets(lengths)
    is_letter = _IS_ASCII_LETTER[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    in_same_text = ~is_boundary[1:-1]
    is_boundary[:-2] |= (
        (data[:-1] == ord(" ")) & in_same_text & ~_MAY_BEGIN_SPACE[data[1:]]
    )
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    fragment_offsets = np.flatnonzero(is_boundary)
    buffers = [
        None,
        pa.py_buffer(fragment_offsets.astype(np.int32)),
        pa.py_buffer(data),
    ]
    fragments = pa.Array.from_buffers(pa.string(), len(fragment_offsets) - 1, buffers)
    return list_array(
        fragments, np.diff(np.searchsorted(fragment_offsets, text_offsets))
    )


def _encode_lists(lists: pa.ListArray, encode: ArrayFunction) -> pa.Array:
    """Return the concatenated packed ids for each list, encoding each distinct string once."""
    strings = lists.flatten().dictionary_encode()
    packed = encode(strings.dictionary).take(strings.indices)
    return pc.binary_join(
        list_array(packed, pc.list_value_length(lists).to_numpy()), b""
    )


def _make_pre_tokenizer(pattern: str) -> Callable[[pa.Array], Iterator[list[str]]]:
    """Build a function that splits each text into pre-tokens.

    ``regex`` is faster, but recognises newer Unicode letters and digits than tiktoken does. Texts
    that may contain them fall back to the ``tokenizers`` engine, which matches tiktoken.
    """
    compiled_pattern = regex.compile(pattern)
    if compiled_pattern.groups:
        raise ValueError("the split pattern must have no capturing groups")
    fallback_splitter = Split(Regex(pattern), "removed", invert=True)

    def split(texts: pa.Array) -> Iterator[list[str]]:
        fallback_mask = pc.match_substring_regex(
            texts, _UNASSIGNED_CHAR_PATTERN
        ).to_pylist()
        for text, needs_fallback in zip(texts.to_pylist(), fallback_mask, strict=True):
            if needs_fallback:
                yield [
                    pre_token
                    for pre_token, _ in fallback_splitter.pre_tokenize_str(text)
                ]
            else:
                yield compiled_pattern.findall(text)

    return split


def _make_encoder(model: _Model, pattern: str) -> ArrayFunction:
    split = _make_pre_tokenizer(pattern)
    encode_pre_tokens = _make_pre_token_encoder(model)

    def split_and_encode(texts: pa.Array) -> pa.Array:
        return _encode_lists(
            pa.array(split(texts), pa.list_(pa.string())), encode_pre_tokens
        )

    @MemoCache
    def encode_fragments(fragments: pa.Array) -> pa.Array:
        needs_split = pc.invert(pc.match_substring_regex(fragments, _PLAIN_WORD))
        plain_word_ids = encode_pre_tokens(pc.if_else(needs_split, "", fragments))
        split_fragment_ids = split_and_encode(fragments.filter(needs_split))
        return pc.replace_with_mask(plain_word_ids, needs_split, split_fragment_ids)

    def encode(texts: pa.Array) -> pa.Array:
        if pattern == SPLIT_PATTERN:
            packed = _encode_lists(_split_fragments(texts), encode_fragments)
        else:
            packed = split_and_encode(texts)
        data, lengths = _flatten_bytes(packed)
        return list_array(data.view(_ID), lengths // _ID.itemsize)

    return encode


def _make_pre_token_encoder(model: _Model) -> ArrayFunction:
    """Build a function that encodes each pre-token to packed token ids."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model.serialised)
    tokens = model.tokens
    packed_vocab_ids = pack_ids(
        np.arange(len(tokens), dtype=_ID), np.ones(len(tokens), int)
    )

    def apply_merges(pre_tokens: pa.Array) -> pa.Array:
        data, lengths = _flatten_bytes(pre_tokens)
        code_points = np.insert(
            data.astype("<u2") + _FIRST_LETTER, np.cumsum(lengths), _SEPARATOR
        )
        mapped_text = code_points.tobytes().decode("utf-16-le")
        chunk_bounds = pairwise(
            [*lengths_to_offsets(lengths + 1)[::_PRE_TOKENS_PER_CALL], len(mapped_text)]
        )
        encoded = (
            processor.encode(mapped_text[start:stop]) for start, stop in chunk_bounds
        )
        ids = np.fromiter(chain.from_iterable(encoded), _ID)
        is_separator = ids == processor.unk_id()
        return pack_ids(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )

    def encode(pre_tokens: pa.Array) -> pa.Array:
        pre_tokens = pre_tokens.cast(pa.binary())
        # An in-vocabulary pre-token maps directly to its id, even if no merge sequence produces it.
        matched_ids = packed_vocab_ids.take(pc.index_in(pre_tokens, tokens))
        packed = pc.if_else(pc.equal(pre_tokens, b""), b"", matched_ids)
        merged_ids = apply_merges(pre_tokens.filter(packed.is_null()))
        return pc.replace_with_mask(packed, packed.is_null(), merged_ids)

    return encode


def _load_token_bytes(model_proto: bytes) -> pa.Array:
    """Return token bytes indexed by id, with nulls for unused ranks and the final unknown piece."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    ranks = list(range(processor.unk_id()))
    pieces = zip(processor.id_to_piece(ranks), processor.is_control(ranks), strict=True)
    token_bytes = [
        None if is_unused else _to_bytes(piece) for piece, is_unused in pieces
    ]
    return pa.array([*token_bytes, None], pa.binary())


def _make_decoder(model: _Model) -> ArrayFunction:
    tokens = model.tokens
    unk_id = len(model.tokens) - 1

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        pieces = tokens.take(np.where((ids >= 0) & (ids < unk_id), ids, unk_id))
        return pc.binary_join(
            list_array(pieces, pc.list_value_length(id_lists).to_numpy()), b""
        )

    return decode
