"""Block codec for token ids using a static, interleaved range asymmetric numeral system (rANS).

The id at index ``i`` is assigned to lane ``i % lanes``. Each lane is an independent coder with a
63-bit state. Lanes advance in lockstep and emit 32-bit words to a shared stream (Duda 2013; Giesen
2014). Checkpoints store the states and the stream offset, so each segment between two checkpoints
can be decoded and verified independently.
"""

import zlib
from collections.abc import Mapping
from functools import cached_property

import numpy as np

MAX_LANES = 1024
SEGMENT_STEPS = 256

_STATE, _WORD = np.dtype("<u8"), np.dtype("<u4")
_STATE_BITS, _WORD_BITS = 63, 32


class CorruptBlockError(ValueError):
    """Raised when a block is truncated or its decoded ids do not match the stored checksum."""


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to frequencies that sum to a power of two. Only zero counts map to 0."""
    is_nonzero = counts > 0
    if not is_nonzero.any():
        return np.zeros(len(counts), np.int64)
    total = 1 << max(16, int(is_nonzero.sum()).bit_length() + 5)
    frequencies = is_nonzero + (
        counts / counts.sum() * (total - is_nonzero.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes blocks using a fixed frequency table from ``scale_counts``."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequency = np.asarray(frequencies).astype(_STATE)
        self.first_slot = np.cumsum(self.frequency) - self.frequency
        self.bits = int(self.frequency.sum()).bit_length() - 1

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequency), dtype=_WORD), self.frequency.astype(int)
        )

    def encode(self, ids: np.ndarray) -> dict:
        """Encode ``ids`` as a block with ``n_tokens``, ``words`` and ``checkpoints``."""
        num_lanes = min(MAX_LANES, 1 + len(ids) // SEGMENT_STEPS)
        states = np.full(num_lanes, 1 << (_STATE_BITS - _WORD_BITS), _STATE)
        segments, checkpoints, words_left = [], [], 0
        # rANS is last-in, first-out, so encode in reverse to allow decoding from the start.
        for offset in reversed(range(0, len(ids), num_lanes * SEGMENT_STEPS)):
            segment = ids[offset : offset + num_lanes * SEGMENT_STEPS].astype(_WORD)
            segments.append(self._push(segment, states))
            words_left += len(segments[-1])
            checkpoints.append(
                {
                    "states": states.tobytes(),
                    "words_left": words_left,
                    "crc32": zlib.crc32(segment),
                }
            )
        words = b"".join(reversed(segments))
        return {"n_tokens": len(ids), "words": words, "checkpoints": checkpoints[::-1]}

    def decode(
        self, block: Mapping, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return a block's ids in ``[start, stop)``, decoding only the segments containing them."""
        stop = block["n_tokens"] if stop is None else stop
        if start >= stop:
            return np.empty(0, _WORD)
        words = np.frombuffer(block["words"], _WORD)
        segment_size = (
            len(block["checkpoints"][0]["states"]) // _STATE.itemsize * SEGMENT_STEPS
        )
        segments = []
        for offset in range(start - start % segment_size, stop, segment_size):
            checkpoint = block["checkpoints"][offset // segment_size]
            states = np.frombuffer(checkpoint["states"], _STATE).copy()
            stream = words[len(words) - checkpoint["words_left"] :]
            segments.append(
                self._pop(min(segment_size, block["n_tokens"] - offset), states, stream)
            )
            if zlib.crc32(segments[-1]) != checkpoint["crc32"]:
                raise CorruptBlockError(
                    f"wrong checksum in the segment at id {offset} of a block"
                )
        return np.concatenate(segments)[start % segment_size :][: stop - start]

    def _push(self, ids: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Encode ``ids`` into ``states`` in place and return the emitted words in decoding order."""
        frequencies = self.frequency[ids]
        first_slots = self.first_slot[ids]
        if not frequencies.all():
            raise ValueError("an id has no frequency in the table")
        emitted_words = []
        for offset in reversed(range(0, len(ids), len(states))):
            step = slice(offset, offset + len(states))
            frequency = frequencies[step]
            state = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(
                state >= frequency << (_STATE_BITS - self.bits)
            )
            emitted_words.append(state[renorm_lanes].astype(_WORD))
            state[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << self.bits) + remainder + first_slots[step]
        return np.concatenate(emitted_words[::-1])

    def _pop(self, count: int, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        ids, cursor = np.empty(count, _WORD), 0
        for offset in range(0, count, len(states)):
            state = states[: count - offset]
            slot = state & ((1 << self.bits) - 1)
            symbols = self.id_of_slot[slot.view(np.int64)].astype(np.int64)
            ids[offset : offset + len(state)] = symbols
            state[:] = (
                self.frequency[symbols] * (state >> self.bits)
                + slot
                - self.first_slot[symbols]
            )
            renorm_lanes = np.flatnonzero(state < 1 << (_STATE_BITS - _WORD_BITS))
            if cursor + len(renorm_lanes) > len(words):
                raise CorruptBlockError("a block ends before its ids do")
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD_BITS
                | words[cursor : cursor + len(renorm_lanes)]
            )
            cursor += len(renorm_lanes)
        return ids
