"""Static range asymmetric numeral system (rANS, Duda 2013) codec for token ids, with interleaved lanes (Giesen 2014).

Token i of a block is assigned to lane ``i % n_lanes``. Each lane has a 64-bit state. The lanes advance in lockstep and
share one stream of 32-bit words. Frames are little-endian and can be decoded independently, given the frequency table::

    header       magic, table checksum, number of ids, number of lanes, steps between checkpoints
    checkpoints  each: word stream offset, CRC-32 of the ids up to the next checkpoint, the state of every lane
    words
    trailer      CRC-32 of all preceding bytes
"""

import struct
import zlib
from functools import cached_property

import numpy as np

PRECISION = 20
MAX_LANES = 2048
CHECKPOINT_STEPS = 512

_MAGIC = b"rAN1"
_HEADER = struct.Struct("<4sIQII")
_TRAILER = struct.Struct("<I")
_WORD_BITS = np.uint64(32)
_STATE_LOWER_BOUND = np.uint64(1 << 32)
_SCALE_BITS = np.uint64(PRECISION)
_SLOT_MASK = np.uint64((1 << PRECISION) - 1)


class CorruptFrameError(ValueError):
    """Raised when a frame fails checksum validation or was encoded with a different frequency table."""


class FrequencyTable:
    """Token frequencies quantized to ``2 ** PRECISION`` slots. Ids with zero frequency cannot be encoded."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, np.uint64)
        if self.frequencies.sum() != 1 << PRECISION:
            raise ValueError(f"frequencies must add up to 2 ** {PRECISION}")
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies
        self.checksum = _checksum(self.frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table that approximates ``counts``, giving every observed id at least one slot."""
        spare_slots = (1 << PRECISION) - np.count_nonzero(counts)
        if spare_slots < 0:
            raise ValueError(f"more than 2 ** {PRECISION} different ids")
        frequencies = (counts > 0) + (
            counts / max(counts.sum(), 1) * spare_slots
        ).astype(np.int64)
        frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def slot_owners(self) -> np.ndarray:
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.astype(np.int64))


def encode(
    ids: np.ndarray, table: FrequencyTable, checkpoint_steps: int = CHECKPOINT_STEPS
) -> bytes:
    """Encode a block of token ids as a frame. Short blocks use fewer lanes to limit the overhead of storing states."""
    n_lanes = min(max(len(ids) // (2 * checkpoint_steps), 1), MAX_LANES)
    padding = np.full(-len(ids) % n_lanes, table.frequencies.argmax())
    ids_by_step = np.concatenate([ids, padding], dtype=np.intp).reshape(-1, n_lanes)
    checkpoints = np.zeros(
        -(-len(ids_by_step) // checkpoint_steps), _checkpoint_dtype(n_lanes)
    )

    # rANS is last in, first out, so encode the ids in reverse and count word offsets from the end of the stream.
    states = np.full(n_lanes, _STATE_LOWER_BOUND)
    words, n_words = [], 0
    for step in reversed(range(len(ids_by_step))):
        frequencies = table.frequencies[ids_by_step[step]]
        if not frequencies.all():
            raise ValueError("an id has no slot in the frequency table")
        renorm_lanes = np.flatnonzero(
            states >> np.uint64(64 - PRECISION) >= frequencies
        )
        words.append(states[renorm_lanes].astype("<u4").tobytes())
        n_words += len(renorm_lanes)
        states[renorm_lanes] >>= _WORD_BITS
        quotients = states // frequencies
        states += (
            (quotients << _SCALE_BITS)
            - quotients * frequencies
            + table.first_slots[ids_by_step[step]]
        )
        if step % checkpoint_steps == 0:
            span_ids = ids[step * n_lanes : (step + checkpoint_steps) * n_lanes]
            checkpoints[step // checkpoint_steps] = (
                n_words,
                _checksum(span_ids),
                states,
            )
    checkpoints["position"] = n_words - checkpoints["position"]

    header = _HEADER.pack(_MAGIC, table.checksum, len(ids), n_lanes, checkpoint_steps)
    body = b"".join([header, checkpoints.tobytes(), *reversed(words)])
    return body + _TRAILER.pack(zlib.crc32(body))


def decode(
    frame: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the token ids in ``[start, stop)``, beginning at the last checkpoint at or before ``start``."""
    body = memoryview(frame)[: -_TRAILER.size]
    if (
        len(body) < _HEADER.size
        or _TRAILER.pack(zlib.crc32(body)) != frame[-_TRAILER.size :]
    ):
        raise CorruptFrameError("the frame is damaged")
    magic, table_checksum, n_ids, n_lanes, checkpoint_steps = _HEADER.unpack_from(body)
    if (magic, table_checksum) != (_MAGIC, table.checksum):
        raise CorruptFrameError(
            "the frame was written in another format or with another frequency table"
        )
    span_size = n_lanes * checkpoint_steps
    checkpoints = np.frombuffer(
        body, _checkpoint_dtype(n_lanes), -(-n_ids // span_size), _HEADER.size
    )
    words = np.frombuffer(body[_HEADER.size + checkpoints.nbytes :], "<u4")

    stop = n_ids if stop is None else min(stop, n_ids)
    aligned_start = start - start % span_size
    spans = [
        _decode_span(
            checkpoints[offset // span_size],
            words,
            min(span_size, n_ids - offset),
            table,
        )
        for offset in range(aligned_start, stop, span_size)
    ]
    return np.concatenate([np.empty(0, "<u4"), *spans])[
        start - aligned_start : stop - aligned_start
    ]


def _decode_span(
    checkpoint: np.void, words: np.ndarray, n_ids: int, table: FrequencyTable
) -> np.ndarray:
    states = checkpoint["states"].astype(np.uint64)
    position = int(checkpoint["position"])
    ids_by_step = np.empty((-(-n_ids // len(states)), len(states)), "<u4")
    for step_ids in ids_by_step:
        slots = states & _SLOT_MASK
        step_ids[:] = ids = table.slot_owners[slots.view(np.int64)].astype(np.intp)
        states = (
            table.frequencies[ids] * (states >> _SCALE_BITS)
            + slots
            - table.first_slots[ids]
        )
        renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
        states[renorm_lanes] = (states[renorm_lanes] << _WORD_BITS) | words[
            position : position + len(renorm_lanes)
        ]
        position += len(renorm_lanes)
    ids = ids_by_step.ravel()[:n_ids]
    if _checksum(ids) != checkpoint["checksum"]:
        raise CorruptFrameError("the decoded ids fail their checksum")
    return ids


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("position", "<u4"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )


def _checksum(values: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(values, "<u4"))
