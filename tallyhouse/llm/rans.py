"""A static, interleaved range asymmetric numeral system (rANS) coder (Duda, 2013; Giesen, 2014).

The ID at index i is assigned to lane i modulo the lane count, so one vectorized operation advances
every lane. All lanes share a single stream of 32-bit words. The stream layout is little-endian:

    header       ID count, lane count, IDs per segment, CRC-32 of the frequency table
    checkpoints  per segment: word offset, CRC-32 of its IDs, lane states
    words

Each segment can be decoded and verified independently, starting from its checkpoint.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets

SCALE_BITS = 20
TOTAL_FREQUENCY = 1 << SCALE_BITS
WORD_BITS = 32
# Each lane's state stays in the range [STATE_LOWER_BOUND, 2 ** STATE_BITS).
STATE_BITS = 63
STATE_LOWER_BOUND = 1 << (STATE_BITS - WORD_BITS)

MAX_LANES = 1024
STEPS_PER_SEGMENT = 512

HEADER = struct.Struct("<QIII")
UINT32 = np.dtype("<u4")


class CorruptDataError(ValueError):
    """Raised when stored data fails an integrity check."""


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("position", "<u4"), ("checksum", "<u4"), ("states", "<u8", (num_lanes,))]
    )


@dataclass(frozen=True)
class FrequencyTable:
    """Per-ID frequencies that sum to TOTAL_FREQUENCY and determine each ID's cost in bits."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Normalize per-ID counts, giving every observed ID at least one slot."""
        seen = counts > 0
        free_slots = TOTAL_FREQUENCY - int(seen.sum())
        if free_slots < 0:
            raise ValueError(f"at most {TOTAL_FREQUENCY} different ids can be coded")
        frequencies = seen + (counts * (free_slots / max(counts.sum(), 1))).astype(
            np.int64
        )
        frequencies[counts.argmax()] += TOTAL_FREQUENCY - frequencies.sum()
        return cls(frequencies.astype(np.uint64))

    @classmethod
    def from_bytes(cls, data: bytes) -> FrequencyTable:
        """Deserialize a table produced by `to_bytes`."""
        return cls(np.frombuffer(data, UINT32).astype(np.uint64))

    def to_bytes(self) -> bytes:
        """Serialize the frequencies as 32-bit integers in ID order."""
        return self.frequencies.astype(UINT32).tobytes()

    @cached_property
    def checksum(self) -> int:
        """CRC-32 of the table, used to verify that a stream was encoded with it."""
        return zlib.crc32(self.to_bytes())

    @cached_property
    def first_slots(self) -> np.ndarray:
        """The first slot of each ID, i.e. its exclusive cumulative frequency."""
        return np.cumsum(self.frequencies) - self.frequencies

    @cached_property
    def slot_ids(self) -> np.ndarray:
        """Lookup table from slot to ID."""
        ids = np.arange(len(self.frequencies), dtype=UINT32)
        return np.repeat(ids, self.frequencies.astype(np.int64))


def _encode_segment(
    ids: np.ndarray, states: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    """Encode `ids` in reverse, updating `states` in place. Return emitted words in decode order."""
    frequencies = table.frequencies[ids]
    first_slots = table.first_slots[ids]
    num_lanes, emitted = len(states), []
    for i in reversed(range(0, len(ids), num_lanes)):
        frequency = frequencies[i : i + num_lanes]
        state = states[: len(frequency)]
        renorm_lanes = np.flatnonzero(state >> (STATE_BITS - SCALE_BITS) >= frequency)
        emitted.append(state[renorm_lanes])
        state[renorm_lanes] = emitted[-1] >> WORD_BITS
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (quotient << SCALE_BITS) + remainder + first_slots[i : i + num_lanes]
    return np.concatenate(emitted[::-1]).astype(UINT32)


def _decode_segment(
    checkpoint: np.void, count: int, words: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    state = checkpoint["states"]
    pos = int(checkpoint["position"])
    ids = np.empty(count, UINT32)
    num_lanes = len(state)
    for i in range(0, count, num_lanes):
        state = state[: count - i]
        slots = state & (TOTAL_FREQUENCY - 1)
        ids[i : i + num_lanes] = decoded = table.slot_ids[slots.view(np.int64)].astype(
            np.int64
        )
        state = (
            table.frequencies[decoded] * (state >> SCALE_BITS)
            + slots
            - table.first_slots[decoded]
        )
        renorm_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
        if pos + len(renorm_lanes) > len(words):
            raise CorruptDataError("a stream ends before its last id")
        state[renorm_lanes] = (
            state[renorm_lanes] << WORD_BITS | words[pos : pos + len(renorm_lanes)]
        )
        pos += len(renorm_lanes)
    if zlib.crc32(ids) != checkpoint["checksum"]:
        raise CorruptDataError("decoded ids do not match their checksum")
    return ids


def encode(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode `ids` as a stream. Short inputs use fewer lanes to reduce state storage overhead."""
    ids = ids.astype(UINT32, copy=False)
    if ids.max(initial=0) >= len(table.frequencies) or not table.frequencies[ids].all():
        raise ValueError("an id is missing from the frequency table")
    num_lanes = min(len(ids) // STEPS_PER_SEGMENT + 1, MAX_LANES)
    segment_size = num_lanes * STEPS_PER_SEGMENT
    segments = [ids[i : i + segment_size] for i in range(0, len(ids), segment_size)]
    checkpoints = np.zeros(len(segments), _checkpoint_dtype(num_lanes))
    states = np.full(num_lanes, STATE_LOWER_BOUND, np.uint64)
    words = []
    for checkpoint, segment in zip(checkpoints[::-1], segments[::-1]):
        words.insert(0, _encode_segment(segment, states, table))
        checkpoint["states"], checkpoint["checksum"] = states, zlib.crc32(segment)
    checkpoints["position"] = lengths_to_offsets([len(part) for part in words])[:-1]
    header = HEADER.pack(len(ids), num_lanes, segment_size, table.checksum)
    return b"".join([header, checkpoints.tobytes(), *words])


def decode(
    stream: bytes, table: FrequencyTable, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Return the IDs at positions [start, end), decoding only the segments that contain them."""
    count, num_lanes, segment_size, table_checksum = HEADER.unpack_from(stream)
    if table_checksum != table.checksum:
        raise CorruptDataError("a stream was coded with another frequency table")
    end = count if end is None else end
    checkpoints = np.frombuffer(
        stream, _checkpoint_dtype(num_lanes), -(-count // segment_size), HEADER.size
    )
    words = np.frombuffer(stream, UINT32, offset=HEADER.size + checkpoints.nbytes)
    base_offset = start - start % segment_size
    segments = [
        _decode_segment(
            checkpoints[i // segment_size], min(segment_size, count - i), words, table
        )
        for i in range(base_offset, end, segment_size)
    ]
    return np.concatenate([np.empty(0, UINT32), *segments])[
        start - base_offset : end - base_offset
    ]
