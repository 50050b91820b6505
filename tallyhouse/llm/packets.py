"""Batched shuffle for very large numbers of small entries, such as one per word of a corpus.

Shuffling these as individual Spark rows would cost several times as much space and time as the
corpus itself. Instead, each task compresses its entries into one packet per bucket, and Spark
shuffles the packets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import find_run_offsets
from tallyhouse.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    map_batches,
    map_groups,
    iter_text_chunks,
)

ENTRIES_PER_BUCKET = 1 << 20
# Above this many buckets, packets would be tiny, so entries are routed over multiple shuffle hops.
FAN_OUT = 2048
PACKETS_SCHEMA = "bucket long, packet binary"

EmitFn = Callable[[pa.RecordBatch], np.ndarray]


def _rebatch_entries(parts: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Yield the entries of `parts` in batches of `size`; the last batch may be shorter.

    All batches share one buffer, so each must be consumed before the next is requested.
    """
    buffer, filled = None, 0
    for part in parts:
        if buffer is None:
            buffer = np.empty(size, part.dtype)
        while len(part) >= (remaining := size - filled):
            buffer[filled:] = part[:remaining]
            part, filled = part[remaining:], 0
            yield buffer
        buffer[filled : filled + len(part)] = part
        filled += len(part)
    if filled:
        yield buffer[:filled]


@dataclass(frozen=True)
class Buckets:
    """Partitions entries (NumPy records with a `bucket` and other fields) into `count` buckets."""

    count: int
    layout: np.dtype
    load: int
    fan_out: int

    @classmethod
    def numbering(cls, buckets: int, **fields: str) -> Buckets:
        """Create the given number of buckets. `fields` maps entry field names to NumPy dtypes."""
        dtype = np.dtype([("bucket", "u4"), *fields.items()])
        return cls(buckets, dtype, ENTRIES_PER_BUCKET, FAN_OUT)

    @classmethod
    def holding(cls, expected_entries: float, **fields: str) -> Buckets:
        """Create enough buckets for `expected_entries` so that each fits in a task's memory."""
        return cls.numbering(
            max(1, math.ceil(expected_entries / ENTRIES_PER_BUCKET)), **fields
        )

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to a bucket. The mapping is monotonic in the upper 32 bits."""
        return (hashes >> 32) * np.uint64(self.count) >> 32

    def entries(self, buckets: np.ndarray, **fields: np.ndarray) -> np.ndarray:
        """Build entries for the given buckets. Omitted fields default to 0."""
        entries = np.zeros(len(buckets), self.layout)
        for name, values in {"bucket": buckets, **fields}.items():
            entries[name] = values
        return entries

    def send(
        self,
        df: DataFrame,
        emit_fn: EmitFn,
        combine_fn: Callable[[np.ndarray], np.ndarray],
        chunk_bytes: int = CHUNK_BYTES,
    ) -> DataFrame:
        """Map texts to entries, reduce each batch with `combine_fn`, and return the routed packets."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            entry_batches = _rebatch_entries(
                map(emit_fn, iter_text_chunks(batches, chunk_bytes)), self.load
            )
            return map(self.pack, map(combine_fn, entry_batches))

        return self.deliver(map_batches(df, pack_batches, PACKETS_SCHEMA))

    def pack(self, entries: np.ndarray) -> Columns:
        """Serialize one task's entries as PACKETS_SCHEMA rows, to be passed through `deliver`."""
        # Use a byte sum as the sender id, so a retried task gets the same id regardless of entry order.
        return self._pack(entries, 0, int(entries.view(np.uint8).sum(dtype=np.uint32)))

    def deliver(self, packets_df: DataFrame) -> DataFrame:
        """Route packets through the remaining shuffle hops until each targets a single bucket."""
        for hop in range(1, len(self._strides)):
            packets_df = map_groups(
                packets_df, ["bucket"], partial(self._pass_on, hop), PACKETS_SCHEMA
            )
        return packets_df

    def unpack(self, packets: pa.Table) -> np.ndarray:
        """Decompress packets into a single array of entries."""
        record_size = self.layout.itemsize
        decoded = [
            np.frombuffer(zstandard.decompress(packet.as_py()), np.uint8)
            .reshape(record_size, -1)
            .T
            for packet in packets["packet"]
        ]
        entries = np.empty(sum(map(len, decoded)), self.layout)
        if decoded:
            np.concatenate(decoded, out=entries.view(np.uint8).reshape(-1, record_size))
        return entries

    @property
    def _strides(self) -> list[int]:
        """The number of adjacent buckets that share a packet at each hop."""
        num_hops = next(n for n in count(1) if self.fan_out**n >= self.count)
        radix = math.ceil(self.count ** (1 / num_hops))
        return [radix**remaining_hops for remaining_hops in reversed(range(num_hops))]

    def _pass_on(self, hop: int, packets: pa.Table) -> Columns:
        return self._pack(self.unpack(packets), hop, packets["bucket"][0].as_py())

    def _pack(self, entries: np.ndarray, hop: int, sender_id: int) -> Columns:
        """Compress entries into one packet per bucket range; `sender_id` picks the receiving bucket."""
        stride = self._strides[hop]
        order = np.argsort(entries["bucket"] // stride, kind="stable")
        targets = entries["bucket"][order] // stride
        offsets = find_run_offsets(targets)
        records = entries.view(np.uint8).reshape(-1, self.layout.itemsize)
        # Transpose the records into byte planes, where ids and positions compress very well.
        payloads = (
            records.take(order[start:end], axis=0).T.tobytes()
            for start, end in pairwise(offsets)
        )
        return {
            "bucket": targets[offsets[:-1]].astype(np.int64) * stride
            + sender_id % stride,
            "packet": list(map(zstandard.ZstdCompressor(level=1).compress, payloads)),
        }
