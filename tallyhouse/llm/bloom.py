"""A log-frequency Bloom filter (Talbot and Osborne, 2007), split into shards of bounded size.

Each count is quantized to a level, 1 + floor(log(count)), and the key is inserted once per level
up to its own. A lookup probes successive levels until the first miss, so it never underestimates
the level. It can overestimate, with a probability that decays geometrically with the error.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, hash_pairs

# Tuned for a false positive rate of about 1% per probe.
BITS_PER_INSERT = 10
NUM_HASHES = 5


@dataclass(frozen=True)
class Codebook:
    """Logarithmic quantization of counts into levels that grow by a factor of `base`."""

    base: float = 2.0

    @cached_property
    def lowest_counts(self) -> np.ndarray:
        """The minimum count of each level, starting at level 1."""
        return np.unique(np.ceil(self.base ** np.arange(64 / np.log2(self.base))))

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Quantize counts to levels. A zero count maps to level 0."""
        return np.searchsorted(self.lowest_counts, counts, "right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Decode each level to its geometric midpoint, roughly its mean count under Zipf's law."""
        midpoints = np.sqrt(self.lowest_counts[:-1] * (self.lowest_counts[1:] - 1))
        return np.append(0.0, midpoints).take(levels, mode="clip")


def _bit_index(hashes: np.ndarray, hash_index: int, num_bits: np.ndarray) -> np.ndarray:
    """Return the bit index below `num_bits` for hash function `hash_index`, by double hashing."""
    return (((hashes + hash_index * (hashes << 32)) >> 32) * num_bits >> 32).view(
        np.int64
    )


def build_shard(keys: np.ndarray, levels: np.ndarray) -> bytes:
    """Build the packed bit array for a shard sized to fit the given 64-bit keys and levels."""
    bits = np.zeros(8 * (int(levels.sum()) * BITS_PER_INSERT // 8 + 1), bool)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        hashes = hash_pairs(keys, np.uint64(level))
        for hash_index in range(NUM_HASHES):
            bits[_bit_index(hashes, hash_index, np.uint64(len(bits)))] = True
    return np.packbits(bits, bitorder="little").tobytes()


@dataclass(frozen=True)
class ShardedBloomFilter:
    """Shards sorted by id; `shards[i]` occupies `sizes[i]` bytes of `bits` from `starts[i]`."""

    shards: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, sizes: Mapping[int, int], bits: bytes) -> ShardedBloomFilter:
        """Create a filter from shards concatenated in `bits`, given their byte sizes in order."""
        shards, lengths = (
            np.array(list(values), np.uint64) for values in (sizes, sizes.values())
        )
        order = np.argsort(shards)
        starts = lengths_to_offsets(lengths)[order]
        return cls(shards[order], starts, lengths[order], np.frombuffer(bits, np.uint8))

    def levels(self, keys: np.ndarray, shards: np.ndarray) -> np.ndarray:
        """Look up the level of each key in its shard. Missing shards are treated as empty."""
        levels = np.zeros(len(keys), np.int16)
        shard_indices = np.searchsorted(self.shards, shards)
        active = np.flatnonzero(
            np.searchsorted(self.shards, shards, "right") > shard_indices
        )
        for level in count(1):
            if not len(active):
                return levels
            hashes = hash_pairs(keys[active], np.uint64(level))
            active_indices = shard_indices[active]
            num_bits = 8 * self.sizes[active_indices]
            byte_offsets = self.starts[active_indices]
            found = np.ones(len(active), np.uint8)
            for hash_index in range(NUM_HASHES):
                bit_indices = _bit_index(hashes, hash_index, num_bits)
                found &= self.bits[byte_offsets + (bit_indices >> 3)] >> (
                    bit_indices.astype(np.uint8) & 7
                )
            active = active[found.view(bool)]
            levels[active] = level
