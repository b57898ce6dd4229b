"""A compact map from 128-bit keys to counts, built on a minimal perfect hash.

The hash follows Limasset et al., "Fast and scalable minimal perfect hashing for massive key
sets" (2017). Keys are hashed into a bitmap; keys without a collision set their bit, and colliding
keys are retried on the next, smaller level. A key's slot is the number of set bits before its own.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from gaugehouse.llm.arrays.hashing import mix64
from gaugehouse.llm.arrays.ragged import lengths_to_offsets

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps n keys, given as an (n, 2) array of unsigned integers, onto the slots 0 to n - 1."""

    level_bits: tuple[int, ...]
    bitmap: np.ndarray

    @staticmethod
    def build(keys: np.ndarray) -> "PerfectHash":
        """Build the hash using about 3.3 bits per key. Raises ValueError on duplicate keys."""
        if len(np.unique(np.ascontiguousarray(keys).view("V16"))) < len(keys):
            raise ValueError("a perfect hash needs distinct keys")
        levels = []
        while len(keys):
            n_bits = 64 * (len(keys) * _BITS_PER_KEY // 64 + 1)
            bit_indices = _bit_index(keys, len(levels), n_bits)
            levels.append(np.bincount(bit_indices, minlength=n_bits) == 1)
            keys = keys[~levels[-1][bit_indices]]
        packed = b"".join(np.packbits(level, bitorder="little") for level in levels)
        return PerfectHash(tuple(map(len, levels)), np.frombuffer(packed, "<u8"))

    @cached_property
    def _set_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.bitmap))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys map to an arbitrary slot or to -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, start in enumerate(lengths_to_offsets(self.level_bits)[:-1]):
            word, bit = np.divmod(
                start + _bit_index(keys[pending], level, self.level_bits[level]), 64
            )
            prefix_bits = self.bitmap[word] << (63 - bit).astype(np.uint64)
            rank = self._set_before[word] + np.bitwise_count(prefix_bits) - 1
            found = prefix_bits >> 63 == 1
            slots[pending[found]] = rank[found]
            pending = pending[~found]
        return slots


@dataclass(frozen=True)
class CountTable:
    """Stores a fingerprint and a count per perfect hash slot, in under 13 bytes per key.

    The fingerprint is the second half of the key, used to reject unknown keys that map to the slot.
    """

    index: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray

    SCHEMA = "level_bits array<long>, bitmap binary, fingerprints binary, counts binary"

    @staticmethod
    def build(keys: np.ndarray, counts: np.ndarray) -> "CountTable":
        """Build the table, capping counts at the maximum uint32 value."""
        index = PerfectHash.build(keys)
        slot_order = np.argsort(index.slots(keys))
        capped_counts = np.minimum(counts, 2**32 - 1).astype("<u4")
        return CountTable(index, keys[slot_order, 1], capped_counts[slot_order])

    @staticmethod
    def from_row(row: dict) -> "CountTable":
        """Deserialize a table from a row produced by `to_row`."""
        return CountTable(
            PerfectHash(tuple(row["level_bits"]), np.frombuffer(row["bitmap"], "<u8")),
            np.frombuffer(row["fingerprints"], "<u8"),
            np.frombuffer(row["counts"], "<u4"),
        )

    def to_row(self) -> dict:
        """Serialize the table to a row matching `SCHEMA`."""
        return {
            "level_bits": list(self.index.level_bits),
            "bitmap": self.index.bitmap.tobytes(),
            "fingerprints": self.fingerprints.tobytes(),
            "counts": self.counts.tobytes(),
        }

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's count, or 0 if the key is not in the table."""
        slots = self.index.slots(keys)
        is_match = slots >= 0
        is_match[is_match] = self.fingerprints[slots[is_match]] == keys[is_match, 1]
        counts = np.zeros(len(keys), np.int64)
        counts[is_match] = self.counts[slots[is_match]]
        return counts


def _bit_index(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (mix64(keys[:, 0] ^ mix64(keys[:, 1], level)) % n_bits).astype(np.int64)
