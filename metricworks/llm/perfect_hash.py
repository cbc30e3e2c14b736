"""A minimal perfect hash function for 32-byte digests, using BBHash (Limasset et al.).

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are
rehashed at the next level. A key's slot is the rank of its bit, so n keys map to exactly the slots
0 to n - 1, using under four bits per key. Unknown keys map to an arbitrary slot or ``NO_SLOT``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from metricworks.llm.batches import splitmix64_mix

NO_SLOT = -1
_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """A perfect hash stored as one packed bit array per level. Keys are rows of four uint64s."""

    levels: list[bytes]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for ``keys``, which must be distinct."""
        levels: list[bytes] = []
        while len(keys):
            num_bits = 64 * (1 + _BITS_PER_KEY * len(keys) // 64)
            positions = _hash_positions(keys, len(levels), num_bits)
            is_singleton = np.bincount(positions, minlength=num_bits) == 1
            if not is_singleton.any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("a perfect hash needs distinct keys")
            levels.append(np.packbits(is_singleton).tobytes())
            keys = keys[~is_singleton[positions]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. To test membership, compare the key with the slot's contents."""
        slots = np.full(len(keys), NO_SLOT)
        pending = np.arange(len(keys))
        rank_offset = 0
        for level, bitmap in enumerate(self.levels):
            bits = np.unpackbits(np.frombuffer(bitmap, np.uint8)).astype(bool)
            ranks = rank_offset + np.cumsum(bits)
            positions = _hash_positions(keys[pending], level, len(bits))
            is_hit = bits[positions]
            slots[pending[is_hit]] = ranks[positions[is_hit]] - 1
            pending, rank_offset = pending[~is_hit], ranks[-1]
        return slots


def _hash_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    hashes = splitmix64_mix(np.full(len(keys), level + 1, np.uint64))
    for word in keys.T:
        hashes = splitmix64_mix(hashes ^ word)
    return (hashes % num_bits).astype(np.int64)
