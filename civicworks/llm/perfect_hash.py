"""A minimal perfect hash over whole numbers: every key gets its own place among as many places as there are keys."""

from __future__ import annotations

import numpy as np

#: Bits of a level for each key that is still without a place.
ROOM = 2


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits for every key."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Levels of bits: a key's place is the rank of the first bit that it has for itself.

    On each level the remaining keys are hashed to bits. A bit that just one key meets is set, and keys that collide go on
    to the next level. About three fifths of the keys settle on each level, so a lookup takes few steps at any size.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        ones = [np.bitwise_count(level) for level in levels]
        before = np.cumsum([0, *(int(n.sum()) for n in ones)])
        self.ranks = [np.cumsum(n, dtype=np.int64) - n + start for n, start in zip(ones, before)]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build it over ``keys``, which must differ."""
        levels = []
        while len(keys):
            words = len(keys) * ROOM // 64 + 1
            at = mixed(keys, len(levels)) % np.uint64(words * 64)
            alone = np.bincount(at.astype(np.int64), minlength=words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[at]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Places of ``keys``. A key that the hash was not built over gets any place, or -1."""
        places = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for seed, (level, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = mixed(keys[left], seed) % np.uint64(len(level) * 64)
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            found = (level[word] >> bit & np.uint64(1)).astype(bool)
            lower = level[word] & ((np.uint64(1) << bit) - np.uint64(1))
            places[left[found]] = (ranks[word] + np.bitwise_count(lower))[found]
            left = left[~found]
        return places
