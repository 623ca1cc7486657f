"""A minimal perfect hash: every key of a fixed set gets its own place in an array of just that size.

All keys are hashed into a bit table of twice their number. A key that is alone
in its slot sets the bit and is done; the others go to the next, smaller level.
The place of a key is the number of bits set before its own. This takes about
four bits a key, and the keys themselves aren't stored.
"""

from __future__ import annotations

import numpy as np

from shoplake.llm.words import mix

SLOTS_PER_KEY = 2
SMALLEST_LEVEL = 64


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level * 0x632BE59BD9B4E019 % (1 << 64))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Places for a set of 64-bit keys; ``sizes`` has the slots of each level, ``bits`` all levels in a row."""

    def __init__(self, sizes: np.ndarray, bits: bytes) -> None:
        self.sizes, self.bits = sizes, bits
        self._set = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=int(sizes.sum())).astype(bool)
        self._place = np.cumsum(self._set, dtype=np.int64) - 1

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build it for ``keys``, which must all differ."""
        sizes, levels, rest = [], [], keys
        while len(rest):
            size = max(SMALLEST_LEVEL, SLOTS_PER_KEY * len(rest))
            slot = _slots(rest, len(sizes), size)
            alone = np.bincount(slot, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            rest = rest[~alone[slot]]
        bits = np.packbits(np.concatenate(levels)).tobytes() if levels else b""
        return cls(np.array(sizes, dtype=np.int64), bits)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; a key outside the set gets any place, or -1."""
        found = np.full(len(keys), -1, dtype=np.int64)
        open_keys, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            slot = start + _slots(keys[open_keys], level, size)
            hit = self._set[slot]
            found[open_keys[hit]] = self._place[slot[hit]]
            open_keys = open_keys[~hit]
            start += size
        return found
