"""A minimal perfect hash over 64-bit keys, as numpy arrays that can be stored and probed in bulk.

Keys are hashed into a bit array a little larger than their number.  A key
alone on its bit owns it; the others try again in a smaller array at the next
level.  The number of set bits before a key's bit is its slot, so ``n`` keys
get the slots ``0 .. n-1`` at about four bits a key.
"""

from __future__ import annotations

import numpy as np

#: Odd multipliers and shifts of the 64-bit finaliser used to mix keys.
MIX = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
STEP = 0x9E3779B97F4A7C15


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-mixed 64-bit hash of unsigned 64-bit keys."""
    x = keys + np.uint64((seed + 1) * STEP % 2**64)
    for shift, factor in MIX:
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x


def build(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(levels, words)`` for distinct uint64 keys: 64-bit words per level, and the bit arrays behind each other."""
    levels, words = [], []
    while len(keys):
        size = len(keys) // 48 + 1
        bit = (mixed(keys, len(levels)) % np.uint64(64 * size)).astype(np.int64)
        alone = np.bincount(bit, minlength=64 * size) == 1
        words.append(np.packbits(alone, bitorder="little").view("<u8"))
        levels.append(size)
        keys = keys[~alone[bit]]
    return np.array(levels, np.int64), np.concatenate(words) if words else np.zeros(0, "<u8")


class PerfectHash:
    """Probes arrays made by :func:`build`."""

    def __init__(self, levels: np.ndarray, words: np.ndarray):
        self.levels, self.words = levels, words
        self.before = np.r_[0, np.cumsum(np.bitwise_count(words), dtype=np.int64)]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; an unknown key gets -1 or the slot of another key."""
        found = np.full(len(keys), -1, np.int64)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.levels.tolist()):
            bit = mixed(keys[left], level) % np.uint64(64 * size)
            word = start + (bit >> np.uint64(6)).astype(np.int64)
            mask = np.uint64(1) << (bit & np.uint64(63))
            hit = (self.words[word] & mask) != 0
            below = np.bitwise_count(self.words[word[hit]] & (mask[hit] - np.uint64(1)))
            found[left[hit]] = self.before[word[hit]] + below
            left, start = left[~hit], start + size
        return found
