"""A minimal perfect hash function built from cascaded bit arrays (Limasset et al., 2017).

Each level hashes the remaining keys into a bit array and sets the positions hit by exactly one
key. A key's slot is its rank, the number of set bits before its own, so n keys map to slots 0 to
n - 1 using about 3.3 bits per key.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from stitchplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash, stored as concatenated bit arrays and their sizes in 64-bit words."""

    level_words: list[int]
    marks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build the hash function for the distinct rows of a uint64 matrix."""
        keys, levels = np.unique(keys, axis=0), []
        while len(keys):
            num_bits = 64 * (len(keys) * _BITS_PER_KEY // 64 + 1)
            positions = _hash_to_positions(keys, len(levels), num_bits)
            is_unique = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(
            [len(level) for level in levels],
            np.concatenate([np.empty(0, "<u8"), *levels]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Keys outside the build set get -1 or another key's slot."""
        popcounts = np.bitwise_count(self.marks).astype("i8")
        rank_offsets = np.cumsum(popcounts) - popcounts
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, num_words in enumerate(self.level_words):
            positions = _hash_to_positions(keys[pending], level, 64 * num_words)
            word_idx = word_offset + positions // 64
            bit = np.uint64(1) << (positions % 64).astype("u8")
            is_set = self.marks[word_idx] & bit != 0
            ranks = rank_offsets[word_idx] + np.bitwise_count(
                self.marks[word_idx] & (bit - 1)
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + num_words
        return slots


def _hash_to_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    """Hash each key to a bit position, mixing in one word at a time with SplitMix64 constants."""
    state = np.full(len(keys), level + 1, "u8") * 0x9E3779B97F4A7C15
    for word in keys.T:
        state ^= word
        state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
        state = (state ^ (state >> 27)) * 0x94D049BB133111EB
        state ^= state >> 31
    return (state % num_bits).astype("i8")
