"""Minimal perfect hashing of 128-bit keys with multi-level bit arrays (Limasset et al., 2017).

Keys are rows of two unsigned 64-bit integers. Each key is assigned to the first level where it has no
collision, and its slot is the rank of its bit (the number of set bits before it).
"""

from __future__ import annotations

import numpy as np

from giftgraph.llm.kernels.arrays import sizes_to_offsets, mix64

KEYS_PER_WORD = 32


class PerfectHash:
    """Maps each of n known keys to a unique slot in [0, n), using about 3.3 bits per key."""

    def __init__(self, level_words: list[int], bits: np.ndarray) -> None:
        self.level_words, self.bits = level_words, bits
        self.set_before = sizes_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash over ``keys``, which must be distinct."""
        level_words, bits = [], b""
        while len(keys):
            n_words = len(keys) // KEYS_PER_WORD + 1
            positions = _compute_bit_positions(keys, len(level_words), n_words)
            is_collision_free = np.bincount(positions, minlength=64 * n_words) == 1
            level_words.append(n_words)
            bits += np.packbits(is_collision_free, bitorder="little").tobytes()
            keys = keys[~is_collision_free[positions]]
        return cls(level_words, np.frombuffer(bits, "<u8"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to the slot of an arbitrary known key."""
        slots = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, n_words in enumerate(self.level_words):
            positions = _compute_bit_positions(keys[pending], level, n_words)
            word_idx = level_offset + (positions >> 6)
            bit_mask = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = self.bits[word_idx] & bit_mask != 0
            ranks = self.set_before[word_idx] + np.bitwise_count(
                self.bits[word_idx] & (bit_mask - np.uint64(1))
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + n_words
        return slots


def _compute_bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])
        % np.uint64(64 * n_words)
    ).astype(np.int64)
