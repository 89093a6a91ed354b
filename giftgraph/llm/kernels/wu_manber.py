"""Multi-pattern search with a block shift table (Wu and Manber, 1994), over sequences of word IDs."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from giftgraph.llm.kernels.arrays import GOLDEN_GAMMA

LANE_WORDS = 128


class WuManber:
    """Matches distinct patterns of equal ``length``, defined by their ``starts`` offsets in ``source``."""

    def __init__(self, source: np.ndarray, starts: np.ndarray, length: int) -> None:
        self.source = source
        self.starts = starts.astype(np.int32)
        self.length = length
        self.block = min(3, (length + 1) // 2)
        self.hash_bits = max(16, (4 * len(source)).bit_length())

        last_block_offset = length - self.block
        self.shifts = np.full(
            1 << self.hash_bits, last_block_offset + 1, np.min_scalar_type(length)
        )
        for offset in range(last_block_offset + 1):
            self.shifts[self._block_hashes(source, starts + offset)] = (
                last_block_offset - offset
            )

        keys = self._bucket_keys(source, starts)
        self.by_bucket = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.by_bucket]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position in ``text`` and the pattern index of every match."""
        positions = self._stops(text)
        keys = self._bucket_keys(text, positions)
        slots, ends = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        matched_ids = np.full(len(positions), -1)
        pending = np.flatnonzero(slots < ends)
        while len(pending):
            pattern_ids = self.by_bucket[slots[pending]]
            patterns = sliding_window_view(self.source, self.length)[
                self.starts[pattern_ids]
            ]
            is_match = (
                sliding_window_view(text, self.length)[positions[pending]] == patterns
            ).all(axis=1)
            matched_ids[pending[is_match]] = pattern_ids[is_match]
            slots[pending] += 1
            pending = pending[~is_match & (slots[pending] < ends[pending])]
        return positions[matched_ids >= 0], matched_ids[matched_ids >= 0]

    def _stops(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate match positions, where the shift is zero.

        The text is split into chunks of ``LANE_WORDS`` positions, scanned in lockstep with one cursor each.
        """
        n_positions = len(text) - self.length + 1
        cursors = np.arange(0, n_positions, LANE_WORDS)
        limits = np.minimum(cursors + LANE_WORDS, n_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._block_hashes(text, cursors + self.length - self.block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < limits
            cursors = cursors[in_bounds]
            limits = limits[in_bounds]
        return np.concatenate(candidates)

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a key per window: its last block's hash in the high bits, and its prefix hash in the low bits."""
        prefix_len = self.length - self.block
        return (
            self._block_hashes(words, starts + prefix_len) << 32
            | _hash_windows(words, starts, prefix_len) >> 32
        )

    def _block_hashes(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _hash_windows(words, starts, self.block) >> (64 - self.hash_bits)


def _hash_windows(words: np.ndarray, starts: np.ndarray, n_words: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(n_words):
        hashes = (hashes + words[starts + offset].astype(np.uint64)) * GOLDEN_GAMMA
    return hashes
