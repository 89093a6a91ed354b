"""Shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

from __future__ import annotations

import numpy as np
import xxhash

from giftgraph.llm.kernels.arrays import GOLDEN_GAMMA, mix64
from giftgraph.llm.kernels.words import WHITESPACE, split_words

EMPTY_BIN = np.iinfo(np.uint64).max
PASS_BITS = 12


def build_shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
    """
    words, text_offsets = split_words(texts, WHITESPACE)
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )

    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.insert(
        hashes[encoded.indices.to_numpy()],
        np.repeat(text_offsets[1:], shingle_words),
        0,
    )
    shingles = np.zeros(len(padded) - shingle_words, np.uint64)
    for offset in range(shingle_words):
        shingles = shingles * GOLDEN_GAMMA + padded[offset : offset + len(shingles)]

    n_words = np.diff(text_offsets)
    starts = text_offsets[:-1] + shingle_words * np.arange(len(texts))
    ends = starts + np.maximum(n_words - shingle_words + 1, n_words > 0)
    return [_sort_and_dedupe(shingles[start:end]) for start, end in zip(starts, ends)]


def compute_sketches(sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """Return a sketch of ``n_bins`` values per set.

    Two sketches match in any given bin with probability equal to the Jaccard similarity of their sets.

    Each pass hashes every element to a bin and a value, and a bin keeps the minimum value from the
    earliest pass that hit it. From pass ``n_bins`` on, each pass assigns all elements to a single bin in
    turn, which guarantees that a non-empty set fills every bin. A set is skipped once all its bins are
    filled, which takes about ``n_bins * log(n_bins)`` hashes or one per element, whichever is greater.
    """
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    sketches = np.full((len(sets), n_bins), EMPTY_BIN, np.uint64)
    n_passes = 0
    while len(elements):
        # Later passes never overwrite earlier ones, so passes can run in increasingly large batches.
        passes = np.arange(n_passes, min(n_passes + 1 + n_passes // 2, 2 * n_bins))[
            :, None
        ]
        hashes = mix64(elements + passes.astype(np.uint64) * GOLDEN_GAMMA)
        bins = np.where(
            passes < n_bins,
            ((hashes & 0xFFFFFFFF) * n_bins >> 32).view(np.int64),
            passes - n_bins,
        )
        values = passes.astype(np.uint64) << (64 - PASS_BITS) | hashes >> PASS_BITS
        np.minimum.at(
            sketches.reshape(-1), (set_ids * n_bins + bins).ravel(), values.ravel()
        )
        has_empty_bin = (sketches.max(axis=1) == EMPTY_BIN)[set_ids]
        elements = elements[has_empty_bin]
        set_ids = set_ids[has_empty_bin]
        n_passes = n_passes + len(passes)
    return sketches


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of each sketch to an LSH bucket key, seeded with the band index."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for band_values in np.hsplit(sketches, sketches.shape[1] // n_bands):
        keys = mix64(keys * GOLDEN_GAMMA + band_values)
    return keys


def _sort_and_dedupe(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
