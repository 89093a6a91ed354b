"""Vectorized word tokenization for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from giftgraph.llm.kernels.arrays import sizes_to_offsets

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERICS = bytes(code for code in range(128) if not chr(code).isalnum())


def split_words(texts: list[bytes], separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split UTF-8 ``texts`` into a flat array of ASCII-lowercased words, and return it with per-text offsets."""
    joined = b" ".join([b"", *texts, b""]).lower()
    in_word = np.frombuffer(
        joined.translate(bytes(code not in separators for code in range(256))), np.bool_
    )
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(ends - starts)),
        pa.py_buffer(joined.translate(None, separators)),
    ]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return words, np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
