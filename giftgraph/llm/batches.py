"""Apply vectorized functions to texts in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from giftgraph.llm.columns import text_or_empty

CHUNK_BYTES = 1 << 20
OVERHEAD_BYTES_PER_TEXT = 1024
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20


def map_texts(func: Callable[[list[bytes]], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, passing complete texts as UTF-8 bytes.

    Each call receives about 1 MB of text, or one longer text, which bounds its working memory. Unless
    the session already sets the Arrow batch size, this lowers it from the 64 MB default, since executors
    hold several copies of each batch off-heap.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)

    @arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in _iter_chunks(texts)])

    return apply_in_chunks(text_or_empty().cast("binary"))


def _iter_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    estimated_bytes = (
        pc.binary_length(texts).to_numpy().astype(np.int64) + OVERHEAD_BYTES_PER_TEXT
    )
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(estimated_bytes) // CHUNK_BYTES)) + 1
    )
    for start, end in pairwise([0, *split_points, len(texts)]):
        yield texts[start:end].to_pylist()
