"""Compression-based quality scoring: text compresses best with a dictionary trained on the same class."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    length,
    lit,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from giftgraph.llm.batches import map_texts
from giftgraph.llm.columns import bind_once, hash_to_unit_interval
from giftgraph.llm.sampling import sample_labelled_documents
from giftgraph.support.scratch import discard, materialize

BAD, GOOD = 0, 1
# Compress in chunks so that the dictionary has the same effect on long and short texts.
CHUNK_BYTES = 1024
CHUNKS_PER_SAMPLE = 4
COMPRESSION_LEVEL = 3
CALIBRATION_FRACTION = 1 / 3
# Weight of the uncalibrated margin in the score. Breaks ties where the calibration curve is flat.
RANKING_WEIGHT = 0.01


@dataclass(frozen=True)
class CompressionDictionaries:
    """Zstandard dictionaries for low-quality (``bad``) and high-quality (``good``) text."""

    bad: bytes
    good: bytes

    @classmethod
    def build(
        cls, bad_chunks: list[bytes], good_chunks: list[bytes], n_bytes: int
    ) -> CompressionDictionaries:
        """Train both dictionaries on text chunks, falling back to the raw chunks if there are too few."""
        if not bad_chunks or not good_chunks:
            return cls(b"", b"")
        try:
            trained = [
                zstandard.train_dictionary(
                    n_bytes, chunks, k=200, d=6, level=COMPRESSION_LEVEL
                )
                for chunks in (bad_chunks, good_chunks)
            ]
        except zstandard.ZstdError:
            return cls(b"".join(bad_chunks)[:n_bytes], b"".join(good_chunks)[:n_bytes])
        return cls(*(dictionary.as_bytes() for dictionary in trained))

    def margins(self, texts: list[bytes]) -> pa.Array:
        """Return each text's margin: bytes saved by the good dictionary over the bad one, per input byte."""
        bad, good = (
            zstandard.ZstdCompressor(
                COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(data),
                write_dict_id=False,
            )
            for data in (self.bad, self.good)
        )

        def compute_margin(text: bytes) -> float:
            chunks = (
                text[start : start + CHUNK_BYTES]
                for start in range(0, len(text), CHUNK_BYTES)
            )
            return sum(
                len(bad.compress(chunk)) - len(good.compress(chunk)) for chunk in chunks
            ) / max(len(text), 1)

        return pa.array(map(compute_margin, texts), pa.float64())


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries and the ``knots`` of a monotonic calibration curve from margin to P(good)."""

    dictionaries: CompressionDictionaries
    knots: list[tuple[float, float]]

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_per_class: int = 3000,
        dictionary_bytes: int = 1 << 17,
    ) -> QualityModel:
        """Train on about ``sample_per_class`` documents for each ``quality`` class (0 or 1) in ``labels``.

        Two thirds of the sample train the dictionaries, with up to four chunks per document. The rest
        are scored in full to fit the calibration curve; no text appears in both splits. Null and
        conflicting labels are ignored. If only one class is present, every text is assigned to that
        class. If neither is present, every text scores 0.5.
        """
        class_labels = labels.select("doc_id", col("quality").alias("label"))
        sample = materialize(
            sample_labelled_documents(
                documents, class_labels, (BAD, GOOD), sample_per_class
            )
        )
        is_calibration = hash_to_unit_interval("text") < CALIBRATION_FRACTION

        chunks = sample.filter(~is_calibration).select(
            "label", explode(_sample_chunks()).alias("chunk")
        )
        bad, good = (
            _collect_sample(
                chunks.filter(col("label") == label),
                CHUNKS_PER_SAMPLE * sample_per_class,
            )
            for label in (BAD, GOOD)
        )
        dictionaries = CompressionDictionaries.build(
            bad["chunk"].to_pylist(), good["chunk"].to_pylist(), dictionary_bytes
        )

        margin = map_texts(dictionaries.margins, "double").alias("margin")
        scored = _collect_sample(
            sample.filter(is_calibration).select(margin, "label", "weight"),
            2 * sample_per_class,
        )
        discard(sample)
        return cls(
            dictionaries,
            _fit_isotonic_regression(*(column.to_numpy() for column in scored.columns)),
        )


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (the probability of good quality) and ``predicted`` (1 if ``score >= threshold``).

    Runs in a single pass with no shuffle. Null or empty text is scored with a margin of 0. The score
    depends only on the text, so duplicate rows and IDs have no effect.
    """
    dictionaries = model.dictionaries
    knots = model.knots

    def score_batch(texts: list[bytes]) -> pa.Array:
        margins = dictionaries.margins(texts).to_numpy()
        probabilities = np.interp(margins, *zip(*knots))
        return pa.array(
            (1 - RANKING_WEIGHT) * probabilities
            + RANKING_WEIGHT * (1 + np.tanh(margins)) / 2
        )

    scored = documents.withColumn("score", map_texts(score_batch, "double"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_chunks() -> Column:
    def extract_chunks(data: Column) -> Column:
        stride = greatest(
            ceil(length(data) / CHUNKS_PER_SAMPLE), lit(CHUNK_BYTES)
        ).cast("int")
        starts = when(length(data) > 0, sequence(lit(1), length(data), stride))
        return transform(starts, lambda start: substring(data, start, CHUNK_BYTES))

    return bind_once(col("text").cast("binary"), extract_chunks)


def _collect_sample(df: DataFrame, n_rows: int) -> pa.Table:
    """Collect up to ``n_rows`` rows to the driver in a deterministic pseudorandom order."""
    return df.orderBy(xxhash64(*df.columns)).limit(n_rows).toArrow()


def _fit_isotonic_regression(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[tuple[float, float]]:
    """Fit an isotonic regression using the pool adjacent violators algorithm (Zadrozny and Elkan, 2002)."""
    values, indices = np.unique(margins, return_inverse=True)
    blocks = []
    for high, good, total in zip(
        values, np.bincount(indices, weights * labels), np.bincount(indices, weights)
    ):
        block = _IsotonicBlock(high, high, good, total)
        while blocks and blocks[-1].good / blocks[-1].total >= block.good / block.total:
            previous = blocks.pop()
            block = _IsotonicBlock(
                previous.low,
                high,
                previous.good + block.good,
                previous.total + block.total,
            )
        blocks.append(block)
    return sorted(
        {
            (x, block.good / block.total)
            for block in blocks
            for x in (block.low, block.high)
        }
    ) or [(0.0, 0.5)]


class _IsotonicBlock(NamedTuple):
    """A margin interval with the summed weights of its positive samples and of all its samples."""

    low: float
    high: float
    good: float
    total: float
