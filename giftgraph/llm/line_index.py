"""An index of per-line document frequencies, stored in arrays addressed by a sharded minimal perfect hash.

Each line is trimmed of ASCII whitespace, ASCII-lowercased, and identified by its 128-bit hash. The high
64 bits select the shard, and the low 64 bits are the fingerprint.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, pmod

from giftgraph.llm.batches import map_texts
from giftgraph.llm.kernels.arrays import group_into_lists, concat_ranges
from giftgraph.llm.kernels.perfect_hash import PerfectHash
from giftgraph.support.scratch import discard, materialize, materialize_counted

LINES_PER_SHARD = 100_000
LINES_TYPE = "array<struct<line: bigint, high: bigint, low: bigint, is_first: boolean>>"
SHARD_SCHEMA = "shard bigint, level_words array<bigint>, bits binary, fingerprints binary, counts binary"
FINGERPRINT = np.dtype("<u8")
COUNT = np.dtype("<u4")


class HashedLines(NamedTuple):
    """The non-blank lines in a batch of texts, as parallel arrays of text index, line index and hash."""

    texts: np.ndarray
    numbers: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> HashedLines:
        """Split ``texts`` into lines and hash the non-blank ones."""
        normalized_lines = list(
            map(bytes.strip, b"\n".join(texts).lower().split(b"\n"))
        )
        is_non_blank = np.fromiter(map(bool, normalized_lines), np.bool_)
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, filter(None, normalized_lines))), "<i8"
        ).reshape(-1, 2)
        n_lines = np.array([text.count(b"\n") + 1 for text in texts])
        text_indices = np.repeat(np.arange(len(texts)), n_lines)
        return cls(
            text_indices[is_non_blank],
            concat_ranges(np.zeros_like(n_lines), n_lines)[is_non_blank],
            hashes,
        )


class Shard:
    """An index shard deserialized from one row of ``LineIndex.shards``."""

    def __init__(self, row: Mapping[str, Any]) -> None:
        self.perfect_hash = PerfectHash(
            row["level_words"], np.frombuffer(row["bits"], "<u8")
        )
        self.fingerprints = np.frombuffer(row["fingerprints"], FINGERPRINT)
        self.counts = np.frombuffer(row["counts"], COUNT)

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return the document frequency of each line hash, or 0 if it is not indexed (fingerprint mismatch)."""
        keys = hashes.view(np.uint64)
        slots = self.perfect_hash.slots(keys)
        return np.where(self.fingerprints[slots] == keys[:, 1], self.counts[slots], 0)


@dataclass(frozen=True)
class LineIndex:
    """A materialized table with one row of arrays per non-empty shard, using about 12.4 bytes per indexed line."""

    shards: DataFrame
    n_shards: int
    n_lines: int
    least_count: int

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        least_count: int = 2,
        lines_per_shard: int = LINES_PER_SHARD,
    ) -> LineIndex:
        """Count the rows containing each distinct line, and index the lines found in at least ``least_count`` rows.

        Most lines occur only once. They are not indexed by default, since a fingerprint mismatch already
        identifies them. Counts are partially aggregated before the shuffle, so common lines do not cause skew.
        """
        lines = documents.select(inline(compute_line_hashes())).filter("is_first")
        counts, n_lines = materialize_counted(
            lines.groupBy("high", "low").count().filter(col("count") >= least_count)
        )
        n_shards = max(1, ceil(n_lines / lines_per_shard))
        by_shard = counts.withColumn("shard", pmod("high", n_shards)).groupBy("shard")
        shards = materialize(by_shard.applyInArrow(_build_shard, SHARD_SCHEMA))
        discard(counts)
        return cls(shards, n_shards, n_lines, least_count)


def compute_line_hashes() -> Column:
    """Return the hashes of a text's non-blank lines, flagging the first occurrence of each distinct line."""
    return map_texts(_build_line_records, LINES_TYPE)


def extract_hash_array(lines: pa.Table) -> np.ndarray:
    """Stack the ``high`` and ``low`` columns into an array of shape (n, 2)."""
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()])


def _build_line_records(texts: list[bytes]) -> pa.ListArray:
    lines = HashedLines.of(texts)
    is_first = np.zeros(len(lines.texts), np.bool_)
    is_first[
        np.unique(
            np.column_stack([lines.texts, lines.hashes]).view("V24"), return_index=True
        )[1]
    ] = True
    records = pa.StructArray.from_arrays(
        [lines.numbers, *lines.hashes.T, is_first], ["line", "high", "low", "is_first"]
    )
    return group_into_lists(records, lines.texts, len(texts))


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = extract_hash_array(lines).view(np.uint64)
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    counts = np.minimum(lines["count"].to_numpy(), np.iinfo(COUNT).max)
    row = {
        "shard": lines["shard"][0].as_py(),
        "level_words": perfect_hash.level_words,
        "bits": perfect_hash.bits.tobytes(),
        "fingerprints": keys[slot_order, 1].astype(FINGERPRINT).tobytes(),
        "counts": counts[slot_order].astype(COUNT).tobytes(),
    }
    return pa.Table.from_pylist([row])
