"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and notices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    collect_set,
    count,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from giftgraph.llm.batches import map_texts
from giftgraph.llm.columns import (
    bind_once,
    document_key,
    join_by_document,
    text_or_empty,
    with_struct_fields,
)
from giftgraph.llm.kernels.arrays import group_into_lists
from giftgraph.llm.line_index import (
    LineIndex,
    HashedLines,
    Shard,
    extract_hash_array,
    compute_line_hashes,
)
from giftgraph.support.salting import lookup_join
from giftgraph.support.scratch import materialize

MAX_BROADCAST_LINES = 5_000_000
PROBES_PER_GROUP = 1_000_000


def remove_common_lines(
    documents: DataFrame,
    min_documents: int = 10,
    index: LineIndex | None = None,
    max_broadcast_lines: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """Remove from each ``text`` the lines that occur in at least ``min_documents`` documents.

    Lines are split on ``\\n`` and compared after trimming whitespace and ASCII-lowercasing. Blank lines are
    always kept. Adds ``n_lines`` (the line count before removal) and ``dropped_lines`` (the indices of the
    removed lines). Document frequencies come from ``index``, which is built from ``documents`` by default.

    An index of up to ``max_broadcast_lines`` lines (62 MB by default) is broadcast, so texts are not
    shuffled. For a larger index, line hashes are shuffled to their shards. Both give the same result.

    A null or empty text is treated as one blank line and returned as an empty string. Every row counts as
    a document, including duplicate rows, and a line is counted at most once per row.
    """
    index = index or LineIndex.build(documents, min(2, min_documents))
    if not 0 < index.least_count <= min_documents:
        raise ValueError(
            "min_documents must be positive, and no less than the least count in the index"
        )
    probe = (
        _probe_with_broadcast
        if index.n_lines <= max_broadcast_lines
        else _probe_with_shuffle
    )
    return with_struct_fields(
        probe(documents, index, min_documents),
        bind_once(split(text_or_empty(), "\n"), _remove_lines),
    )


def _probe_with_broadcast(
    documents: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Add ``dropped_lines`` by broadcasting all index shards to every task."""
    shards = {row["shard"]: Shard(row) for row in index.shards.collect()}
    n_shards = index.n_shards

    def find_common_lines(texts: list[bytes]) -> pa.ListArray:
        lines = HashedLines.of(texts)
        shard_ids = lines.hashes[:, 0] % n_shards
        is_common = np.zeros(len(lines.texts), np.bool_)
        for shard_id, shard in shards.items():
            in_shard = shard_ids == shard_id
            is_common[in_shard] = shard.probe(lines.hashes[in_shard]) >= min_documents
        return group_into_lists(
            lines.numbers[is_common], lines.texts[is_common], len(texts)
        )

    return documents.withColumn(
        "dropped_lines", map_texts(find_common_lines, "array<bigint>")
    )


def _probe_with_shuffle(
    documents: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Add ``dropped_lines`` by shuffling line hashes to their shards, salting hot shards to handle skew."""

    def find_common_lines(lines: pa.Table, shard: pa.Table) -> pa.Table:
        counts = (
            Shard(shard.to_pylist()[0]).probe(extract_hash_array(lines))
            if len(shard)
            else np.zeros(len(lines))
        )
        return lines.select(["key", "line"]).filter(counts >= min_documents)

    probes = materialize(
        documents.select(document_key().alias("key"), inline(compute_line_hashes()))
        .withColumn("shard", pmod("high", index.n_shards))
        .drop("is_first")
    )
    salt_counts = materialize(
        probes.groupBy("shard").agg(
            ceil(count("*") / PROBES_PER_GROUP).alias("n_copies")
        )
    )
    salted_probes = lookup_join(probes, salt_counts, ["shard"]).withColumn(
        "copy", pmod(xxhash64("key", "line"), "n_copies")
    )
    shard_replicas = lookup_join(index.shards, salt_counts, ["shard"]).withColumn(
        "copy", expr("explode(sequence(0, n_copies - 1))")
    )
    dropped_lines = materialize(
        salted_probes.drop("n_copies")
        .groupBy("shard", "copy")
        .cogroup(shard_replicas.drop("n_copies").groupBy("shard", "copy"))
        .applyInArrow(find_common_lines, probes.select("key", "line").schema)
        .groupBy("key")
        .agg(sort_array(collect_set("line")).alias("dropped_lines"))
    )
    joined = join_by_document(documents, dropped_lines, "left")
    return joined.withColumn("dropped_lines", coalesce("dropped_lines", array()))


def _remove_lines(lines: Column) -> Column:
    n_lines = size(lines).cast("long")
    retained_indices = array_except(sequence(lit(0), n_lines - 1), "dropped_lines")
    text = array_join(transform(retained_indices, lambda idx: lines[idx]), "\n")
    return struct(text.alias("text"), n_lines.alias("n_lines"))
