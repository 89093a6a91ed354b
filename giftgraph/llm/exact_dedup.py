"""Exact deduplication by assigning ids to blocks, then to pairs of ids (Karp, Miller and Rosenberg, 1972).

Hashes are used only to partition rows. Two parts get the same content id (the ``name`` column) only if
sorting finds their contents equal, so different texts never share an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from giftgraph.llm.columns import (
    bind_once,
    document_key,
    join_by_document,
    text_or_empty,
)
from giftgraph.support.frames import union_by_name
from giftgraph.support.salting import Hubs, lookup_join
from giftgraph.support.scratch import discard, materialize, materialize_measured

BLOCK_BYTES = 1024


def mark_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``keep_id`` (the largest ``doc_id`` with identical text), ``group_size`` and ``kept``.

    Null and empty texts are equal. Rows with the same id and text count as one document and get the
    same result. Different texts with the same id are evaluated separately. A null id is kept only
    if no other id has the same text.
    """
    text_ids = materialize(assign_text_ids(documents, block_bytes))
    groups = text_ids.groupBy("level", "name").agg(
        F.max("key.doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    duplicates = lookup_join(
        text_ids, groups.filter("group_size > 1"), ["level", "name"]
    )
    return (
        join_by_document(
            documents, duplicates.select("key", "keep_id", "group_size"), "left"
        )
        .withColumn("keep_id", coalesce("keep_id", "doc_id"))
        .withColumn("group_size", coalesce("group_size", lit(1)))
        .withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))
    )


def assign_text_ids(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Assign each document ``key`` a (``level``, ``name``) id that is shared if and only if the texts are equal.

    The text is shuffled once, in blocks, so no task has to hold or compare an entire long text. Each
    further level halves a document's part count, and a document is finished when one part remains.
    """
    parts, max_blocks = _split_into_blocks(documents, block_bytes)
    finished = []
    for level in range((max_blocks - 1).bit_length() + 1):
        part_ids = _assign_content_ids(parts)
        finished.append(
            part_ids.filter("n_parts = 1").select(
                "key", lit(level).alias("level"), "name"
            )
        )
        parts = _merge_adjacent_parts(part_ids.filter("n_parts > 1"))
    # Merging parts also deduplicates rows, but single-block texts skip that step.
    return union_by_name([finished[0].distinct(), *finished[1:]])


def _split_into_blocks(documents: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the text blocks, with ``n_shards`` for salting frequent ones, and the maximum block count per text."""

    def split_bytes(data: Column) -> Column:
        starts = sequence(lit(1), greatest(length(data), lit(1)), lit(block_bytes))
        return transform(starts, lambda start: substring(data, start, block_bytes))

    blocks = (
        documents.select(
            document_key().alias("key"),
            bind_once(text_or_empty().cast("binary"), split_bytes).alias("blocks"),
        )
        .select(
            "key",
            size("blocks").alias("n_parts"),
            posexplode_outer("blocks").alias("place", "content"),
        )
        .withColumn("route", xxhash64("content"))
    )
    hash_counts, (n_blocks, max_blocks) = materialize_measured(
        blocks.groupBy("route").agg(
            count("*").alias("count"), F.max("n_parts").alias("n_parts")
        ),
        array(F.sum("count"), F.max("n_parts")),
    )
    hubs = Hubs.find(hash_counts.drop("n_parts"), n_blocks)
    discard(hash_counts)
    return hubs.with_n_shards(blocks, "n_shards"), max_blocks or 1


def _assign_content_ids(parts: DataFrame) -> DataFrame:
    """Sort the parts and replace each ``content`` with the row id of the first part with equal content.

    Very frequent contents are salted across several shards. One sample from each shard is then sorted
    again to map the per-shard ids to a canonical id.
    """
    shard = pmod(xxhash64("key", "place"), col("n_shards"))
    # Row ids are generated after the shuffle, by the task that stores them, so a retry cannot mix two sets of ids.
    numbered = (
        parts.withColumn("shard", shard)
        .repartition("route", "shard")
        .sortWithinPartitions("route", "shard", "content")
        .withColumn("number", monotonically_increasing_id())
        .withColumn(
            "name",
            F.min("number").over(Window.partitionBy("route", "shard", "content")),
        )
    )
    sample = when(expr("n_shards > 1 AND name = number"), col("content")).alias(
        "sample"
    )
    part_ids, n_samples = materialize_measured(
        numbered.select("key", "n_parts", "place", "n_shards", "name", sample),
        count("sample"),
    )
    if n_samples == 0:
        return part_ids.drop("sample")
    id_mapping = part_ids.filter("sample IS NOT NULL").select(
        "name", F.min("name").over(Window.partitionBy("sample")).alias("common_name")
    )
    remapped = lookup_join(
        part_ids.drop("sample"),
        id_mapping.filter("name != common_name"),
        ["name"],
        "left",
    )
    return remapped.withColumn("name", coalesce("common_name", "name")).drop(
        "common_name"
    )


def _merge_adjacent_parts(part_ids: DataFrame) -> DataFrame:
    """Merge each pair of adjacent content ids into one part.

    A pair is no more frequent than its rarer half, so the smaller ``n_shards`` is enough.
    """
    left, right = (
        F.min(when(col("place") % 2 == side, col("name"))) for side in (0, 1)
    )
    return (
        part_ids.groupBy("key", shiftright("place", 1).alias("place"))
        .agg(
            shiftright(F.min("n_parts") + 1, 1).alias("n_parts"),
            F.min("n_shards").alias("n_shards"),
            struct(left.alias("left"), right.alias("right")).alias("content"),
        )
        .withColumn("route", xxhash64("content"))
    )
