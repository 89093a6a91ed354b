"""Near-duplicate detection with fast similarity sketches, LSH banding and verification on full shingle sets.

Buckets are never expanded into all pairs. Each member is first compared with the bucket's most central
member, which connects a cluster of near duplicates in linear time. Buckets that still span multiple
components are then resolved exactly using ``find_cross_group_candidates``.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    least,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
)

from giftgraph.llm.batches import map_texts
from giftgraph.llm.columns import document_key, join_by_document
from giftgraph.llm.kernels.arrays import sizes_to_offsets
from giftgraph.llm.kernels.sketching import (
    compute_band_keys,
    build_shingle_sets,
    compute_sketches,
)
from giftgraph.llm.set_pairs import confirm, is_similar, find_cross_group_candidates
from giftgraph.operators.components import weakly_connected_nodes
from giftgraph.support.salting import Hubs, broadcast_if_small, lookup_join
from giftgraph.support.scratch import (
    discard,
    materialize,
    materialize_counted,
    materialize_measured,
    read_together,
)

LINKS_PER_TASK = 1_000_000
MAX_BAND_SIZE = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of consecutive words per shingle.
        threshold: Minimum Jaccard similarity between the shingle sets of two near duplicates.
        n_bands: Number of LSH bands. Each text is assigned to one bucket per band.
        max_miss: Maximum false negative rate, i.e. the probability that a pair exactly at the threshold
            shares no bucket.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 36
    max_miss: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and at most 1"
            )
        if self.band_size == 0:
            raise ValueError("So low a threshold needs more bands")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def band_size(self) -> int:
        """The largest number of sketch values per band that keeps the false negative rate within ``max_miss``."""
        sizes = range(MAX_BAND_SIZE + 1)
        return max(
            size
            for size in sizes
            if (1 - self.threshold**size) ** self.n_bands <= self.max_miss
        )

    def sets(self, texts: list[bytes]) -> pa.ListArray:
        """Return each text's set of shingle hashes."""
        return _to_list_array(build_shingle_sets(texts, self.shingle_words))

    def summaries(self, texts: list[bytes]) -> pa.StructArray:
        """Return the size, 128-bit digest and LSH bucket keys of each text's shingle set."""
        shingle_sets = build_shingle_sets(texts, self.shingle_words)
        buckets = compute_band_keys(
            compute_sketches(shingle_sets, self.n_bands * self.band_size), self.n_bands
        )
        fields = [
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            _to_list_array(list(buckets)),
        ]
        return pa.StructArray.from_arrays(fields, ["size", "digest", "buckets"])


DEFAULT_LIKENESS = SimilarityConfig()


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_LIKENESS
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than one shingle yields a
    single shingle, and shingles are compared by their 64-bit hashes. Texts that meet the similarity
    threshold are connected by an edge. ``component_id`` is the minimum ID in the connected component, and
    the document with that ID is kept.

    A text that is null or has no words has no shingles and no edges. Duplicate rows get the same result,
    different texts with the same ID are evaluated independently, and a null ID is kept only if its
    component has no non-null ID. Other columns are ignored.
    """
    return _assign_duplicate_groups(documents, config).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_LIKENESS
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as ``kept``, with all their columns.

    Rows with the same ID and text are deduplicated, keeping the one whose JSON representation sorts first.
    A null text is treated as equal to an empty one.
    """
    key_counts = (
        _assign_duplicate_groups(documents, config).groupBy("key", "kept").count()
    )
    duplicate_keys, n_repeated_keys = materialize_measured(
        key_counts.filter("NOT kept OR count > 1"), count_if("kept")
    )
    unique_docs = join_by_document(
        documents, broadcast_if_small(duplicate_keys.select("key")), "left_anti"
    )
    if not n_repeated_keys:
        return unique_docs
    repeated_docs = join_by_document(
        documents,
        broadcast_if_small(duplicate_keys.filter("kept").select("key")),
        "left_semi",
    )
    return unique_docs.union(_dedupe_by_document_key(repeated_docs))


def _dedupe_by_document_key(documents: DataFrame) -> DataFrame:
    rows = documents.select(document_key().alias("key"), struct("*").alias("row"))
    return (
        rows.groupBy("key")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def _assign_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    summary = map_texts(
        config.summaries, "struct<size: bigint, digest: binary, buckets: array<bigint>>"
    )
    sketched = materialize(
        documents.select(document_key().alias("key"), summary.alias("s")).select(
            "key", "s.*"
        )
    )
    # Collapse documents with identical shingle sets into one node, so exact duplicates add no further work.
    nodes, n_nodes = materialize_counted(
        sketched.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min("key").alias("key"),
            F.min("key.doc_id").alias("least_id"),
            count("*").alias("n_rows"),
            first("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    roots = _link_similar_nodes(documents, nodes, n_nodes, config)
    duplicate_nodes = materialize(
        nodes.join(broadcast_if_small(roots), "node", "left")
        .filter("root IS NOT NULL OR n_rows > 1")
        .select("digest", "least_id", coalesce("root", "node").alias("root"))
    )
    component_by_root = duplicate_nodes.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    component_by_digest = lookup_join(
        duplicate_nodes, component_by_root, ["root"]
    ).select("digest", "component_id")
    component_id = coalesce("component_id", "key.doc_id")
    return lookup_join(
        sketched.drop("buckets"), component_by_digest, ["digest"], "left"
    ).select(
        "key",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("key.doc_id")).alias("kept"),
    )


def _link_similar_nodes(
    documents: DataFrame, nodes: DataFrame, n_nodes: int, config: SimilarityConfig
) -> DataFrame:
    """Map each ``node`` that has a near duplicate to the ``root`` identifying its connected component."""
    members = _list_bucket_members(nodes, n_nodes * config.n_bands)
    shingle_sets = _materialize_shingle_sets(
        documents, nodes.join(members, "node", "left_semi"), config
    )

    non_center_members = members.filter("node != centre.node")
    sizes = (col("size"), col("centre.size"))
    candidates = non_center_members.filter(
        is_similar(least(*sizes), *sizes, config.ratio)
    )
    edges, n_edges = confirm(
        candidates.selectExpr("node AS src", "centre.node AS dst"),
        shingle_sets,
        config.ratio,
    )
    roots = _find_connected_components(edges, n_edges)

    unresolved = materialize(
        shingle_sets.join(
            broadcast_if_small(_find_nodes_in_mixed_buckets(non_center_members, roots)),
            "node",
        )
    )
    discard(shingle_sets)
    discard(members)
    new_edges, n_new_edges = confirm(
        find_cross_group_candidates(unresolved, config.ratio), unresolved, config.ratio
    )
    return (
        _find_connected_components(
            read_together([edges, new_edges]), n_edges + n_new_edges
        )
        if n_new_edges
        else roots
    )


def _materialize_shingle_sets(
    documents: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Re-read the texts of the given ``nodes`` and materialize their ``shingles``."""
    node_keys, n_nodes = materialize_counted(nodes.select("key", "node", "size"))
    shingles = map_texts(config.sets, "array<bigint>").alias("shingles")
    texts = join_by_document(documents, broadcast_if_small(node_keys), "inner")
    shingle_sets, n_sets = materialize_counted(texts.select("node", "size", shingles))
    # A node can only appear more than once if the input has duplicate rows.
    return (
        materialize(shingle_sets.dropDuplicates(["node"]))
        if n_sets > n_nodes
        else shingle_sets
    )


def _list_bucket_members(nodes: DataFrame, n_entries: int) -> DataFrame:
    """Return the members of each bucket with more than one node, along with the bucket's ``centre``.

    The center is the member with the highest total bucket size, summed over all its shared buckets.
    """
    entries = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    hot_keys = Hubs.find(shared_buckets, n_entries)
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("company")
    members = materialize(
        hot_keys.join(entries, shared_buckets, ["bucket"]).select(
            "bucket", "node", "size", centrality
        )
    )
    centers = members.groupBy("bucket").agg(
        F.max(struct("company", "size", "node")).alias("centre")
    )
    return materialize(hot_keys.join(members.drop("company"), centers, ["bucket"]))


def _find_nodes_in_mixed_buckets(
    non_center_members: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return each ``node`` (and its ``root``) that shares a bucket with an uncompared node from another component."""
    member_roots = non_center_members.join(
        broadcast_if_small(roots), "node", "left"
    ).select("bucket", "node", coalesce("root", "node").alias("root"))
    mixed_buckets = (
        member_roots.groupBy("bucket")
        .agg((F.min("root") < F.max("root")).alias("is_mixed"))
        .filter("is_mixed")
    )
    return (
        lookup_join(member_roots, mixed_buckets, ["bucket"], "left_semi")
        .select("node", "root")
        .distinct()
    )


def _find_connected_components(edges: DataFrame, n_edges: int) -> DataFrame:
    return materialize_counted(
        weakly_connected_nodes(edges.coalesce(1 + n_edges // LINKS_PER_TASK))
    )[0]


def _to_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = sizes_to_offsets(list(map(len, rows))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))
