"""Detect benchmark contamination in training texts with a Wu-Manber search for word n-grams (windows)."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from giftgraph.llm.batches import map_texts
from giftgraph.llm.columns import document_key, text_or_empty, with_struct_fields
from giftgraph.llm.kernels.arrays import (
    sizes_to_offsets,
    group_into_lists,
    concat_ranges,
)
from giftgraph.llm.kernels.words import ASCII_NON_ALPHANUMERICS, split_words
from giftgraph.llm.kernels.wu_manber import WuManber
from giftgraph.support.scratch import materialize, materialize_measured, read_together

HITS_TYPE = "struct<n_words: bigint, hit_words: array<bigint>, item_ids: array<string>>"


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    benchmark_bytes_per_pass: int = 16 << 20,
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` by matching against ``benchmark``.

    ``benchmark`` has one item per row, with ``item_id`` and ``text``. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A to Z lowercased. A window is ``window_words`` consecutive words
    of an item, or the whole item if it is shorter. ``hit_words`` holds the positions of the words covered
    by any matching window, and ``item_ids`` the ids of the matched items, as sorted strings. A text with
    hits is contaminated if they cover at least ``min_hit_percent`` of its words.

    The search index is sent to every task to avoid shuffling the texts. A benchmark larger than
    ``benchmark_bytes_per_pass`` is searched in shards of about that size, with the same result.

    Null and empty texts and items have no words. Items are deduplicated, and a null item id is reported
    as the empty string. Documents are evaluated independently, so duplicates and ids have no effect.
    """
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items, n_bytes = materialize_measured(
        benchmark.select(
            item_id, text_or_empty().cast("binary").alias("text")
        ).distinct(),
        F.sum(octet_length("item_id") + F.length("text")),
    )
    n_passes = ceil((n_bytes or 1) / benchmark_bytes_per_pass)

    def find_shard_hits(shard: int) -> Column:
        rows = items.filter(
            pmod(xxhash64("item_id", "text"), n_passes) == shard
        ).collect()
        index = BenchmarkIndex(
            sorted((row.item_id, bytes(row.text)) for row in rows), window_words
        )
        return map_texts(index.hits, HITS_TYPE)

    marked = with_struct_fields(documents, find_shard_hits(0))
    if n_passes > 1:
        extra_hits = [
            _materialize_hits(documents, find_shard_hits(shard))
            for shard in range(1, n_passes)
        ]
        marked = _merge_hits(marked, read_together(extra_hits))
    n_hit_words = size("hit_words").cast("long")
    return marked.withColumn(
        "contaminated",
        (n_hit_words > 0) & (100 * n_hit_words >= min_hit_percent * col("n_words")),
    )


class BenchmarkIndex:
    """Search index over (id, text) items, with one matcher per window length. Items must be sorted by id."""

    def __init__(self, items: list[tuple[str, bytes]], window_words: int) -> None:
        ids = pa.array(
            [item_id for item_id, _ in items], pa.string()
        ).dictionary_encode()
        words, offsets = split_words(
            [text for _, text in items], ASCII_NON_ALPHANUMERICS
        )
        encoded = words.dictionary_encode()
        self.item_ids = ids.dictionary
        self.vocabulary = encoded.dictionary

        word_ids = encoded.indices.to_numpy()
        n_words = np.diff(offsets)
        lengths = np.minimum(n_words, window_words)
        self.windows = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            selected = np.flatnonzero(lengths == length)
            n_windows = n_words[selected] - length + 1
            item_indices = np.repeat(ids.indices.to_numpy()[selected], n_windows)
            self.windows.append(
                WindowIndex(
                    word_ids,
                    concat_ranges(offsets[selected], n_windows),
                    length,
                    item_indices,
                )
            )

    def hits(self, texts: list[bytes]) -> pa.StructArray:
        """Return each text's word count, matched word positions and matched item ids."""
        words, offsets = split_words(texts, ASCII_NON_ALPHANUMERICS)
        word_ids = (
            pc.index_in(words, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        is_hit = np.zeros(len(word_ids), np.bool_)
        matches = [np.empty((2, 0), np.int64)]
        for window_index in self.windows:
            starts, text_item_pairs = window_index.occurrences(word_ids, offsets)
            matches.append(text_item_pairs)
            for i in range(window_index.length):
                is_hit[starts + i] = True

        hit_words = np.flatnonzero(is_hit)
        hit_texts = np.searchsorted(offsets, hit_words, "right") - 1
        text_indices, item_indices = np.unique(np.hstack(matches), axis=1)
        fields = {
            "n_words": np.diff(offsets),
            "hit_words": group_into_lists(
                hit_words - offsets[hit_texts], hit_texts, len(texts)
            ),
            "item_ids": group_into_lists(
                self.item_ids.take(item_indices), text_indices, len(texts)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class WindowIndex:
    """Inverted index from the distinct windows of one length to the items that contain them."""

    def __init__(
        self,
        word_ids: np.ndarray,
        starts: np.ndarray,
        length: int,
        item_indices: np.ndarray,
    ) -> None:
        window_bytes = (
            sliding_window_view(word_ids, length)[starts]
            .view(f"V{word_ids.itemsize * length}")
            .ravel()
        )
        _, first_indices, window_ids = np.unique(
            window_bytes, return_index=True, return_inverse=True
        )
        self.length = length
        self.matcher = WuManber(word_ids, starts[first_indices], length)
        self.items = item_indices[np.argsort(window_ids)]
        self.item_bounds = sizes_to_offsets(np.bincount(window_ids))

    def occurrences(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and (text, item) pairs of the matches that lie within a single text."""
        starts, window_ids = self.matcher.search(word_ids)
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        is_within_text = starts + self.length <= offsets[text_indices + 1]
        text_indices, window_ids = np.unique(
            [text_indices[is_within_text], window_ids[is_within_text]], axis=1
        )
        item_starts = self.item_bounds[window_ids]
        n_items = self.item_bounds[window_ids + 1] - item_starts
        return starts[is_within_text], np.stack(
            [
                np.repeat(text_indices, n_items),
                self.items[concat_ranges(item_starts, n_items)],
            ]
        )


def _materialize_hits(documents: DataFrame, hits: Column) -> DataFrame:
    """Materialize the hits of documents with at least one match."""
    # A plain filter would be pushed down below the search UDF, which would then run twice.
    non_empty_hits = explode(
        F.filter(array("hits"), lambda hit: size(hit["item_ids"]) > 0)
    ).alias("hits")
    return materialize(
        documents.select(document_key().alias("key"), hits.alias("hits")).select(
            "key", non_empty_hits
        )
    )


def _merge_hits(marked: DataFrame, hits: DataFrame) -> DataFrame:
    array_cols = ("hit_words", "item_ids")
    hits_by_key = hits.groupBy("key").agg(collect_set("hits").alias("hits"))
    merged = {
        name: sort_array(array_union(name, flatten(hits_by_key["hits"][name])))
        for name in array_cols
    }
    return (
        marked.join(hits_by_key, document_key() == hits_by_key["key"], "left")
        .withColumns({name: coalesce(merged[name], name) for name in array_cols})
        .drop(hits_by_key["key"], hits_by_key["hits"])
    )
