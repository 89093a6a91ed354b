"""Test the minimal perfect hash, and check line deduplication against a pure-Python reference."""

from collections import Counter

import numpy as np
import pytest

from giftgraph.llm import line_dedup
from giftgraph.llm.kernels.perfect_hash import PerfectHash
from giftgraph.llm.line_dedup import MAX_BROADCAST_LINES, remove_common_lines
from giftgraph.llm.line_index import LineIndex
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    ascii_lower,
    make_documents,
    generate_fuzz_texts,
    collect_in_id_order,
    make_edge_case_documents,
)

RESULT_COLUMNS = ("text", "n_lines", "dropped_lines")
parametrize_join_strategy = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_LINES, 0], ids=["in_place", "at_shards"]
)


def reference_results(texts, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    lines_per_doc = [(text or "").split("\n") for text in texts]
    doc_counts = Counter(
        key for lines in lines_per_doc for key in set(map(normalize, lines)) if key
    )
    for lines in lines_per_doc:
        dropped = [
            i
            for i, line in enumerate(lines)
            if doc_counts[normalize(line)] >= min_documents
        ]
        yield "\n".join(line for i, line in enumerate(lines) if i not in dropped), len(
            lines
        ), dropped


@pytest.mark.parametrize("n_keys", [1, 2, 65, 100_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(n_keys):
    keys = np.random.default_rng(n_keys).integers(
        2**64, size=(n_keys, 2), dtype=np.uint64
    )
    keys[::2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert perfect_hash.slots(keys + np.uint64(1)).max() < n_keys
    assert 8 * perfect_hash.bits.nbytes <= 3.4 * n_keys + 256


@parametrize_join_strategy
def test_line_removal_matches_reference_with_many_shards(spark, monkeypatch, limit):
    monkeypatch.setattr(line_dedup, "PROBES_PER_GROUP", 100)
    fragments = [*"abAcé É\n\n\n\t\r\v", " ", "\x1c", "\x85"]
    texts = [f"menu\n{text}" for text in generate_fuzz_texts(0, fragments, 600, 30)] + [
        None,
        "",
    ]
    docs_df = make_documents(spark, texts)
    index = LineIndex.build(docs_df, lines_per_shard=3)
    assert index.n_shards > index.shards.count() > 10
    for min_documents in (2, 10):
        deduped_df = remove_common_lines(docs_df, min_documents, index, limit)
        assert collect_in_id_order(deduped_df, *RESULT_COLUMNS) == list(
            reference_results(texts, min_documents)
        )


def test_removes_lines_found_in_at_least_ten_distinct_documents(spark):
    texts = ["nine\nten"] * 9 + [" TEN\r", "echo\n" * 300_000]
    deduped_texts = collect_in_id_order(
        remove_common_lines(make_documents(spark, texts)), "text"
    )
    assert deduped_texts == ["nine"] * 9 + ["", texts[-1]]


def test_index_is_reusable_but_rejects_threshold_below_its_min_count(spark):
    index = LineIndex.build(make_documents(spark, ["footer\nonce", "footer"]))
    assert collect_in_id_order(
        remove_common_lines(make_documents(spark, ["new\nonce\nFooter"]), 2, index),
        "text",
    ) == ["new\nonce"]
    with pytest.raises(ValueError, match="least count"):
        remove_common_lines(make_documents(spark, []), 1, index)


@parametrize_join_strategy
def test_handles_edge_case_rows_and_empty_input(spark, limit):
    deduped_df = remove_common_lines(
        make_edge_case_documents(spark, "a\n\nb", "b\nc"), 4, max_broadcast_lines=limit
    )
    assert collect_tuples(deduped_df.select("doc_id", *RESULT_COLUMNS, "key")) == [
        (1, "a\n", 3, [2], "mine"),
        (1, "a\n", 3, [2], "mine"),
        (1, "c", 2, [0], "mine"),
        (2, "", 1, [], "mine"),
        (3, "", 1, [], "mine"),
        (None, "a\n", 3, [2], "mine"),
    ]
    assert (
        remove_common_lines(
            make_documents(spark, []), max_broadcast_lines=limit
        ).collect()
        == []
    )
