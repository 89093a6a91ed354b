"""Test Wu-Manber decontamination against a brute-force search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from giftgraph.llm.decontamination import mark_contamination
from giftgraph.llm.kernels.wu_manber import WuManber
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    make_documents,
    generate_fuzz_texts,
    collect_in_id_order,
    make_edge_case_documents,
    random_words,
    words_of,
)

RESULT_COLUMNS = ("n_words", "hit_words", "item_ids", "contaminated")


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def reference_result(text, items, window_words):
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = words_of(item)
        size = min(window_words, len(item))
        windows = (
            [item[start : start + size] for start in range(len(item) - size + 1)]
            if item
            else []
        )
        for start in range(len(words)):
            if words[start : start + size] in windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        sorted(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@settings(deadline=None, database=None)
@given(
    st.integers(1, 13), st.integers(1, 4), st.integers(0, 700), st.integers(0, 2**32)
)
def test_wu_manber_finds_all_occurrences(length, n_symbols, n_words, seed):
    rng = np.random.default_rng(seed)
    source = rng.integers(n_symbols, size=40, dtype=np.int32)
    text = np.where(
        rng.random(n_words) < 0.9, np.resize(source, n_words), n_symbols
    ).astype(np.int32)
    patterns = {
        tuple(source[start : start + length]): start
        for start in range(0, 40 - length, 3)
    }
    positions, pattern_ids = WuManber(
        source, np.array(list(patterns.values())), length
    ).search(text)
    windows = (tuple(text[pos : pos + length]) for pos in range(n_words))
    expected = [
        (pos, list(patterns).index(window))
        for pos, window in enumerate(windows)
        if window in patterns
    ]
    assert sorted(zip(positions, pattern_ids)) == expected


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 150])
def test_single_and_multi_pass_results_match_brute_force(spark, bytes_per_pass):
    fragments = ["a ", "B,", "c\n", "d-", "é ", "É ", "e"]
    items = [
        *enumerate(generate_fuzz_texts(1, fragments, 25, 14)),
        *[(3, "a b c d")] * 2,
        (None, "d d d"),
        (30, None),
        (31, "?!"),
    ]
    texts = generate_fuzz_texts(2, fragments, 300, 40)
    marked_df = mark_contamination(
        make_documents(spark, texts), make_benchmark(spark, items), 5, 5, bytes_per_pass
    )
    assert collect_in_id_order(marked_df, *RESULT_COLUMNS) == [
        reference_result(text, items, 5) for text in texts
    ]


def test_flags_five_percent_overlap_and_windows_do_not_span_documents(spark):
    item = random_words(0, 13)
    filler = ["filler"] * 247
    texts = [
        item + filler,
        ["x"] + filler + item,
        item[:7],
        item[7:],
        item[:12] + ["x"],
        ["x"] * 600_000 + item,
    ]
    docs_df = make_documents(spark, map(" ".join, texts)).coalesce(1)
    marked_df = mark_contamination(
        docs_df, make_benchmark(spark, [(1, " ".join(item))])
    )
    summary = collect_in_id_order(
        marked_df.selectExpr("doc_id", "size(hit_words) AS n", "contaminated"),
        "n",
        "contaminated",
    )
    assert summary == [
        (13, True),
        (13, False),
        (0, False),
        (0, False),
        (0, False),
        (13, False),
    ]


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 8])
def test_handles_edge_case_rows(spark, bytes_per_pass):
    benchmark_df = make_benchmark(spark, [(9, "two words"), (10, "words")])
    docs_df = make_edge_case_documents(spark, "Two words", "two")
    marked_df = mark_contamination(
        docs_df, benchmark_df, benchmark_bytes_per_pass=bytes_per_pass
    )
    hit = (2, [0, 1], ["10", "9"], True, "mine")
    clean = ([], [], False, "mine")
    expected = [
        (1, 1, *clean),
        (1, *hit),
        (1, *hit),
        (2, 0, *clean),
        (3, 0, *clean),
        (None, *hit),
    ]
    assert (
        collect_tuples(marked_df.select("doc_id", *RESULT_COLUMNS, "hits")) == expected
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    marked_df = mark_contamination(
        make_documents(spark, ["a b"]), make_benchmark(spark, [])
    )
    assert collect_in_id_order(marked_df, *RESULT_COLUMNS) == [(2, [], [], False)]
    assert (
        mark_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
