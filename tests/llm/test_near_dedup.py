"""Test sketches against their definition, and near-duplicate groups against an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from giftgraph.llm import near_dedup, set_pairs
from giftgraph.llm.kernels.arrays import GOLDEN_GAMMA, mix64
from giftgraph.llm.kernels.sketching import EMPTY_BIN, PASS_BITS, compute_sketches
from giftgraph.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from giftgraph.llm.set_pairs import confirm, find_cross_group_candidates
from giftgraph.support.scratch import materialize
from tests.brute_force import Model
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    make_documents,
    generate_fuzz_texts,
    collect_in_id_order,
    make_edge_case_documents,
    random_words,
)

RESULT_COLUMNS = ("n_shingles", "component_id", "kept")


def similar_pairs(sets, threshold):
    pairs = combinations(range(len(sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def reference_groups(texts, config):
    shingle_sets, width = [], config.shingle_words
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    component_ids = Model(
        similar_pairs(shingle_sets, config.ratio), range(len(shingle_sets))
    ).weak_components()
    return [
        (len(shingles), component_ids[i], component_ids[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(words, n_edits, rng):
    replacements = dict(
        zip(rng.sample(range(len(words)), n_edits), random_words(rng.random(), n_edits))
    )
    return [replacements.get(position, word) for position, word in enumerate(words)]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs passed to each ``confirm`` call."""
    counts = []

    def count_and_confirm(pairs_df, *args):
        counts.append(pairs_df.distinct().count())
        return confirm(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "confirm", count_and_confirm)
    return counts


@pytest.mark.parametrize("size", [1, 3, 40, 2000])
def test_early_stopping_does_not_change_sketch(size):
    elements = np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
    n_bins = 16
    expected = [EMPTY_BIN] * n_bins
    for pass_index in range(2 * n_bins):
        for hash_value in mix64(
            elements + np.uint64(pass_index * int(GOLDEN_GAMMA) % 2**64)
        ).tolist():
            bin_index = (
                (hash_value % 2**32 * n_bins) >> 32
                if pass_index < n_bins
                else pass_index - n_bins
            )
            expected[bin_index] = min(
                expected[bin_index],
                pass_index << (64 - PASS_BITS) | hash_value >> PASS_BITS,
            )
    assert compute_sketches([elements[:0], elements], n_bins)[1].tolist() == expected
    assert EMPTY_BIN not in expected


@pytest.mark.parametrize("size", [10, 100, 1000])
def test_jaccard_estimate_is_unbiased_with_at_most_minhash_variance(size):
    unions = np.random.default_rng(0).integers(2**64, size=(400, size), dtype=np.uint64)
    left, right = (
        compute_sketches(list(subsets), 128)
        for subsets in (unions[:, size // 10 :], unions[:, : -size // 10])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.var() <= 1.1 * 0.8 * 0.2 / 128


def test_groups_match_brute_force_for_chains_edits_and_short_texts(
    spark, as_if_large, executor_losses
):
    rng = random.Random(0)
    chain = random_words(1, 400)
    base = random_words(2, 120)
    sliding_windows = [chain[start : start + 100] for start in range(0, 300, 6)]
    variants = [apply_random_edits(base, rng.randrange(8), rng) for _ in range(120)]
    texts = [
        *map(" ".join, sliding_windows + variants),
        *generate_fuzz_texts(3, ["a ", "A\n", "b\t", "é ", "É\u00a0"], 150, 12),
        None,
        " \n",
    ]
    rng.shuffle(texts)
    config = SimilarityConfig(3, 0.85)
    assert collect_in_id_order(
        find_near_duplicate_groups(make_documents(spark, texts), config),
        *RESULT_COLUMNS,
    ) == reference_groups(texts, config)


def test_pair_exactly_at_threshold_is_grouped_regardless_of_length(spark):
    short = random_words(0, 24)
    medium = random_words(1, 104)
    long = random_words(2, 250_004)
    texts = list(
        map(" ".join, [short, short[:20], medium, medium[:83], long, long[:200_004]])
    )
    assert collect_in_id_order(
        find_near_duplicate_groups(make_documents(spark, texts)), "component_id"
    ) == [0, 0, 2, 3, 4, 4]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(17, 20)])
def test_exact_similarity_join_finds_all_cross_group_pairs(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(set_pairs, "LARGE_GROUP", 3)
    rng = random.Random(0)
    sets = [
        set(rng.choices(range(16), range(16, 0, -1), k=rng.randint(1, 25)))
        for _ in range(150)
    ]
    rows = [
        (node, node % 40, len(shingles), list(shingles))
        for node, shingles in enumerate(sets)
    ]
    sets_df = materialize(
        spark.createDataFrame(
            rows, "node long, root long, size long, shingles array<long>"
        )
    )
    edges_df, _ = confirm(
        find_cross_group_candidates(sets_df, threshold), sets_df, threshold
    )
    assert set(collect_tuples(edges_df)) == {
        (a, b) for a, b in similar_pairs(sets, threshold) if a % 40 != b % 40
    }


def test_near_duplicates_and_shared_passage_need_few_comparisons(spark, compared):
    rng = random.Random(0)
    base = random_words("base", 200)
    passage = random_words("passage", 150)
    near_duplicates = [apply_random_edits(base, 1, rng) for _ in range(1500)]
    shared_passage_docs = [passage + random_words(seed, 50) for seed in range(1500)]
    groups_df = find_near_duplicate_groups(
        make_documents(
            spark, map(" ".join, [base] * 1500 + near_duplicates + shared_passage_docs)
        )
    )
    assert collect_in_id_order(groups_df, "component_id") == [0] * 3000 + list(
        range(3000, 4500)
    )
    assert sum(compared) < 10 * 4500


def test_cluster_just_below_threshold_avoids_all_pairs_verification(spark, compared):
    rng = random.Random(0)
    template = random_words("template", 500)
    texts = [" ".join(apply_random_edits(template, 11, rng)) for _ in range(500)]
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts), SimilarityConfig(3, 0.85)
    )
    assert collect_in_id_order(groups_df, "component_id") == list(range(500))
    assert sum(compared) < 20 * 500


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark, "the same", "another")
    expected = [
        *[(1, 1, 1, True)] * 3,
        (2, 0, 2, True),
        (3, 0, 3, True),
        (None, 1, 1, False),
    ]
    assert collect_tuples(find_near_duplicate_groups(docs_df)) == expected
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_tuples(deduped_df.select("doc_id", "text")) == [
        (1, "another"),
        (1, "the same"),
        (2, None),
        (3, ""),
    ]
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_breaks_ties_deterministically_without_shuffling_other_rows(spark):
    rows = [
        (1, "twice", {"from": "b"}),
        (1, "twice", {"from": "a"}),
        *((n, f"text {n}", {}) for n in range(2, 30)),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, tags map<string, string>"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert collect_in_id_order(deduped_df, "tags") == [{"from": "a"}] + [{}] * 28
    before_df, after_df = (
        df.select("doc_id", spark_partition_id()).filter("doc_id > 1")
        for df in (docs_df, deduped_df)
    )
    assert collect_tuples(after_df) == collect_tuples(before_df)


def test_band_size_is_derived_from_threshold():
    assert [
        SimilarityConfig(threshold=threshold).band_size
        for threshold in (0.5, 0.8, 0.85, 1)
    ] == [1, 5, 7, 16]
    with pytest.raises(ValueError, match="more bands"):
        SimilarityConfig(threshold=0.1)
