"""Test the license containment join against a brute-force comparison of all blocks and templates."""

import random
from fractions import Fraction

import pytest

from giftgraph.llm.license_templates import PHRASES
from giftgraph.llm.licenses import scan_licenses
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    make_documents,
    generate_fuzz_texts,
    collect_in_id_order,
    make_edge_case_documents,
    words_of,
)


@pytest.mark.parametrize("threshold", [0.4, 0.7, 1.0])
def test_containment_join_reports_each_match_exactly_once(spark, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(30)]

    def sample_words(max_words):
        return rng.choices(vocabulary, range(30, 0, -1), k=rng.randint(2, max_words))

    templates = {f"t{i}": set(sample_words(12)) for i in range(15)}
    corpus = [[sample_words(40) + ["other"] for _ in range(4)] for _ in range(100)]
    texts = ["\n\n".join(map(" ".join, blocks)) for blocks in corpus]
    expected = [
        sorted(
            (block_index, label, len(words & set(block)) / len(words))
            for block_index, block in enumerate(blocks)
            for label, words in templates.items()
            if len(words & set(block)) >= Fraction(str(threshold)) * len(words)
        )
        for blocks in corpus
    ]
    template_pairs = [(label, " ".join(words)) for label, words in templates.items()]
    assert (
        collect_in_id_order(
            scan_licenses(make_documents(spark, texts), template_pairs, (), threshold),
            "notices",
        )
        == expected
    )
    assert any(expected)


def test_phrase_positions_match_brute_force(spark):
    fragments = [
        "cc ",
        "CC-",
        "By ",
        "by",
        "all rights",
        " RESERVED",
        "general public license",
    ]
    fragments += [".\n", "\n\n", "É", "\u212a", " "]
    texts = generate_fuzz_texts(1, fragments, 400, 14)
    expected = []
    for words in map(words_of, texts):
        candidates = (
            (start, label, phrase.split())
            for start in range(len(words))
            for label, phrase in PHRASES
        )
        expected.append(
            (
                len(words),
                [
                    (i, label)
                    for i, label, tokens in candidates
                    if words[i : i + len(tokens)] == tokens
                ],
            )
        )
    assert (
        collect_in_id_order(
            scan_licenses(make_documents(spark, texts)), "n_words", "phrases"
        )
        == expected
    )


def test_detects_wrapped_reworded_and_trailing_notices(spark):
    wrapped_notice = (
        "# Permission is hereby granted, free of charge, to anyone obtaining a\n# copy of this software and\n"
        '# associated documentation files (the "Software"), to deal in the\n# Software without restriction.'
    )
    texts = [
        wrapped_notice,
        "filler text.\n" * 100_000 + "Licensed under CC BY-NC 4.0.",
        "Released under the bridge.\nMit einer license.",
    ]
    assert collect_in_id_order(
        scan_licenses(make_documents(spark, texts)), "labels", "score"
    ) == [
        (["mit"], pytest.approx(22 / 24)),
        (["cc-by", "cc-by-nc"], 1.0),
        ([], 0.0),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = scan_licenses(
        make_edge_case_documents(spark, "All rights reserved.", "free")
    )
    assert collect_tuples(result_df.select("doc_id", "n_words", "labels", "score")) == [
        (1, 1, [], 0.0),
        (1, 3, ["reserved"], 1.0),
        (1, 3, ["reserved"], 1.0),
        (2, 0, [], 0.0),
        (3, 0, [], 0.0),
        (None, 3, ["reserved"], 1.0),
    ]
    assert scan_licenses(make_documents(spark, [])).collect() == []
