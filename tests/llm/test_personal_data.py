"""Test rule-based and learned PII detection. All addresses and numbers are synthetic."""

import re

import pytest

from giftgraph.llm.personal_data import LEARNED_KIND, find_personal_data
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    make_documents,
    generate_fuzz_texts,
    collect_in_id_order,
    make_edge_case_documents,
    regex_spans,
)

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def get_model_detections(spark, texts, **options):
    spans_per_doc = collect_in_id_order(
        find_personal_data(make_documents(spark, texts), **options), "spans"
    )
    return {
        text[start:end]
        for text, spans in zip(texts, spans_per_doc)
        for kind, start, end in spans
        if kind == LEARNED_KIND
    }


@pytest.fixture(scope="module")
def letters():
    """Return texts that take two bootstrapping iterations to label fully.

    Seed emails and some member IDs appear after "reach me at". Those IDs also appear after
    "member", which is the only context for one additional ID.
    """
    return [
        *(f"Reach me at user{n}@mail.test today" for n in range(40)),
        *(
            f"Reach me at MX-2048{n} today\nMember MX-2048{n} has joined"
            for n in range(9)
        ),
        "Member MX-77777 has joined",
        *(f"Invoice 5550{n} is paid" for n in range(10, 30)),
        "Invoice user1@mail.test is paid",
    ]


def test_rule_based_spans_match_reference_regexes(spark):
    fragments = [*"ab_@@..--+ ()\n0127", "é", "\U0001f600", "x@y.z", "255.", "256."]
    fragments += ["1.2.3.4", "007", CARD_NUMBER, "+1 (555) 010-0199"]
    texts = [
        *generate_fuzz_texts(0, fragments, 1500, 25),
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0" * 40 + "1.2.3.4",
        f"{CARD_NUMBER} 1",
        None,
    ]
    spans_per_doc = collect_in_id_order(
        find_personal_data(make_documents(spark, texts)), "spans"
    )
    assert [
        [span for span in spans if span.kind in RULES] for spans in spans_per_doc
    ] == [regex_spans(t, RULES) for t in texts]
    assert {span.kind for spans in spans_per_doc for span in spans} >= RULES.keys()


def test_each_iteration_propagates_confidence_one_hop(spark, letters):
    first_hop_ids = {f"MX-2048{n}" for n in range(9)}
    assert get_model_detections(spark, letters, iterations=1) == first_hop_ids
    assert get_model_detections(spark, letters, iterations=2) == first_hop_ids | {
        "MX-77777"
    }


def test_detections_are_unaffected_by_salted_joins_and_duplicate_texts(
    spark, as_if_large, letters
):
    duplicates = ["Invoice user1@mail.test is paid"] * 200
    assert get_model_detections(spark, letters + duplicates) == {
        "MX-77777",
        *(f"MX-2048{n}" for n in range(9)),
    }


def test_detects_explicit_seeds_and_learns_their_contexts(spark):
    texts = [f"Patient {n}-AB admitted" for n in range(10_000, 10_010)] + [
        "Room 99999",
        "See 10000-AB",
    ]
    seeds = [f"{n}-AB" for n in range(10_000, 10_009)]
    assert get_model_detections(spark, texts, seeds=seeds) == {*seeds, "10009-AB"}


def test_scans_long_runs_and_many_matches_in_linear_time(spark):
    texts = [
        "a" * 500_000 + "@",
        "1" * 500_000,
        "1 " * 200_000,
        "x@" + "a." * 200_000 + "b",
        "é a@b.c " * 30_000,
    ]
    spans_per_doc = collect_in_id_order(
        find_personal_data(make_documents(spark, texts)), "spans"
    )
    assert list(map(len, spans_per_doc)) == [0, 0, 0, 1, 30_000]
    assert spans_per_doc[4][-1] == ("email", 239_994, 239_999)


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = find_personal_data(
        make_edge_case_documents(spark, "at 10.0.0.1", "nothing")
    )
    ip_spans = [("ip", 3, 11)]
    expected = [
        (1, ip_spans),
        (1, ip_spans),
        (1, []),
        (2, []),
        (3, []),
        (None, ip_spans),
    ]
    assert collect_tuples(result_df) == expected
    assert find_personal_data(make_documents(spark, [])).collect() == []
