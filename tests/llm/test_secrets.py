"""Test rule-based and model-based secret detection. All keys and passwords are synthetic."""

import random
from string import ascii_letters, ascii_lowercase, digits

import pytest

from giftgraph.llm.secret_samples import generate_labelled_strings
from giftgraph.llm.secrets import LEARNED_KIND, RandomnessModel, find_secrets
from giftgraph.llm.tables import read_table
from tests.llm.corpora import (
    make_documents,
    generate_fuzz_texts,
    collect_in_id_order,
    make_edge_case_documents,
    regex_spans,
)

RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
IDENTIFIERS = """
    getElementsByTagName AbstractSingletonProxyFactoryBean MAX_RETRY_ATTEMPTS_PER_HOST internationalization
    src/main/resources/templates release-2021-04-17-notes background_color_override 4111111111111111
    onBeforeUnloadHandler2 THEQUICKBROWNFOXES
""".split()


@pytest.fixture(scope="module")
def model(spark, samples):
    return RandomnessModel.train(
        generate_labelled_strings(
            read_table(spark, str(samples / "sf0.001"), "documents")
        )
    )


def flagged_share(spark, model, tokens):
    doc_spans = collect_in_id_order(
        find_secrets(make_documents(spark, [f"é {token}." for token in tokens]), model),
        "spans",
    )
    return sum(
        (LEARNED_KIND, 2, 2 + len(token)) in spans
        for token, spans in zip(tokens, doc_spans)
    ) / len(tokens)


def test_rule_based_spans_match_reference_regexes(spark, model):
    fragments = [
        *"=: \"'\n.",
        "token",
        "API_KEY",
        "apikey",
        "Passwd",
        "ſecret",
        "to\u212aen",
    ]
    fragments += ["AKIA", "TEST0000", "0123456789ab", "é", "x"]
    texts = [
        *generate_fuzz_texts(0, fragments, 3000, 16),
        "token=abc token=abcdef",
        "AKIA" + "0" * 24,
        "\U0001f600secret: 'hunter2'",
    ]
    doc_spans = collect_in_id_order(
        find_secrets(make_documents(spark, texts), model), "spans"
    )
    assert [[span for span in spans if span.kind in RULES] for spans in doc_spans] == [
        regex_spans(t, RULES) for t in texts
    ]
    assert {span.kind for spans in doc_spans for span in spans} >= RULES.keys()


@pytest.mark.parametrize(
    "alphabet", [ascii_letters + digits, ascii_lowercase + digits, "0123456789ABCDEF"]
)
def test_unseen_random_strings_are_flagged(spark, model, alphabet):
    rng = random.Random(0)
    assert (
        flagged_share(
            spark, model, ["".join(rng.choices(alphabet, k=32)) for _ in range(300)]
        )
        >= 0.95
    )


def test_unseen_identifiers_are_not_flagged(spark, model):
    assert flagged_share(spark, model, IDENTIFIERS) == 0


def test_training_labels_determine_flagged_tokens(spark):
    def train_model(rows):
        return RandomnessModel.train(
            spark.createDataFrame(rows, "value string, is_random boolean")
        )

    rows = [
        ("ab" * 200, True),
        ("cd" * 200, False),
        (None, True),
        ("", False),
        ("é", True),
        ("cd" * 900, None),
    ]
    assert [
        flagged_share(spark, train_model(rows), [token])
        for token in ("ab" * 10, "cd" * 10)
    ] == [1, 0]
    assert set(train_model(rows[:1]).log_ratios) == {0}


def test_handles_edge_case_rows_long_texts_and_empty_input(spark, model):
    result_df = find_secrets(
        make_edge_case_documents(
            spark, "token=hunter2", "word " * 300_000 + "a" * 400_000
        ),
        model,
    )
    rows = [
        (row.doc_id, [span for span in row.spans if span.kind in RULES])
        for row in result_df.collect()
    ]
    assign_spans = [("assign", 0, 13)]
    hex_spans = [("hex", 1_500_000, 1_900_000)]
    assert rows == [
        (1, assign_spans),
        (1, assign_spans),
        (None, assign_spans),
        (1, hex_spans),
        (2, []),
        (3, []),
    ]
    empty_df = make_documents(spark, [])
    assert (
        find_secrets(
            empty_df, RandomnessModel.train(generate_labelled_strings(empty_df))
        ).collect()
        == []
    )
