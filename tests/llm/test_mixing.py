"""Test domain posteriors, and check sampling rates against a dense least-squares solution."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from giftgraph.llm.domains import DomainClassifier
from giftgraph.llm.mixing import Mixture
from giftgraph.llm.recipes import fit_language_mixture
from giftgraph.llm.tables import read_table
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    make_documents,
    collect_in_id_order,
    make_edge_case_documents,
    generate_prose,
)

LABEL_SCHEMA = "doc_id bigint, domain string"
TRUE_DOMAINS = ["web"] * 7 + ["books"] * 2 + ["code"]


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents(
        spark,
        [
            generate_prose(doc_id, 40 + doc_id % 37, TRUE_DOMAINS[doc_id % 10])
            for doc_id in range(3000)
        ],
    )


@pytest.fixture(scope="module")
def classifier(spark, corpus):
    labels_df = spark.createDataFrame(
        [(doc_id, TRUE_DOMAINS[doc_id % 10]) for doc_id in range(300)], LABEL_SCHEMA
    )
    return DomainClassifier.train(
        corpus, labels_df, ["web", "books", "code", "unlabelled"]
    )


def test_classifies_unlabelled_documents_and_matches_target_weights(corpus, classifier):
    mixture = Mixture.fit(
        corpus,
        classifier,
        {"web": 1, "books": 1, "code": 2, "unlabelled": 5},
        total_tokens=200_000,
    )
    targets = {"web": 50_000, "books": 50_000, "code": 100_000}
    assert mixture.target_tokens == targets
    assert mixture.expected_tokens == pytest.approx(targets, rel=1e-3)
    assert (
        collect_in_id_order(mixture.with_rates(corpus), "domain") == TRUE_DOMAINS * 300
    )
    sampled_tokens_df = mixture.draw(corpus).groupBy("domain").agg(F.sum("n_tokens"))
    assert dict(sampled_tokens_df.collect()) == pytest.approx(targets, rel=0.06)


@pytest.mark.parametrize(
    "weights",
    [{"web": 0.35, "books": 0.65}, {"books": 1}],
    ids=["in_reach", "out_of_reach"],
)
def test_mixed_domain_rates_match_dense_projected_gradient_descent(
    spark, classifier, weights
):
    docs_df = make_documents(
        spark,
        [
            f"{generate_prose(n, 8 + n % 5, 'web')} {generate_prose(n, 7 + n % 4, 'books')}"
            for n in range(200)
        ],
    )
    mixture = Mixture.fit(docs_df, classifier, weights, max_rate=3, max_steps=25)
    rows = collect_in_id_order(
        mixture.with_rates(docs_df), "n_tokens", "posterior", "rate"
    )
    tokens, posteriors, rates = map(np.array, zip(*rows))
    domain_tokens = tokens[:, None] * posteriors
    targets = np.array(list(mixture.target_tokens.values()))
    expected = np.ones(200)
    domain_totals = np.maximum(domain_tokens.sum(axis=0), 1)
    for _ in mixture.steps:
        expected = np.clip(
            expected
            + posteriors @ ((targets - expected @ domain_tokens) / domain_totals),
            0,
            3,
        )
    assert len(mixture.steps) > 10 and np.median(posteriors.max(axis=1)) < 0.95
    assert rates == pytest.approx(expected)
    assert rates @ domain_tokens == pytest.approx(
        list(mixture.expected_tokens.values())
    )
    assert (
        np.abs(rates @ domain_tokens - targets).sum()
        < 0.7 * np.abs(domain_totals - targets).sum()
    )


def test_identifies_languages_despite_corrupted_text(spark, samples):
    docs_df, labels_df = (
        read_table(spark, str(samples / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    unlabelled_df = fit_language_mixture(docs_df, labels_df).with_rates(
        docs_df.join(labels_df, "doc_id", "left_anti")
    )
    assert unlabelled_df.selectExpr("avg(int(domain = lang))").first()[0] >= 0.97


def test_sampling_depends_on_seed_but_not_row_order(corpus, classifier):
    mixture = Mixture.fit(corpus, classifier, {"web": 1, "code": 1})
    sampled_rows = collect_tuples(mixture.draw(corpus).select("doc_id", "copy"))
    assert (
        collect_tuples(mixture.draw(corpus.repartition(5)).select("doc_id", "copy"))
        == sampled_rows
    )
    assert (
        collect_tuples(mixture.draw(corpus, seed=1).select("doc_id", "copy"))
        != sampled_rows
    )
    assert not [
        doc_id for doc_id, _ in sampled_rows if TRUE_DOMAINS[doc_id % 10] == "books"
    ]


def test_handles_edge_case_rows_and_long_texts(spark, classifier):
    docs_df = make_edge_case_documents(
        spark, generate_prose(0, 100_000, "web"), generate_prose(0, 100_000, "code")
    )
    rates_df = Mixture.fit(docs_df, classifier, {"web": 3, "code": 5}).with_rates(
        docs_df
    )
    assert collect_tuples(
        rates_df.select("doc_id", "domain", F.round("rate", 6), "m")
    ) == [
        (1, "code", 2.5, "mine"),
        (1, "web", 0.5, "mine"),
        (1, "web", 0.5, "mine"),
        (2, None, 0.0, "mine"),
        (3, None, 0.0, "mine"),
        (None, "web", 0.5, "mine"),
    ]


def test_keeps_each_document_once_without_labels_and_handles_empty_input(
    spark, classifier
):
    docs_df = make_documents(spark, ["a", "b c"])
    empty_df = make_documents(spark, [])
    untrained = DomainClassifier.train(
        docs_df, spark.createDataFrame([(0, None)], LABEL_SCHEMA), ["web"]
    )
    assert (
        collect_in_id_order(
            Mixture.fit(docs_df, untrained, {"web": 1}).draw(docs_df), "domain", "rate"
        )
        == [(None, 1.0)] * 2
    )
    assert Mixture.fit(empty_df, classifier, {"web": 1}).draw(empty_df).collect() == []
