"""Test the compression-based quality classifier on held-out labels."""

import pytest
from pyspark.sql.functions import col, expr, when

from giftgraph.llm.quality import QualityModel, score_quality
from giftgraph.llm.recipes import is_held_out, train_default_quality_model
from giftgraph.llm.sampling import sample_labelled_documents
from giftgraph.llm.tables import read_table
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    make_documents,
    collect_in_id_order,
    make_edge_case_documents,
    generate_prose,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_noisy_text(seed, n_words):
    """Generate deliberately corrupted text to use as a low-quality example."""
    return generate_prose(seed, n_words).upper().replace(" ", "!!! ")


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        generate_prose(seed, 200) if seed % 3 else generate_noisy_text(seed, 200)
        for seed in range(300)
    ]
    labels = [(seed, int(seed % 3 > 0)) for seed in range(300)]
    return make_documents(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(corpus):
    return train_default_quality_model(*corpus)


def test_held_out_predictions_are_accurate_and_calibrated(spark, samples):
    docs_df, labels_df = (
        read_table(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs_df, train_default_quality_model(docs_df, labels_df)
    ).join(labels_df.filter(is_held_out()), "doc_id")
    recalls = dict(
        scored_df.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    bias, brier_score = scored_df.selectExpr(
        "avg(score - quality)", "avg(pow(score - quality, 2))"
    ).first()
    assert recalls[1] >= 0.98 and recalls[0] >= 0.9
    assert abs(bias) < 0.02 and brier_score < 0.02


def test_model_is_independent_of_held_out_labels_and_row_order(corpus, model):
    docs_df, labels_df = corpus
    flipped_df = labels_df.withColumn(
        "quality", when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    )
    assert train_default_quality_model(docs_df.repartition(3), flipped_df) == model


def test_scores_long_texts_without_truncation(spark, model):
    texts = [
        generate_prose(-1, 1000) + generate_noisy_text(-2, 200_000),
        generate_noisy_text(-3, 1000) + generate_prose(-4, 200_000),
    ]
    assert collect_in_id_order(
        score_quality(make_documents(spark, texts), model), "predicted"
    ) == [0, 1]


def test_sample_is_bounded_weighted_and_excludes_invalid_or_conflicting_labels(spark):
    docs_df = spark.range(10_000).selectExpr("id AS doc_id", "'text' AS text")
    labels_df = spark.range(20_000).selectExpr("id AS doc_id", "int(id >= 50) AS label")
    noisy_labels_df = spark.createDataFrame(
        [(0, 1), (1, None), (2, 0), (3, 7), (None, 0)], "doc_id bigint, label int"
    )
    sample_df = sample_labelled_documents(
        docs_df, labels_df.union(noisy_labels_df), (0, 1), per_class=200
    )
    assert collect_tuples(sample_df.groupBy("label", "weight").count()) == [
        (0, 1.0, 49),
        (1, 49.75, pytest.approx(200, rel=0.25)),
    ]


@pytest.mark.parametrize(("quality", "predicted"), [(None, 1), (1, 1), (0, 0)])
def test_single_class_or_null_labels_produce_constant_score(
    spark, corpus, quality, predicted
):
    labels_df = spark.createDataFrame(
        [(doc_id, quality) for doc_id in range(40)], LABEL_SCHEMA
    )
    scored_df = score_quality(corpus[0], QualityModel.train(corpus[0], labels_df))
    assert [
        row.predicted
        for row in scored_df.select("score", "predicted").distinct().collect()
    ] == [predicted]


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = score_quality(
        make_edge_case_documents(
            spark, generate_prose(-1, 100), generate_noisy_text(-1, 100)
        ),
        model,
    ).collect()
    assert [row.predicted for row in rows[:4]] == [1, 1, 1, 0]
    assert 0 <= rows[4].score == rows[5].score <= 1
    assert {row["a.b"] for row in rows} == {"mine"}
    assert score_quality(make_documents(spark, []), model).collect() == []
