"""Test the five pipeline stages on a corpus with one injected defect per stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from giftgraph.llm.recipes import LANGUAGE_WEIGHTS
from giftgraph.support.scratch import materialize
from tests.llm.corpora import (
    collect_by_doc_id,
    generate_prose,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LANGUAGES = ["en"] * 5 + ["de", "es", "fr"]
CLEAN = range(800)
JUNK = range(800, 900)
NEAR_COPY = 900
LEAK = 901
FOOTER = generate_prose("footer", 8, "en")
QUESTION = generate_prose("question", 20, "en")


def make_clean_text(doc_id):
    return generate_prose(doc_id, 150, LANGUAGES[doc_id % 8])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {
        doc_id: make_clean_text(doc_id) + f"\n{FOOTER}" * (doc_id % 3 == 0)
        for doc_id in CLEAN
    }
    # Simulate low-quality documents by deliberately corrupting clean text.
    texts |= {
        doc_id: make_clean_text(doc_id).upper().replace(" ", " ### ") for doc_id in JUNK
    }
    texts |= {
        NEAR_COPY: f"{make_clean_text(1)} more",
        LEAK: f"{make_clean_text(LEAK)} {QUESTION}",
    }
    rows = [
        (doc_id, text, LANGUAGES[doc_id % 8], None, len(text))
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in (*CLEAN[:400], *JUNK[:70])]
    tables = {
        "documents": spark.createDataFrame(rows, SCHEMA),
        "labels": spark.createDataFrame(labels, "doc_id bigint, quality int"),
        "benchmark": spark.createDataFrame(
            [(0, QUESTION)], "item_id bigint, text string"
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_removes_only_its_target_defect(spark, folder):
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet")
    )
    input_columns, stage_outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.columns == input_columns
        stage_outputs[name] = collect_by_doc_id(
            docs_df, "text", "n_chars", "score", "n_lines", "n_words"
        )
    assert (
        stage_outputs["quality"].keys()
        == stage_outputs["line_dedup"].keys()
        == {*CLEAN, NEAR_COPY, LEAK}
    )
    assert stage_outputs["near_dedup"].keys() == {*CLEAN, LEAK}
    assert stage_outputs["decontamination"] == {
        n: (make_clean_text(n), len(make_clean_text(n)), *["mine"] * 3) for n in CLEAN
    }


def test_pipeline_outputs_clean_documents_in_target_language_mix(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    token_shares = dict(
        result_df.groupBy("lang").agg(F.sum("n_tokens") / (150 * len(CLEAN))).collect()
    )
    assert token_shares == pytest.approx(LANGUAGE_WEIGHTS, abs=0.03)
    assert all(
        row.text == make_clean_text(row.doc_id) and row.doc_id in CLEAN
        for row in result_df.collect()
    )
    assert result_df.select("doc_id", "copy").distinct().count() == result_df.count()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_and_empty_input(spark, folder, name, stage):
    rows = [(1, make_clean_text(1), "en", "web", 0)] * 2 + [
        (None,) * 5,
        (2, "", None, None, None),
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    assert stage(spark, docs_df, folder).count() == {"near_dedup": 3, "mixing": 2}.get(
        name, 4
    )
    assert stage(spark, materialize(docs_df.limit(0)), folder).collect() == []
