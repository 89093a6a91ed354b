"""Test block-based exact deduplication against a reference that groups by full text."""

from collections import defaultdict

from pyspark.sql import functions as F

from giftgraph.llm import exact_dedup
from giftgraph.llm.exact_dedup import mark_exact_duplicates
from tests.helpers import session_settings, collect_tuples
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    generate_fuzz_texts,
    make_edge_case_documents,
)

RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def reference_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text or ""].append(doc_id)
    return {
        doc_id: (ids[-1], len(ids), doc_id == ids[-1])
        for ids in groups.values()
        for doc_id in ids
    }


def test_distinguishes_texts_with_shared_blocks_prefixes_or_halves(
    spark, as_if_large, executor_losses
):
    texts = [
        *generate_fuzz_texts(0, ["ab", "ba", "é", "a", "\0"], 900, 9),
        *["abababab"] * 450,
        None,
        "",
        " ",
        "AB",
        "e\u0301",
    ]
    assert collect_by_doc_id(
        mark_exact_duplicates(make_documents(spark, texts), block_bytes=2),
        *RESULT_COLUMNS,
    ) == reference_exact_dedup(texts)


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.hash(*columns).cast("long") % 2
    )
    texts = generate_fuzz_texts(1, ["abc", "abd", "x"], 200, 5)
    assert collect_by_doc_id(
        mark_exact_duplicates(make_documents(spark, texts), block_bytes=3),
        *RESULT_COLUMNS,
    ) == reference_exact_dedup(texts)


def test_distinguishes_long_texts_differing_by_one_character(spark):
    long_text = "0123456789" * 300_000
    texts = [
        long_text,
        long_text[:-1] + "x",
        long_text,
        long_text[:1_500_000] + "x" + long_text[1_500_001:],
    ]
    assert collect_by_doc_id(
        mark_exact_duplicates(make_documents(spark, texts), 1 << 18), *RESULT_COLUMNS
    ) == reference_exact_dedup(texts)


def test_heavily_duplicated_text_is_sharded_across_tasks(spark, as_if_large):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "string(if(id % 2 = 0, 0, id)) AS text"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        blocks_df, _ = exact_dedup._split_into_blocks(docs_df, exact_dedup.BLOCK_BYTES)
    assert collect_tuples(blocks_df.groupBy("n_shards").count()) == [
        (1, 3000),
        (16, 3000),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    marked_df = mark_exact_duplicates(
        make_edge_case_documents(spark, "same", "other"), block_bytes=4
    )
    assert collect_tuples(
        marked_df.select("doc_id", "text", *RESULT_COLUMNS, "key")
    ) == [
        (1, "other", 1, 1, True, "mine"),
        (1, "same", 1, 2, True, "mine"),
        (1, "same", 1, 2, True, "mine"),
        (2, None, 3, 2, False, "mine"),
        (3, "", 3, 2, True, "mine"),
        (None, "same", 1, 2, False, "mine"),
    ]
    assert mark_exact_duplicates(make_documents(spark, [])).collect() == []
