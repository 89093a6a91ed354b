"""One full-table report query per operator. Each takes a SparkSession and the corpus directory.

Reports contain hashes instead of full text so that runs are cheap to compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    map_from_arrays,
    sha2,
    size,
    sort_array,
)

from giftgraph.llm import personal_data, secrets
from giftgraph.llm.columns import array_literal, create_literal_table, text_or_empty
from giftgraph.llm.decontamination import mark_contamination
from giftgraph.llm.exact_dedup import mark_exact_duplicates
from giftgraph.llm.licenses import scan_licenses
from giftgraph.llm.line_dedup import remove_common_lines
from giftgraph.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from giftgraph.llm.quality import score_quality
from giftgraph.llm.recipes import (
    LANGUAGE_WEIGHTS,
    is_held_out,
    fit_language_mixture,
    train_default_quality_model,
)
from giftgraph.llm.secret_samples import generate_labelled_strings
from giftgraph.llm.spans import filter_spans_by_kind, format_spans
from giftgraph.llm.tables import read_table
from giftgraph.llm.url_filter import classify_urls
from giftgraph.support.scratch import frees_scratch

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


@frees_scratch
def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page based on its URL. Pages that match no rule are allowed."""
    rules = create_literal_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_table(spark, sf_dir, "pages"), rules)


@frees_scratch
def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counts and offsets of the PII spans in each document."""
    detections = personal_data.find_personal_data(
        read_table(spark, sf_dir, "documents")
    )
    return _build_span_report(detections, personal_data.RECOGNIZED_KINDS)


@frees_scratch
def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    documents = read_table(spark, sf_dir, "documents").withColumn(
        "text_sha256", sha2(text_or_empty(), 256)
    )
    return mark_exact_duplicates(documents).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


@frees_scratch
def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions. The base columns cover exact phrase matches only."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        array_join(sort_array(array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


@frees_scratch
def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counts and offsets of the secrets in each document."""
    documents = read_table(spark, sf_dir, "documents")
    model = secrets.RandomnessModel.train(generate_labelled_strings(documents))
    return _build_span_report(
        secrets.find_secrets(documents, model), secrets.RECOGNIZED_KINDS
    )


@frees_scratch
def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    documents = read_table(spark, sf_dir, "documents")
    scored = score_quality(
        documents,
        train_default_quality_model(documents, read_table(spark, sf_dir, "labels")),
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


@frees_scratch
def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark."""
    marked = mark_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return marked.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


@frees_scratch
def common_line_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the lines removed from each document because they appear in ten or more documents."""
    return remove_common_lines(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )


@frees_scratch
def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


@frees_scratch
def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the per-document sampling rate and copy count needed to reach the target language weights."""
    documents = read_table(spark, sf_dir, "documents")
    mixture = fit_language_mixture(documents, read_table(spark, sf_dir, "labels"))
    posterior = map_from_arrays(
        array_literal(mixture.classifier.domains, "array<string>"), "posterior"
    )
    posterior_cols = [
        coalesce(posterior[lang], lit(0.0)).alias(f"posterior_{lang}")
        for lang in LANGUAGE_WEIGHTS
    ]
    return mixture.with_rates(documents).select(
        "doc_id", "source", "n_tokens", "domain", *posterior_cols, "rate", "n_copies"
    )


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Count and hash the spans of the format-based ``base_kinds``, and list all spans."""
    spans = col("spans")
    return detections.select(
        "doc_id",
        *(
            size(filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans_by_kind(spans, *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
