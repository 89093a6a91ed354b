"""Five-stage pipeline that turns a raw corpus into a training mix.

Each stage takes a SparkSession, the previous stage's output, and the directory of the corpus tables.
Nulls, empty texts, duplicate rows and extra columns are handled as in the underlying operator, and empty
input produces empty output. Every stage except the last preserves the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from giftgraph.llm.decontamination import mark_contamination
from giftgraph.llm.line_dedup import remove_common_lines
from giftgraph.llm.near_dedup import drop_near_duplicates
from giftgraph.llm.quality import score_quality
from giftgraph.llm.recipes import fit_language_mixture, train_default_quality_model
from giftgraph.llm.tables import read_table
from giftgraph.support.scratch import discard, frees_scratch, materialize
from giftgraph.support.session import build_session


@frees_scratch
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, all documents are kept."""
    model = train_default_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_quality(_wrap_in_struct(docs), model)
        .filter("predicted = 1")
        .select("given.*")
    )


@frees_scratch
def cut_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``. No rows are dropped."""
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    row_struct = col("given")
    for name in updated_columns.keys() & docs.columns:
        row_struct = row_struct.withField(name, updated_columns[name])
    return (
        remove_common_lines(_wrap_in_struct(docs))
        .select(row_struct.alias("given"))
        .select("given.*")
    )


@frees_scratch
def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity of at least 80%), keeping the lowest id per group."""
    return drop_near_duplicates(docs)


@frees_scratch
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    flagged_docs = mark_contamination(
        _wrap_in_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_docs.filter("NOT contaminated").select("given.*")


@frees_scratch
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so that each language has its target share of tokens."""
    return (
        fit_language_mixture(docs, read_table(spark, sf_dir, "labels"))
        .draw(docs)
        .drop("posterior")
    )


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", cut_common_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        discard(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into a training mix."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mixed corpus")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so that columns added by an operator cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("given"))


if __name__ == "__main__":
    main()
