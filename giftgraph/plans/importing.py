"""Ingest an election's raw files into the Parquet tables used by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from giftgraph.sources.delimited import (
    CANDIDATE_LAYOUT,
    DEFAULT_OPTIONS,
    DONATION_LAYOUT,
    Field,
    FileOptions,
    get_invalid_lines,
    parse_lines,
    read_lines,
)
from giftgraph.sources.stored import StoredTable
from giftgraph.sources.tables import write_table
from giftgraph.support.frames import run_concurrently, with_increasing_id
from giftgraph.support.scratch import frees_scratch, materialize

FILE_ORDER_COLUMNS = ("file_path", "file_block_start")


@frees_scratch
def import_election(
    spark: SparkSession,
    candidates_path: str,
    donations_path: str,
    output: str,
    options: FileOptions = DEFAULT_OPTIONS,
) -> None:
    """Write ``candidates.parquet`` and ``donations.parquet`` to ``output``, which must not hold them yet.

    ``seq`` rises with the file name and then with the place in the file. The files do not say when a
    receipt was filed, so ``filed_at`` is when its file was last changed. Repeated lines are kept, and
    bad ones go to the stored tables ``quarantine/candidates`` and ``quarantine/donations``.
    """

    def load_valid_rows(
        name: str, path: str, layout: tuple[Field, ...], metadata: tuple[str, ...]
    ) -> DataFrame:
        lines = read_lines(spark.read, path, options, metadata).withColumn(
            "place", monotonically_increasing_id()
        )
        parsed = materialize(parse_lines(lines, layout, options))
        StoredTable(spark, f"{output}/quarantine/{name}").replace(
            get_invalid_lines(parsed, layout).drop(*metadata, "place")
        )
        return parsed.filter("reason IS NULL")

    def import_candidates() -> None:
        valid_df = load_valid_rows(
            "candidates", candidates_path, CANDIDATE_LAYOUT, FILE_ORDER_COLUMNS
        )
        write_table(
            with_increasing_id(
                valid_df, "seq", ["file_name", *FILE_ORDER_COLUMNS, "place"]
            ),
            output,
            "candidates",
        )

    def import_donations() -> None:
        valid_df = load_valid_rows(
            "donations", donations_path, DONATION_LAYOUT, ("file_modification_time",)
        )
        write_table(
            valid_df.withColumnRenamed("file_modification_time", "filed_at"),
            output,
            "donations",
        )

    run_concurrently(spark, import_candidates, import_donations)
