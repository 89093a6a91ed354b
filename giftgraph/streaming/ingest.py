"""Streaming ingestion of raw donation files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from giftgraph.functions.arithmetic import sum_money
from giftgraph.sources.delimited import (
    DEFAULT_OPTIONS,
    DONATION_LAYOUT,
    FileOptions,
    get_invalid_lines,
    get_valid_rows,
    parse_lines,
    read_lines,
)
from giftgraph.sources.stored import StoredTable
from giftgraph.streaming.job import StreamJob, file_stream_reader

LEDGER_SCHEMA = "file_name string, n_good bigint, n_bad bigint, valor decimal(28,2)"


class DonationFileIngest(StreamJob):
    """Ingests each file once into ``table`` and ``quarantine``, and records per-file totals in ``ledger``."""

    def __init__(
        self, spark: SparkSession, folder: str, options: FileOptions = DEFAULT_OPTIONS
    ) -> None:
        super().__init__(spark, folder)
        self.options = options
        self.table = StoredTable(spark, f"{folder}/table")
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")
        self.ledger = StoredTable(spark, f"{folder}/ledger", LEDGER_SCHEMA)

    def follow(self, path: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a stream of lines from the text files arriving at ``path``."""
        return read_lines(
            file_stream_reader(self.spark, files_per_batch), path, self.options
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_lines(stream.filter("line != ''"), DONATION_LAYOUT, self.options)

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        is_valid = col("reason").isNull()
        file_stats = rows.groupBy("file_name").agg(
            count_if(is_valid).alias("n_good"),
            count_if(~is_valid).alias("n_bad"),
            sum_money(when(is_valid, col("valor"))).alias("valor"),
        )
        self.table.append(get_valid_rows(rows, DONATION_LAYOUT), batch_id)
        self.quarantine.append(get_invalid_lines(rows, DONATION_LAYOUT), batch_id)
        self.ledger.append(file_stats, batch_id)

    def result(self) -> DataFrame:
        return self.ledger.read()
