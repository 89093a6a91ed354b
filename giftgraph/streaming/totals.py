"""Running donation totals per edge, and per party and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from giftgraph.functions.arithmetic import sum_money
from giftgraph.functions.parsing import parse_date
from giftgraph.operators.cleaning import drop_self_loops
from giftgraph.sources.stored import StoredTable
from giftgraph.streaming.job import StreamJob
from giftgraph.support.scratch import materialize

EDGE_TOTALS_SCHEMA = (
    "src string, dst string, n_donations bigint, valor decimal(28,2), "
    "first_filed timestamp, last_filed timestamp"
)
DAILY_RECEIPTS_SCHEMA = (
    "gift_day date, partido string, n_donations bigint, valor decimal(28,2)"
)


class EdgeTotals(StreamJob):
    """Maintains the donation count, total amount and first and last filing time per donor-recipient pair."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.edges = StoredTable(
            spark, f"{folder}/edges", EDGE_TOTALS_SCHEMA, _aggregate_edge_totals
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_self_loops(stream).select("src", "dst", "valor", "filed_at")

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        timestamp_exprs = "filed_at AS first_filed", "filed_at AS last_filed"
        self.edges.upsert(
            rows.selectExpr(
                "src", "dst", "1L AS n_donations", "valor", *timestamp_exprs
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.edges.read()


class DailyPartyReceipts(StreamJob):
    """Maintains each party's totals received by donation date; late filings update past dates.

    ``people`` maps each unique ``id`` to its ``partido``, and is read once when the job is created.
    """

    def __init__(self, spark: SparkSession, folder: str, people: DataFrame) -> None:
        super().__init__(spark, folder)
        self.parties = materialize(
            people.select(col("id").alias("dst"), "partido").dropna()
        )
        self.days = StoredTable(
            spark, f"{folder}/days", DAILY_RECEIPTS_SCHEMA, _aggregate_daily_totals
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("dst", parse_date(col("data")).alias("gift_day"), "valor")

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        recipient_totals = (
            rows.dropna(subset=["gift_day"])
            .groupBy("dst", "gift_day")
            .agg(count("*").alias("n_donations"), sum_money("valor").alias("valor"))
        )
        self.days.upsert(
            recipient_totals.join(self.parties, "dst").drop("dst"), batch_id
        )

    def result(self) -> DataFrame:
        return self.days.read()


def _aggregate_edge_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("src", "dst").agg(
        F.sum("n_donations").alias("n_donations"),
        sum_money("valor").alias("valor"),
        F.min("first_filed").alias("first_filed"),
        F.max("last_filed").alias("last_filed"),
    )


def _aggregate_daily_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("gift_day", "partido").agg(
        F.sum("n_donations").alias("n_donations"), sum_money("valor").alias("valor")
    )
