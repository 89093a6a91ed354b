"""Streaming jobs that track the latest version of each receipt and detect returned donations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    explode,
    expr,
    floor,
    lit,
    sequence,
    struct,
    unix_micros,
)

from giftgraph.operators.cleaning import drop_self_loops
from giftgraph.sources.stored import StoredTable
from giftgraph.sources.tables import SCHEMAS
from giftgraph.streaming.job import StreamJob
from giftgraph.support.scratch import materialize

RECEIPT_SCHEMA = (
    "dst string, num_recibo string, filed_at timestamp, valor decimal(18,2), src string, "
    "data string"
)
FILING_SCHEMA = "src string, dst string, filed_micros bigint"
ALERT_SCHEMA = "src string, dst string, filed_at timestamp, returned_at timestamp"
MICROS_PER_HOUR = 3_600_000_000
# Wider time buckets replicate each filing less, while narrower ones split a skewed pair more finely.
WINDOW_LENGTH_FACTOR = 4 / 3


class LatestReceipts(StreamJob):
    """Maintains the latest filing of each receipt, and quarantines rows with a missing receipt key.

    Timestamp ties are broken by amount, donor and date, so the result does not depend on arrival order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.receipts = StoredTable(
            spark, f"{folder}/receipts", RECEIPT_SCHEMA, _get_latest_filings
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", SCHEMAS["donations"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn(
            "has_key", expr("dst IS NOT NULL AND num_recibo IS NOT NULL")
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        filings = rows.filter("has_key").select(
            "dst", "num_recibo", "filed_at", "valor", "src", "data"
        )
        self.quarantine.append(rows.filter("NOT has_key").drop("has_key"), batch_id)
        self.receipts.upsert(filings, batch_id)

    def result(self) -> DataFrame:
        return self.receipts.read()


class ReturnedDonations(StreamJob):
    """Emits one alert when a donation is followed by one in the opposite direction within ``hours``.

    Either filing may arrive first, and arbitrarily late, so all filings are retained. A batch is compared
    only with filings within ``hours`` of its own time range.
    """

    def __init__(self, spark: SparkSession, folder: str, hours: int = 168) -> None:
        super().__init__(spark, folder)
        self.limit_micros = hours * MICROS_PER_HOUR
        self.filings = StoredTable(spark, f"{folder}/filings", FILING_SCHEMA)
        self.alerts = StoredTable(spark, f"{folder}/alerts", ALERT_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_self_loops(stream).select(
            "src", "dst", unix_micros("filed_at").alias("filed_micros")
        )

    def stage(self, rows: DataFrame) -> DataFrame:
        """Defer materialization to ``apply``, which deduplicates and computes the time range in the same pass."""
        return rows

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        observation = Observation()
        time_range = array(F.min("filed_micros"), F.max("filed_micros"))
        new_filings = materialize(
            rows.distinct().observe(observation, time_range.alias("span")), self.spark
        )
        min_micros, max_micros = observation.get["span"]
        if min_micros is None:
            return
        bounds = lit(min_micros - self.limit_micros), lit(
            max_micros + self.limit_micros
        )
        prior_filings = self.filings.read(before_batch=batch_id).filter(
            col("filed_micros").between(*bounds)
        )
        # Of two new filings in opposite directions, exactly one has src < dst.
        detected_alerts = materialize(
            self._answered(
                new_filings, prior_filings.union(new_filings.filter("src < dst"))
            )
        )
        # A redelivered filing reproduces its earlier alerts, so deduplicate against the stored ones.
        existing_alerts = self.alerts.read(before_batch=batch_id).filter(
            unix_micros("filed_at").between(*bounds)
        )
        self.alerts.append(
            _filter_new_alerts(detected_alerts, existing_alerts), batch_id
        )
        self.filings.append(new_filings, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _answered(self, filings: DataFrame, other_filings: DataFrame) -> DataFrame:
        """Match ``filings`` with ``other_filings`` in the opposite direction within the time limit.

        The join key is the vertex pair plus a time bucket, which splits up skewed pairs. Each row of
        ``other_filings`` stays in its own bucket, and each row of ``filings`` is replicated to the two
        or three buckets in which it could match.
        """
        limit = self.limit_micros
        filed_micros = col("filed_micros")
        other_micros = col("other_micros")
        bucket_width = limit * WINDOW_LENGTH_FACTOR
        buckets = sequence(
            floor((filed_micros - limit) / bucket_width),
            floor((filed_micros + limit) / bucket_width),
        )
        join_condition = expr("src = other_dst AND dst = other_src") & (
            col("period") == floor(other_micros / bucket_width)
        )
        return (
            filings.withColumn("period", explode(buckets))
            .join(
                other_filings.toDF("other_src", "other_dst", "other_micros"),
                join_condition,
            )
            .filter(F.abs(other_micros - filed_micros).between(1, limit))
            .selectExpr(
                "if(filed_micros < other_micros, src, dst) AS src",
                "if(filed_micros < other_micros, dst, src) AS dst",
                "timestamp_micros(least(filed_micros, other_micros)) AS filed_at",
                "timestamp_micros(greatest(filed_micros, other_micros)) AS returned_at",
            )
        )


def _filter_new_alerts(
    detected_alerts: DataFrame, existing_alerts: DataFrame
) -> DataFrame:
    """Return the distinct ``detected_alerts`` that are not in ``existing_alerts``."""
    alerts = detected_alerts.withColumn("is_new", lit(True)).union(
        existing_alerts.withColumn("is_new", lit(False))
    )
    return (
        alerts.groupBy(detected_alerts.columns)
        .agg(bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _get_latest_filings(rows: DataFrame) -> DataFrame:
    latest = F.max(struct("filed_at", "valor", "src", "data")).alias("latest")
    return (
        rows.groupBy("dst", "num_recibo")
        .agg(latest)
        .select("dst", "num_recibo", "latest.*")
    )
