"""Shared base for streaming jobs: output folder, checkpointing and idempotent micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from giftgraph.sources.tables import SCHEMAS
from giftgraph.support.scratch import frees_scratch, materialize

# By default Spark skips files over a week older than the newest one, and moved files keep their timestamps.
MAX_FILE_AGE = "36500d"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader for new files of any age, at most ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_donation_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a stream of typed donations from the Parquet files arriving at ``path``."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS["donations"])
        .parquet(path)
    )


class StreamJob(ABC):
    """Base class for jobs that incrementally update stored tables under ``folder`` from a stream.

    Filings can arrive months late and must still be counted, so no job sets a watermark. Results do
    not depend on batching or arrival order. Spark replays an interrupted micro-batch from the checkpoint
    with the same batch ID, which the stored tables use to keep writes idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformations whose output is passed to ``apply``."""

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage one micro-batch of the prepared stream for ``apply``.

        Materializing the batch executes the streaming plan exactly once, and moves the rows out of the
        stream's own session, where adaptive query execution and its skew handling may be disabled.
        """
        return materialize(rows, self.spark)

    @abstractmethod
    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the job's main output table."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime="1 minute"``.

        Streaming state is unbounded, so RocksDB is used unless the session configures a state store provider.
        """
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(self._take_batch)
            .trigger(**trigger)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        conf = stream.sparkSession.conf
        if conf.get(STATE_STORE_SETTING, None):
            return writer.start()
        conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE_PROVIDER)
        try:
            return writer.start()
        finally:
            conf.unset(STATE_STORE_SETTING)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return ``result``."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    @frees_scratch
    def _take_batch(self, rows: DataFrame, batch_id: int) -> None:
        self.apply(self.stage(rows), batch_id)
