"""Intermediate tables stored in the shared directory configured by ``spark.checkpoint.dir``.

Writing a result as Parquet and reading it back truncates its lineage and makes it resilient to
executor loss. It also gives the planner accurate size statistics.

All tables are written to one directory that this module creates for the running application. Any
remaining files are deleted when the application's JVM exits. Nothing outside it is ever deleted.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from threading import Lock
from typing import Any, ParamSpec, TypeVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from giftgraph.support import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

P = ParamSpec("P")
Result = TypeVar("Result", DataFrame, None)

_lock = Lock()
_run_folders: dict[tuple[str, str | None], str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_job_tables: ContextVar[list[DataFrame]] = ContextVar("job_tables")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage that is valid for the lifetime of the application."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    run_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if run_key not in _run_folders:
            _run_folders[run_key] = _create_run_folder(spark, checkpoint_dir)
    return f"{_run_folders[run_key]}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet once and read it back, using ``spark`` if given or else its own session."""
    if spark is None and df in _table_paths:
        return df
    spark = spark or df.sparkSession
    path = scratch_path(spark, "table")
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    materialized = spark.read.schema(df.schema).parquet(path)
    _table_paths[materialized] = path
    _job_tables.get([]).append(materialized)
    return materialized


def materialize_measured(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and evaluate one aggregate over its rows in the same job."""
    observation = Observation()
    materialized = materialize(df.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same job."""
    if df not in _table_paths:
        df, n_rows = materialize_measured(df, count(lit(1)))
        _row_counts[df] = n_rows
    elif df not in _row_counts:
        _row_counts[df] = df.count()
    return df, _row_counts[df]


def read_together(tables: list[DataFrame]) -> DataFrame:
    """Read the union of materialized tables with the same schema in a single scan."""
    reader = tables[0].sparkSession.read.schema(tables[0].schema)
    return reader.parquet(*(_table_paths[table] for table in tables))


def discard(table: DataFrame) -> None:
    """Delete the files backing a result of ``materialize``. This is a no-op for any other DataFrame."""
    path = _table_paths.pop(table, None)
    if path:
        file_system, hadoop_path = files.resolve_path(table.sparkSession, path)
        file_system.delete(hadoop_path, True)


def frees_scratch(job: Callable[P, Result]) -> Callable[P, Result]:
    """Decorate ``job`` to delete the tables it materializes, except those its result depends on.

    Ownership of those passes to the enclosing job, if any. Use this only for jobs that build their own
    graphs, since a graph passed in by the caller may cache tables materialized during the job.
    """

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> Result:
        tables: list[DataFrame] = []
        token = _job_tables.set(tables)
        try:
            result = job(*args, **kwargs)
        finally:
            _job_tables.reset(token)
        input_paths = files.input_roots(result) if tables and result is not None else ()
        referenced_dirs = {path.split("/")[-1] for path in input_paths}
        for table in tables:
            if _table_paths.get(table, "").split("/")[-1] in referenced_dirs:
                _job_tables.get([]).append(table)
            else:
                discard(table)
        return result

    return wrapper


def _create_run_folder(spark: SparkSession, checkpoint_dir: str | None) -> str:
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    parent_dir = (
        checkpoint_dir.rstrip("/")
        if checkpoint_dir
        else f"file://{tempfile.gettempdir()}"
    )
    run_dir = f"{parent_dir}/giftgraph-{uuid4().hex}"
    file_system, hadoop_path = files.resolve_path(spark, run_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return run_dir
