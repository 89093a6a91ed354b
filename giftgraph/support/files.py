"""File system helpers that use the Hadoop API to support local, HDFS and object-store paths."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

MIN_BYTES_PER_VALUE = 2


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under ``folder``."""
    file_system, hadoop_path = resolve_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def estimated_input_rows(df: DataFrame) -> float:
    """Estimate how many rows ``df`` reads from size statistics alone, erring high. Unknown sizes count as very large."""
    sizes = (
        (source.computeStats().sizeInBytes(), source.output().size())
        for source in _get_plan_leaves(df)
    )
    return sum(
        n_bytes / (MIN_BYTES_PER_VALUE * max(n_columns, 1))
        for n_bytes, n_columns in sizes
    )


def input_roots(df: DataFrame) -> set[str]:
    """Return the root input paths of ``df``, without listing the files under them."""
    relations = (
        source.relation()
        for source in _get_plan_leaves(df)
        if source.nodeName() == "LogicalRelation"
    )
    tables = (
        relation
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    )
    return {
        path
        for table in tables
        for path in table.location().rootPaths().mkString("\n").split("\n")
    }


def _get_plan_leaves(df: DataFrame) -> list[JavaObject]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]
