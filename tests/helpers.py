"""Test helpers for building small inputs and comparing results."""

import math
import random
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from giftgraph import Graph
from giftgraph.sources.tables import SCHEMAS
from giftgraph.support.salting import SMALL_GRAPH_SETTING

LARGE_GRAPH_SETTINGS = {
    SMALL_GRAPH_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def parse_edges(text):
    """Parse a string like ``"AB BC"`` into (src, dst) pairs."""
    return [tuple(pair) for pair in text.split()]


def make_graph(spark, edges, isolated=(), id_type="string"):
    """Build a graph from (src, dst) pairs or a string accepted by ``parse_edges``."""
    pairs = parse_edges(edges) if isinstance(edges, str) else list(edges)
    vertices_df = spark.createDataFrame(
        [(vertex,) for vertex in isolated], f"id {id_type}"
    )
    edges_df = spark.createDataFrame(pairs, f"src {id_type}, dst {id_type}")
    return Graph(vertices_df, edges_df, ends_are_vertices=True)


def generate_messy_edges(seed, n_vertices=60, n_edges=110):
    """Generate random edges that cover the edge cases.

    Includes a hub, reciprocal edges, leaves, an isolated pair, a star, duplicates, self-loops and nulls.
    """
    rng = random.Random(seed)
    vertex_ids = [f"v{index:02d}" for index in range(n_vertices)]
    edges = [(rng.choice(vertex_ids), rng.choice(vertex_ids)) for _ in range(n_edges)]
    edges += [(dst, src) for src, dst in edges[:12]] + edges[:8]
    edges += [(vertex, "hub") for vertex in vertex_ids[::4]] + [
        ("hub", vertex) for vertex in vertex_ids[::9]
    ]
    edges += [
        (f"donor{index}", rng.choice(["hub", rng.choice(vertex_ids)]))
        for index in range(40)
    ]
    edges += [
        ("donor0", vertex_ids[1]),
        ("donor0", vertex_ids[2]),
        (vertex_ids[3], "sink"),
        ("", "É"),
        ("x", "x"),
    ]
    edges += [("ray0", "star"), ("ray1", "star"), ("star", "ray2")]
    return [*edges, (None, "hub"), ("hub", None), (None, None)]


def collect_tuples(df):
    """Collect the rows as plain tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def collect_by_id(df, column):
    """Collect one column into a dict keyed by ``id``, which must be unique."""
    rows = df.collect()
    values = {row["id"]: row[column] for row in rows}
    assert len(values) == len(rows)
    return values


def make_raw_line(layout, quote='"', **values):
    """Build a delimited line, defaulting to ``1`` for numeric fields and ``x<position>`` for the rest."""
    fields = [
        f"x{position}"
        for position in range(max(field.position for field in layout) + 1)
    ]
    for field in layout:
        default = "1" if field.kind in ("integer", "amount") else fields[field.position]
        fields[field.position] = values.get(field.name, default)
    return ";".join(quote + text.replace('"', '""') + quote for text in fields)


def open_tables(data_dir):
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the same columns and rows as the result of running ``sql`` in DuckDB."""
    relation = open_tables(data_dir).sql(sql)
    assert df.columns == relation.columns
    assert_same_rows(df.collect(), relation.fetchall())


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual = _normalize_rows(actual)
    expected = _normalize_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_scalable(df):
    """Assert that the physical plan has no cross joins or row-at-a-time Python UDFs, and return it."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan], plan
    return plan


@contextmanager
def checking_stored_plans():
    """Run ``assert_scalable`` on every Parquet write in this context, and yield the list of plans."""
    plans = []
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, path):
        plans.append(assert_scalable(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", check_and_write):
        yield plans


@contextmanager
def measuring_stored_tables(measure):
    """Yield a list of ``measure`` results, one per Parquet table written in this context and read back with Arrow."""
    sizes = []
    original_write = DataFrameWriter.parquet

    def write_and_measure(writer, path):
        original_write(writer, path)
        sizes.append(measure(pq.read_table(path)))

    with patch.object(DataFrameWriter, "parquet", write_and_measure):
        yield sizes


def largest_task_share(df):
    """Return the fraction of rows in the largest partition of ``df``."""
    sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@contextmanager
def session_settings(spark, settings):
    """Temporarily override the Spark session configuration."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_rows(rows):
    normalized = [
        [v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in row]
        for row in rows
    ]
    return sorted(normalized, key=_row_sort_key)


def _row_sort_key(row):
    return repr(
        [
            v.as_integer_ratio() if isinstance(v, Decimal | int) else v
            for v in row
            if not isinstance(v, float)
        ]
    )


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
