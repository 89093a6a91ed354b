"""Helpers for combining and ordering DataFrames without cross joins or single-partition sorts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from giftgraph.support.salting import Hubs, is_small_graph, is_small_input, salted_join
from giftgraph.support.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
)

T = TypeVar("T")

SMALL_GROUP_COUNT = 6


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_reports(dfs: Iterable[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Merge reports that each have at most one row per ``by`` key into one wider report."""
    combined = union_by_name(dfs)
    return combined.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in combined.columns if name not in by)
    )


def join_to_endpoints(
    edges: DataFrame,
    vertex_attrs: DataFrame,
    by: Sequence[str] = (),
    hubs: Hubs | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join a materialized table keyed by ``id`` to both edge endpoints, as ``src_*`` and ``dst_*`` columns.

    By default, edges with an unmatched endpoint are dropped. If ``hubs`` is given, those keys are salted.
    Otherwise the table is broadcast if it is small enough, or else hubs are detected from the edges.
    """
    if hubs is None:
        if not is_small_input(edges) and is_small_graph(
            edges.sparkSession, vertex_attrs.count()
        ):
            vertex_attrs, hubs = broadcast(vertex_attrs), Hubs()
        else:
            hubs = Hubs.of_ends(edges, by)
    attribute_cols = [name for name in vertex_attrs.columns if name not in (*by, "id")]
    for endpoint in ("src", "dst"):
        column_mapping = {
            "id": endpoint,
            **{name: f"{endpoint}_{name}" for name in attribute_cols},
        }
        edges = hubs.renamed("id", endpoint).join(
            edges, vertex_attrs.withColumnsRenamed(column_mapping), [*by, endpoint], how
        )
    return edges


def filter_edges_by_vertices(
    edges: DataFrame,
    vertices: DataFrame,
    by: Sequence[str] = (),
    hubs: Hubs | None = None,
) -> DataFrame:
    """Keep the edges with both endpoints in ``vertices``, a materialized table with unique IDs."""
    return join_to_endpoints(
        edges, vertices.select(*by, "id"), by, hubs, "left_semi"
    ).select(*edges.columns)


def find_hubs_by_degree(
    degrees: DataFrame, key_cols: Sequence[str], degree: Column
) -> Hubs:
    """Find the hubs from a materialized table of each vertex's ``degree``, without scanning the edges."""
    if is_small_input(degrees):
        return Hubs()
    key_counts = degrees.select(*key_cols, degree.alias("count"))
    return Hubs.find(key_counts, (key_counts.agg(F.sum("count")).first()[0] or 0) // 2)


def join_shared_groups(
    edges: DataFrame, members: DataFrame, group_col: str, hubs: Hubs | None = None
) -> DataFrame:
    """Return each edge once per group in the materialized ``members`` table that contains both endpoints.

    A hub belongs to very many groups, so replicating its edges to each of them would be quadratic.
    Each edge is therefore checked against the groups of only one endpoint: the source if it has few
    groups, and otherwise the endpoint that has fewer.
    """
    high_fanout, n_high_fanout = materialize_counted(
        members.groupBy("id").count().filter(col("count") > SMALL_GROUP_COUNT)
    )
    hubs = Hubs.of_ends(edges) if hubs is None else hubs
    if is_small_graph(edges.sparkSession, n_high_fanout):
        edges_with_counts = join_to_endpoints(
            edges, broadcast(high_fanout), hubs=Hubs(), how="left"
        )
    else:
        edges_with_counts = join_to_endpoints(edges, high_fanout, hubs=hubs, how="left")
    is_src_narrow = "nvl(src_count, 0) <= nvl(dst_count, 0)"
    oriented = edges_with_counts.selectExpr(
        "*",
        f"if({is_src_narrow}, src, dst) AS narrow",
        f"if({is_src_narrow}, dst, src) AS wide",
    )
    # Shuffle only one copy of each endpoint, with a flag that records which one is the source.
    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    oriented = oriented.select(
        "narrow", "wide", expr(is_src_narrow).alias("by_giver"), *attribute_cols
    )
    narrow_members, wide_members = (
        members.select(group_col, col("id").alias(endpoint))
        for endpoint in ("narrow", "wide")
    )
    candidate_edges = hubs.renamed("id", "narrow").join(
        oriented, narrow_members, ["narrow"]
    )
    if hubs:
        matched_edges = salted_join(
            materialize(candidate_edges), wide_members, [group_col, "wide"], "left_semi"
        )
    else:
        matched_edges = candidate_edges.join(
            wide_members, [group_col, "wide"], "left_semi"
        )
    endpoint_exprs = {
        "src": expr("if(by_giver, narrow, wide)"),
        "dst": expr("if(by_giver, wide, narrow)"),
    }
    return matched_edges.withColumns(endpoint_exprs).select(group_col, *edges.columns)


def with_increasing_id(
    df: DataFrame, id_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add unique, non-consecutive IDs that increase with ``order_by``, which must be a total order.

    The IDs depend on the partition boundaries of the sort, so materialize the result
    before reusing it.
    """
    return df.orderBy(*order_by).withColumn(id_col, monotonically_increasing_id())


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add each row's zero-based ``rank`` in the total order ``order_by``, and also return the row count.

    Rows are numbered within the partitions of a range sort. Only one row per partition goes through
    the cumulative sum and the broadcast of offsets that make the ranks consecutive.
    """
    numbered, (n_rows, max_rank) = materialize_measured(
        with_increasing_id(df, "rank", order_by).withColumn(
            "part", spark_partition_id()
        ),
        array(count("rank"), F.max("rank")),
    )
    if max_rank in (None, n_rows - 1):
        return numbered.drop("part"), n_rows
    partition_stats = numbered.groupBy("part").agg(
        count("*").alias("n"), F.min("rank").alias("first")
    )
    preceding_rows = F.sum("n").over(Window.orderBy("part")) - col("n")
    offsets = partition_stats.select(
        "part", (preceding_rows - col("first")).alias("shift")
    )
    with_offsets = numbered.join(broadcast(offsets), "part")
    return (
        with_offsets.select(*df.columns, (col("rank") + col("shift")).alias("rank")),
        n_rows,
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently, so that one job's small stages use cores that another leaves idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
