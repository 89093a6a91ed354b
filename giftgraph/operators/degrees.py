"""Neighbours, degrees and graph size.

A *tie* is an undirected edge: an unordered pair of vertices connected in at least one direction. It is
stored as the smaller id (``src``), the larger id (``dst``) and ``way``, a bitmask of the edge directions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from giftgraph.functions.arithmetic import sum_counts, ratio
from giftgraph.graph import EDGE_ORIENTATIONS, Graph, once_per_graph
from giftgraph.support.frames import (
    join_to_endpoints,
    find_hubs_by_degree,
    union_by_name,
)
from giftgraph.support.salting import Hubs
from giftgraph.support.scratch import materialize

ASCENDING, DESCENDING, MUTUAL = 1, 2, 3
DEGREE_COLUMNS = {"in": "in_degree", "out": "out_degree", "any": "n_of_neighbors"}


def ties(graph: Graph, **aggregations: Column) -> DataFrame:
    """Return one row per tie, with ``way`` and any named aggregates over its edge rows."""
    direction_mask = bit_or(
        when(col("src") < col("dst"), ASCENDING).otherwise(DESCENDING)
    )
    sorted_endpoints = [
        least("src", "dst").alias("low"),
        greatest("src", "dst").alias("high"),
    ]
    return graph.between_vertices(
        graph.edges.groupBy(*graph.by, *sorted_endpoints)
        .agg(
            direction_mask.alias("way"),
            *(agg_expr.alias(name) for name, agg_expr in aggregations.items()),
        )
        .withColumnsRenamed({"low": "src", "high": "dst"})
    )


def has_edge_to(src_col: str, dst_col: str, direction_col: str = "way") -> Column:
    """Check whether a tie contains a directed edge from ``src_col`` to ``dst_col``."""
    direction_bit = when(col(src_col) < col(dst_col), ASCENDING).otherwise(DESCENDING)
    return col(direction_col).bitwiseAND(direction_bit) != 0


@once_per_graph
def stored_ties(graph: Graph) -> DataFrame:
    """Return ``ties``, materialized once per graph and shared across operators."""
    return materialize(ties(graph))


@once_per_graph
def stored_degrees(graph: Graph) -> DataFrame:
    """Return ``vertex_degrees``, materialized once per graph and shared across operators."""
    return materialize(degrees_from_ties(graph, stored_ties(graph)))


@once_per_graph
def hubs_of(graph: Graph) -> Hubs:
    """Return the skewed vertices (hubs), which have too many neighbours for a single task."""
    return find_hubs_by_degree(stored_degrees(graph), graph.key, col("n_of_neighbors"))


@once_per_graph
def ties_with_degrees(graph: Graph) -> DataFrame:
    """Return the ties with all three degrees of both endpoints, as ``src_*`` and ``dst_*`` columns."""
    return join_to_endpoints(
        stored_ties(graph), stored_degrees(graph), graph.by, hubs_of(graph)
    )


def degrees_from_ties(graph: Graph, graph_ties: DataFrame) -> DataFrame:
    """Compute the degrees of every vertex. Partial aggregation before the shuffle avoids skew from hubs."""
    return (
        _build_neighbor_rows(graph, graph_ties)
        .groupBy(*graph.key)
        .agg(
            count_if("receives").alias("in_degree"),
            count_if("gives").alias("out_degree"),
            count("neighbor").alias("n_of_neighbors"),
        )
    )


def vertex_degrees(graph: Graph) -> DataFrame:
    """Count each vertex's distinct predecessors, successors and neighbours, with 0 where there are none."""
    return degrees_from_ties(graph, ties(graph))


def in_out_degrees(graph: Graph) -> DataFrame:
    """Count each vertex's distinct predecessors and successors."""
    return vertex_degrees(graph).drop("n_of_neighbors")


def neighbor_counts(graph: Graph) -> DataFrame:
    """Count each vertex's distinct neighbours; a mutual pair counts once."""
    return vertex_degrees(graph).select(*graph.key, "n_of_neighbors")


def adjacency_lists(graph: Graph) -> DataFrame:
    """Return each vertex's full lists of successors, predecessors and neighbours, sorted ascending.

    Each list must fit in a single row; use ``neighbor_pages`` if a hub's list may be too large.
    No other operator depends on these lists.
    """

    def collect_neighbors(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, col("neighbor"))))

    return (
        _build_neighbor_rows(graph, ties(graph))
        .groupBy(*graph.key)
        .agg(
            collect_neighbors(col("gives")).alias("out_neighbors"),
            collect_neighbors(col("receives")).alias("in_neighbors"),
            collect_neighbors(lit(True)).alias("neighbors"),
        )
    )


def out_neighbors(graph: Graph) -> DataFrame:
    """List each vertex's successors."""
    return adjacency_lists(graph).select(*graph.key, "out_neighbors")


def in_neighbors(graph: Graph) -> DataFrame:
    """List each vertex's predecessors."""
    return adjacency_lists(graph).select(*graph.key, "in_neighbors")


def neighbors(graph: Graph) -> DataFrame:
    """List each vertex's neighbours in either direction."""
    return adjacency_lists(graph).select(*graph.key, "neighbors")


def neighbor_pages(graph: Graph, page_size: int = 1000) -> DataFrame:
    """Split each vertex's neighbours into pages of about ``page_size``, one row per page.

    Neighbours are hash-partitioned into pages, so a hub's pages are built by different tasks.
    """
    n_pages = greatest(ceil(col("n_of_neighbors") / page_size), lit(1))
    return (
        hubs_of(graph)
        .join(
            _build_neighbor_rows(graph, stored_ties(graph)),
            stored_degrees(graph),
            graph.key,
        )
        .withColumn("page", pmod(xxhash64("neighbor"), n_pages))
        .filter("neighbor IS NOT NULL OR n_of_neighbors = 0")
        .repartition(*graph.key, "page")
        .groupBy(*graph.key, "page")
        .agg(sort_array(collect_list("neighbor")).alias("neighbors"))
    )


def vertex_count(graph: Graph) -> DataFrame:
    """Count the vertices."""
    return graph.ids.groupBy(*graph.by).agg(count("*").alias("n_vertices"))


def edge_count(graph: Graph) -> DataFrame:
    """Count the directed edges; a mutual pair counts as two."""
    return graph.links.groupBy(*graph.by).agg(count("*").alias("n_edges"))


def average_degree(graph: Graph) -> DataFrame:
    """Return the vertex count, edge count and mean number of distinct neighbours."""
    return size_from_degrees(vertex_degrees(graph), graph.by)


def size_from_degrees(degrees: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Compute ``average_degree`` from the output of ``vertex_degrees``."""
    return degrees.groupBy(*by).agg(
        count("*").alias("n_vertices"),
        sum_counts("out_degree").alias("n_edges"),
        avg("n_of_neighbors").alias("avg_degree"),
    )


def degree_histogram(graph: Graph) -> DataFrame:
    """Count the vertices per ``direction`` ('in', 'out' or 'any') and ``degree``.

    A graph with E edges has at most about 2 * sqrt(E) distinct degrees, so windows over the result stay small.
    """
    degree_structs = [
        struct(lit(direction).alias("direction"), col(column).alias("degree"))
        for direction, column in DEGREE_COLUMNS.items()
    ]
    return (
        vertex_degrees(graph)
        .select(*graph.by, inline(array(*degree_structs)))
        .groupBy(*graph.by, "direction", "degree")
        .agg(count("*").alias("n_vertices"))
    )


def degree_distribution(graph: Graph) -> DataFrame:
    """Extend ``degree_histogram`` with the share of vertices at or above each degree (the CCDF)."""
    direction_window = Window.partitionBy(*graph.by, "direction")
    cumulative_count = F.sum("n_vertices").over(
        direction_window.orderBy(desc("degree"))
    )
    share = ratio(cumulative_count, F.sum("n_vertices").over(direction_window))
    return degree_histogram(graph).withColumn("share_at_least", share)


def _build_neighbor_rows(graph: Graph, graph_ties: DataFrame) -> DataFrame:
    """Return one row per endpoint of each tie, plus a null-neighbour row per vertex in ``graph.listed_ids``."""
    endpoint_structs = [
        struct(
            col(endpoint).alias("id"),
            col(neighbor).alias("neighbor"),
            has_edge_to(endpoint, neighbor).alias("gives"),
            has_edge_to(neighbor, endpoint).alias("receives"),
        )
        for endpoint, neighbor in EDGE_ORIENTATIONS
    ]
    return union_by_name(
        [
            graph_ties.select(*graph.by, inline(array(*endpoint_structs))),
            graph.listed_ids,
        ]
    )
