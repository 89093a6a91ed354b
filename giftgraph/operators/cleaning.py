"""Clean raw vertex and edge rows into a graph of a seed population and its counterparties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr, inline, struct

from giftgraph.functions.arithmetic import sum_money
from giftgraph.graph import EDGE_ORIENTATIONS, Graph
from giftgraph.sources.stored import write_edges, write_vertices
from giftgraph.support.frames import (
    join_to_endpoints,
    join_shared_groups,
    filter_edges_by_vertices,
)
from giftgraph.support.salting import Hubs, is_small_graph, is_small_input, salted_join
from giftgraph.support.scratch import materialize, materialize_counted

PERSON_ATTRIBUTES = ("nome", "partido")


def select_seeds(vertices: DataFrame, condition: Column | str) -> DataFrame:
    """Return the vertex rows that match ``condition`` and have a non-null id."""
    return vertices.filter(condition).filter(col("id").isNotNull())


def dedupe_vertices(
    vertices: DataFrame,
    attributes: Sequence[str] = PERSON_ATTRIBUTES,
    order_by: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per non-null id, with all attributes taken from the same input row.

    The first row by ``order_by`` and then by the attributes (ascending, nulls first) is kept, so the
    result does not depend on input row order.
    """
    valid_rows = vertices.filter(col("id").isNotNull())
    if not attributes:
        return valid_rows.select(*by, "id").distinct()
    first_row = F.min(struct(*dict.fromkeys([*order_by, *attributes]))).alias("first")
    attribute_columns = [col("first")[name].alias(name) for name in attributes]
    return (
        valid_rows.groupBy(*by, "id")
        .agg(first_row)
        .select(*by, "id", *attribute_columns)
    )


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Drop self-loops and edges with a null endpoint."""
    return edges.filter(col("src") != col("dst"))


def merge_parallel_edges(edges: DataFrame, weight: str = "valor") -> DataFrame:
    """Aggregate to one edge per (src, dst) pair, summing ``weight`` and dropping self-loops."""
    return (
        drop_self_loops(edges)
        .groupBy("src", "dst")
        .agg(sum_money(weight).alias(weight))
    )


def boundary_vertices(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the non-seed vertices with an edge to a seed (``role`` 'src') or from one ('dst')."""
    seed_ids, n_seeds = materialize_counted(seeds.select("id").distinct())
    return (
        _find_counterparties(seed_ids, n_seeds, edges)
        .distinct()
        .join(seed_ids, "id", "left_anti")
    )


def expand_vertices(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``seeds`` plus their one-hop neighbours, which get null attributes. Seed ids must be unique."""
    seeds, n_seeds = materialize_counted(seeds)
    seed_ids = seeds.select("id")
    all_ids = (
        _find_counterparties(seed_ids, n_seeds, edges)
        .select("id")
        .union(seed_ids)
        .distinct()
    )
    return all_ids.join(seeds, "id", "left")


def induced_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the edge rows with both endpoints in ``vertices``, unchanged."""
    return filter_edges_by_vertices(
        edges, materialize(vertices.select("id").distinct())
    )


def simple_edges(graph: Graph) -> DataFrame:
    """Return the distinct (src, dst) pairs between the graph's vertices, excluding self-loops."""
    return graph.links


def drop_isolated_vertices(graph: Graph) -> DataFrame:
    """Return the vertex rows with at least one incident edge."""
    endpoints = graph.edge_rows.select(
        *graph.by, explode(array("src", "dst")).alias("id")
    )
    return graph.vertices.join(endpoints.distinct(), graph.key, "left_semi")


def clean_graph(
    vertices: DataFrame,
    edges: DataFrame,
    seed_condition: Column | str,
    attributes: Sequence[str] = PERSON_ATTRIBUTES,
    order_by: Sequence[str] = (),
    weight: str = "valor",
    output: str | None = None,
) -> Graph:
    """Build the subgraph induced by the seeds and their counterparties, with parallel edges merged.

    Ids and (src, dst) pairs are unique, and there are no self-loops or dangling edges. Isolated seeds
    and edges between two non-seed vertices are kept. Only seeds have attributes. Both tables are
    written once, to the ``output`` directory if given and otherwise to scratch storage.

    For a small seed set, the edge rows are scanned twice and filtered before any shuffle. For a large
    one they are scanned once, and the salted joins read the merged edges.
    """
    spark = edges.sparkSession
    seeds = dedupe_vertices(
        select_seeds(vertices, seed_condition), attributes, order_by
    )
    seeds, n_seeds = materialize_counted(seeds)
    merged_edges = merge_parallel_edges(edges, weight)
    if not is_small_graph(spark, n_seeds):
        edges = merged_edges = materialize(merged_edges)
    clean_vertices = write_vertices(expand_vertices(seeds, edges), output)
    if not is_small_input(merged_edges) and not is_small_graph(
        spark, clean_vertices.count()
    ):
        merged_edges = materialize(merged_edges)
    return Graph(
        clean_vertices,
        write_edges(filter_edges_by_vertices(merged_edges, clean_vertices), output),
        is_clean=True,
    )


def clean_graphs_by(
    vertices: DataFrame,
    edges: DataFrame,
    group: str,
    attributes: Sequence[str] = PERSON_ATTRIBUTES,
    order_by: Sequence[str] = (),
    weight: str = "valor",
    output: str | None = None,
) -> Graph:
    """Build the ``clean_graph`` result for every value of the vertex column ``group`` at once."""
    vertices_with_group = vertices.filter(col(group).isNotNull())
    seeds = materialize(
        dedupe_vertices(vertices_with_group, attributes, order_by, [group])
    )
    merged_edges = materialize(merge_parallel_edges(edges, weight))
    seed_groups = seeds.select(group, col("id").alias("other"))
    hubs = Hubs.of_ends(merged_edges)
    counterparties = (
        hubs.renamed("id", "other")
        .join(_explode_endpoints(merged_edges), seed_groups, ["other"])
        .select(group, "id")
    )
    all_ids = counterparties.union(seeds.select(group, "id")).distinct()
    clean_vertices = write_vertices(all_ids.join(seeds, [group, "id"], "left"), output)
    clean_edges = write_edges(
        join_shared_groups(merged_edges, clean_vertices, group, hubs), output
    )
    return Graph(clean_vertices, clean_edges, (group,), is_clean=True)


def split_graph(vertices: DataFrame, edges: DataFrame, group: str) -> Graph:
    """Split the graph by ``group``, keeping only intra-group edges. Vertex ids must be unique."""
    vertex_groups = materialize(vertices.select("id", group).dropna())
    intra_group_edges = join_to_endpoints(
        Graph.from_edges(edges).links, vertex_groups
    ).filter(col(f"src_{group}") == col(f"dst_{group}"))
    clean_edges = materialize(
        intra_group_edges.select(col(f"src_{group}").alias(group), "src", "dst")
    )
    return Graph(vertex_groups, clean_edges, (group,), is_clean=True)


def _find_counterparties(
    seed_ids: DataFrame, n_seeds: int, edges: DataFrame
) -> DataFrame:
    """Return the ``id`` and ``role`` of each vertex adjacent to a seed, without deduplicating."""
    seed_keys = seed_ids.toDF("other")
    if is_small_graph(edges.sparkSession, n_seeds):
        return (
            _explode_endpoints(edges)
            .join(broadcast(seed_keys), "other", "left_semi")
            .drop("other")
        )
    distinct_edges = materialize(Graph.from_edges(edges).links)
    return salted_join(
        _explode_endpoints(distinct_edges), seed_keys, ["other"], "left_semi"
    ).drop("other")


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into one row per endpoint, with its ``id``, its ``role`` and the ``other`` endpoint."""
    endpoint_structs = [
        expr(f"struct({endpoint} AS id, '{endpoint}' AS role, {other} AS other)")
        for endpoint, other in EDGE_ORIENTATIONS
    ]
    return drop_self_loops(edges).select(inline(array(*endpoint_structs)))
