"""Summary reports that combine multiple metrics for a graph or for each graph in a set."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from giftgraph.graph import Graph, set_cached_result
from giftgraph.operators.clustering import average_clustering, vertex_clustering
from giftgraph.operators.communities import label_propagation
from giftgraph.operators.components import (
    strong_components,
    strong_coverage,
    weak_components,
    weak_coverage,
)
from giftgraph.operators.degrees import size_from_degrees, stored_degrees
from giftgraph.operators.mixing import assortativity, links_with_degrees
from giftgraph.operators.numbering import number_graph
from giftgraph.operators.paths import average_path_length
from giftgraph.operators.rewiring import rewired_graphs
from giftgraph.support.frames import run_concurrently, merge_reports
from giftgraph.support.scratch import materialize

SUMMARY_COLUMNS = (
    "n_vertices",
    "n_edges",
    "avg_degree",
    "avg_clustering",
    "avg_path_length",
    "assortativity",
    "largest_scc_pct",
    "largest_wcc_pct",
)


def network_summary(graph: Graph) -> DataFrame:
    """Compute the eight structural metrics, one row per graph. Undefined metrics are null."""
    metrics = _run_operators(
        _with_integer_ids(graph),
        _compute_size_metrics,
        average_clustering,
        # Use the original graph, because landmark sampling depends on the original vertex ids.
        lambda _: average_path_length(graph),
        assortativity,
        strong_coverage,
        weak_coverage,
    )
    return merge_reports(metrics, graph.by).select(*graph.by, *SUMMARY_COLUMNS)


def null_model_comparison(graph: Graph, n_trials: int = 5) -> DataFrame:
    """Compute ``network_summary`` for the original graph (``trial`` 0) and for each random rewiring."""
    trials = graph.edges.sparkSession.range(n_trials + 1, numPartitions=1).toDF("trial")
    summaries = network_summary(rewired_graphs(graph, n_trials))
    return merge_reports([trials, summaries], ["trial"]).fillna(
        0, ["n_vertices", "n_edges"]
    )


def vertex_overview(graph: Graph) -> DataFrame:
    """Return each vertex's attributes, degrees and weak component. Ids in ``graph.vertices`` must be unique."""
    degrees = number_graph(graph).node_table.drop("node")
    enriched = degrees.join(weak_components(graph), graph.key).join(
        graph.vertices, graph.key, "left"
    )
    return enriched.select(
        *graph.vertices.columns, "in_degree", "out_degree", "component"
    )


def cohesion_summary(graph: Graph) -> DataFrame:
    """Compute size, average degree, average clustering and weak coverage, one row per graph."""
    return merge_reports(
        _run_operators(graph, _compute_size_metrics, average_clustering, weak_coverage),
        graph.by,
    )


def vertex_profiles(graph: Graph, seeds: DataFrame) -> DataFrame:
    """Join each vertex's degrees, clustering coefficient, components and community label into one table."""
    clustering, wcc, scc, labels = _run_operators(
        graph, vertex_clustering, weak_components, strong_components, label_propagation
    )
    seed_flags = seeds.select(*graph.key).distinct().withColumn("is_seed", lit(True))
    return (
        clustering.join(seed_flags, graph.key, "left")
        .join(wcc.withColumnRenamed("component", "weak_component"), graph.key)
        .join(scc.withColumnRenamed("component", "strong_component"), graph.key)
        .join(labels, graph.key)
        .select(
            *graph.key,
            col("is_seed").isNotNull().alias("is_seed"),
            "in_degree",
            "out_degree",
            "n_of_neighbors",
            "clustering_coefficient",
            "weak_component",
            "strong_component",
            "label",
        )
    )


def _with_integer_ids(graph: Graph) -> Graph:
    """Return a clean copy of the graph with integer vertex ids, reusing the original's numbering tables."""
    numbering = number_graph(graph)
    nodes = numbering.node_table.withColumn("id", col("node"))
    arcs = numbering.arc_table
    indexed_graph = Graph(
        nodes.select(*graph.key),
        arcs.select(*graph.by, "src", "dst"),
        graph.by,
        is_clean=True,
    )
    set_cached_result(indexed_graph, number_graph, replace(numbering, node_table=nodes))
    set_cached_result(indexed_graph, links_with_degrees, arcs)
    return indexed_graph


def _compute_size_metrics(graph: Graph) -> DataFrame:
    return size_from_degrees(stored_degrees(graph), graph.by)


def _run_operators(
    graph: Graph, *operators: Callable[[Graph], DataFrame]
) -> list[DataFrame]:
    """Run operators concurrently. They share the graph's cached degrees and numbering."""

    def run_operator(operator: Callable[[Graph], DataFrame]) -> DataFrame:
        return materialize(operator(graph))

    return run_concurrently(
        graph.edges.sparkSession, *(partial(run_operator, op) for op in operators)
    )
