"""Large-scale network structure: bow-tie decomposition and resilience to hub removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, desc, greatest, lit, posexplode, when

from giftgraph.functions.arithmetic import ratio
from giftgraph.graph import Graph
from giftgraph.operators.components import (
    find_weak_and_strong_components,
    largest_component,
    propagate_min_ranks,
    weakly_connected_nodes,
)
from giftgraph.operators.degrees import hubs_of, stored_degrees, stored_ties
from giftgraph.operators.numbering import number_graph
from giftgraph.support.frames import join_to_endpoints, with_global_rank, merge_reports
from giftgraph.support.scratch import materialize

REMOVED_PER_MILLE = (0, 1, 10, 50)


def bow_tie_regions(graph: Graph) -> DataFrame:
    """Classify each vertex relative to the largest strongly connected component (Broder et al., 2000).

    ``region`` is 'core' inside it, 'in' upstream of it, 'out' downstream of it, 'attached' if
    connected to it in any other way, and otherwise 'apart'.
    """
    graph.require_single()
    indexed_graph = number_graph(graph)
    components = find_weak_and_strong_components(graph)
    wcc = materialize(components["weak"])
    scc = materialize(components["strong"])
    largest_scc = largest_component(scc).first()
    if largest_scc is None:
        return scc.select("id", lit("apart").alias("region"))
    core_wcc_id = wcc.filter(col("id") == largest_scc.component).first().component

    core = scc.filter(col("component") == largest_scc.component).join(
        indexed_graph.nodes, "id"
    )
    core = materialize(core.select("node", lit(0).alias("rank")))
    reachability = propagate_min_ranks(indexed_graph.arcs(), core)
    region = (
        when(col("rank").isNotNull(), "core")
        .when(col("below").isNotNull(), "in")
        .when(col("above").isNotNull(), "out")
        .when(col("component") == core_wcc_id, "attached")
        .otherwise("apart")
    )
    labeled_vertices = indexed_graph.per_vertex(
        reachability.join(core, "node", "full")
    ).join(wcc, "id")
    return labeled_vertices.select("id", region.alias("region"))


def hub_removal_coverage(
    graph: Graph, per_mille: Sequence[int] = REMOVED_PER_MILLE
) -> DataFrame:
    """Measure connectivity after removing each given fraction of the highest-degree vertices.

    Vertices are ranked once. Each scenario maps the ranks to its own node ids, so one connected
    components run covers all scenarios. ``largest_wcc_pct`` is a percentage of the original vertices.
    """
    graph.require_single()
    ranked_vertices, n_vertices = with_global_rank(
        stored_degrees(graph), [desc("n_of_neighbors"), "id"]
    )
    n_removed = [-(-n_vertices * rate // 1000) for rate in per_mille]
    scenarios = posexplode(lit(n_removed).cast("array<bigint>")).alias(
        "scenario", "n_removed"
    )

    def scenario_node_id(endpoint: str) -> Column:
        return (col(f"{endpoint}_rank") * len(per_mille) + col("scenario")).alias(
            endpoint
        )

    ranks = materialize(ranked_vertices.select("id", "rank"))
    remaining_edges = materialize(
        join_to_endpoints(stored_ties(graph), ranks, hubs=hubs_of(graph))
        .select("*", scenarios)
        .filter("least(src_rank, dst_rank) >= n_removed")
        .select("scenario", "way", scenario_node_id("src"), scenario_node_id("dst"))
    )
    edge_counts = remaining_edges.groupBy("scenario").agg(
        F.sum(bit_count("way")).alias("n_edges")
    )
    component_stats = (
        weakly_connected_nodes(remaining_edges.select("src", "dst"))
        .groupBy("root")
        .count()
        .groupBy((col("root") % len(per_mille)).cast("int").alias("scenario"))
        .agg(
            F.sum(col("count") - 1).alias("n_absorbed"), F.max("count").alias("largest")
        )
    )
    all_scenarios = graph.edges.sparkSession.range(1, numPartitions=1).select(scenarios)
    n_remaining = n_vertices - col("n_removed")
    largest_wcc_size = when(n_remaining > 0, greatest("largest", lit(1)))
    return (
        merge_reports([all_scenarios, edge_counts, component_stats], ["scenario"])
        .fillna(0)
        .select(
            lit(list(per_mille))[col("scenario")]
            .cast("bigint")
            .alias("removed_per_mille"),
            n_remaining.alias("n_vertices"),
            "n_edges",
            (n_remaining - col("n_absorbed")).alias("n_components"),
            ratio(100 * largest_wcc_size, lit(n_vertices)).alias("largest_wcc_pct"),
        )
    )
