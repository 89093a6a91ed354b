"""Shortest routes, temporal reachability and ego networks for a watchlist of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from giftgraph.functions.arithmetic import MONEY_TOTAL_TYPE, sum_money
from giftgraph.graph import Graph
from giftgraph.operators.cleaning import merge_parallel_edges
from giftgraph.operators.numbering import (
    symmetrize_arcs,
    orient_downstream,
    orient_upstream,
)
from giftgraph.support.frames import union_by_name
from giftgraph.support.loops import arc_join, expand_frontier, drop_visited
from giftgraph.support.salting import Hubs
from giftgraph.support.scratch import materialize, materialize_counted, read_together


def routes_to_nearest(graph: Graph, landmarks: DataFrame) -> DataFrame:
    """Return the shortest path from each vertex to its nearest landmark, as an array of ids.

    Ties are broken by taking the lexicographically smallest path. Vertices that cannot reach a
    landmark are omitted.
    """
    graph.require_single()
    initial_frontier = _filter_vertices(graph, landmarks).selectExpr(
        "id AS node", "array(id) AS route"
    )
    with arc_join(*materialize_counted(orient_upstream(graph.links))) as join_arcs:

        def step(frontier: DataFrame, visited: DataFrame) -> DataFrame:
            min_routes = (
                join_arcs(frontier)
                .groupBy("peer")
                .agg(F.min("route"))
                .toDF("node", "route")
            )
            unvisited = drop_visited(min_routes, visited, ["node"])
            return unvisited.selectExpr("node", "concat(array(node), route) AS route")

        routes = read_together(expand_frontier(initial_frontier, step))
    return routes.selectExpr(
        "node AS id",
        "element_at(route, -1) AS landmark",
        "size(route) - 1L AS distance",
        "route",
    )


def time_respecting_reach(
    graph: Graph, origins: DataFrame, day: str = "day"
) -> DataFrame:
    """Find the earliest day each ``origin`` reaches each vertex along edges with non-decreasing dates.

    Every dated edge between a pair is considered. A vertex re-enters the frontier only when its
    earliest arrival date improves.
    """
    graph.require_single()
    dated_edges = (
        graph.edge_rows.select("src", "dst", col(day).alias("day")).dropna().distinct()
    )
    initial_frontier = (
        origins.select("id")
        .dropna()
        .distinct()
        .selectExpr("id AS origin", "id AS node", "CAST(NULL AS DATE) AS earliest_day")
    )
    with arc_join(*materialize_counted(orient_downstream(dated_edges))) as join_arcs:

        def step(frontier: DataFrame, visited: DataFrame) -> DataFrame:
            valid_hops = join_arcs(frontier).filter("nvl(day >= earliest_day, true)")
            earliest_arrivals = (
                valid_hops.groupBy("origin", "peer")
                .agg(F.min("day"))
                .toDF(*initial_frontier.columns)
            )
            return drop_visited(
                earliest_arrivals,
                visited,
                ["origin", "node"],
                "nvl(old_earliest_day <= earliest_day, true)",
            )

        arrivals = read_together(expand_frontier(initial_frontier, step))
    return (
        arrivals.filter("origin != node")
        .groupBy("origin", col("node").alias("id"))
        .agg(F.min("earliest_day").alias("earliest_day"))
    )


def ego_networks(
    graph: Graph, centres: DataFrame, max_radius: int = 2, weight: str = "valor"
) -> DataFrame:
    """Summarize the ego network of each centre at each ``radius``, ignoring edge direction.

    ``n_listed`` counts the members that have a row in the graph's vertex table.
    """
    graph.require_single()
    edges = materialize(merge_parallel_edges(graph.edge_rows, weight))
    frontiers = [
        materialize(
            _filter_vertices(graph, centres).selectExpr(
                "id AS centre", "id", "0L AS radius"
            )
        )
    ]
    hubs = Hubs.of_ends(edges)
    for _ in range(max_radius):
        neighbors = hubs.join(
            symmetrize_arcs(edges).selectExpr("node AS id", "peer"),
            frontiers[-1],
            ["id"],
        )
        candidates = neighbors.selectExpr(
            "centre", "peer AS id", "radius + 1 AS radius"
        ).distinct()
        frontiers.append(
            materialize(
                candidates.join(read_together(frontiers), ["centre", "id"], "left_anti")
            )
        )
    members = read_together(frontiers)

    listed_ids = materialize(graph.listed_ids.distinct()).withColumn(
        "listed", lit(True)
    )
    outgoing_edges = hubs.renamed("id", "src").join(
        edges, members.toDF("centre", "src", "src_radius"), ["src"]
    )
    induced_edges = (
        hubs.renamed("id", "dst")
        .join(
            outgoing_edges,
            members.toDF("centre", "dst", "dst_radius"),
            ["centre", "dst"],
        )
        .select(
            "centre",
            greatest("src_radius", "dst_radius").alias("radius"),
            "src",
            weight,
        )
    )
    all_radii = frontiers[0].selectExpr(
        "centre", f"explode(sequence(1L, {max_radius}L)) AS radius"
    )
    per_radius_totals = (
        union_by_name(
            [members.join(listed_ids, "id", "left"), induced_edges, all_radii]
        )
        .groupBy("centre", "radius")
        .agg(
            count("id").alias("n_vertices"),
            count("src").alias("n_edges"),
            count("listed").alias("n_listed"),
            sum_money(weight).alias(weight),
        )
    )
    cumulative_window = Window.partitionBy("centre").orderBy("radius")
    return per_radius_totals.select(
        col("centre").alias("id"),
        "radius",
        *(
            F.sum(name).over(cumulative_window).alias(name)
            for name in ("n_vertices", "n_edges", "n_listed")
        ),
        F.sum(weight).over(cumulative_window).cast(MONEY_TOTAL_TYPE).alias(weight),
    ).filter("radius > 0")


def _filter_vertices(graph: Graph, requested_ids: DataFrame) -> DataFrame:
    return graph.ids.join(requested_ids.select("id"), "id", "left_semi")
