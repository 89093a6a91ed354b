"""Landmark-based betweenness centrality for the donation graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, expr

from giftgraph.graph import Graph
from giftgraph.operators.numbering import (
    orient_downstream,
    number_graph,
    orient_upstream,
)
from giftgraph.operators.paths import assign_slots
from giftgraph.support.frames import union_by_name
from giftgraph.support.loops import arc_join
from giftgraph.support.salting import blocked_join, lookup_join
from giftgraph.support.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
    read_together,
)

# A landmark is identified by its band and a one-hot bitmask.
LANDMARK_COLUMNS = ("band", "bits")


def landmark_betweenness(graph: Graph, landmarks: DataFrame) -> DataFrame:
    """Compute each vertex's betweenness over the shortest paths from all vertices to each landmark.

    Paths are counted by BFS from the landmarks, then dependencies are accumulated backward layer by layer
    (Brandes, 2001). No path passes through a source (in-degree 0), so the layers contain only recipients.
    The contributions of all sources are added to their recipients in one step between the two passes.
    """
    numbering = number_graph(graph)
    landmark_nodes = numbering.node_table.filter("in_degree > 0").join(
        landmarks.select(*graph.key), graph.key, "left_semi"
    )
    slots = assign_slots(landmark_nodes, n_words=1)
    intermediate_arcs = numbering.arcs("src_in_degree > 0 AND dst_out_degree > 0")
    sink_arcs = numbering.arcs("src_in_degree > 0 AND dst_out_degree = 0")
    landmark_sink_arcs = lookup_join(
        sink_arcs, slots.selectExpr("node AS dst"), ["dst"], "left_semi"
    )
    arcs, n_arcs = materialize_counted(
        intermediate_arcs.unionByName(landmark_sink_arcs)
    )
    layers = _count_shortest_paths(arcs, n_arcs, slots)
    path_counts = read_together(layers).filter("n_paths IS NOT NULL")
    leaf_shares = path_counts.join(
        numbering.one_time_donor_counts(), "node", "left"
    ).withColumnRenamed("n_leaves", "share")
    shares = union_by_name(
        [leaf_shares, _sum_donor_path_shares(numbering, path_counts)]
    ).filter("distance > 0")
    shares = materialize(shares.sortWithinPartitions("distance"))

    dependency = expr(
        "nvl(sum(share), 0) + max(n_paths) * nvl(sum(per_path), 0) AS dependency"
    )
    dependency_layers = [
        materialize(
            path_counts.limit(0).selectExpr(
                "node", *LANDMARK_COLUMNS, "n_paths", "0D AS dependency"
            )
        )
    ]
    with arc_join(orient_downstream(arcs), n_arcs) as join_arcs:
        for distance in range(len(layers) - 2, 0, -1):
            contributions = join_arcs(dependency_layers[-1]).selectExpr(
                "peer AS node",
                *LANDMARK_COLUMNS,
                "(1 + dependency) / n_paths AS per_path",
            )
            by_node_and_landmark = union_by_name(
                [shares.filter(col("distance") == distance), contributions]
            ).groupBy("node", *LANDMARK_COLUMNS)
            layer = by_node_and_landmark.agg(
                F.max("n_paths").alias("n_paths"), dependency
            )
            dependency_layers.append(materialize(layer.filter("n_paths IS NOT NULL")))
    totals = (
        read_together(dependency_layers)
        .groupBy("node")
        .agg(F.sum("dependency").alias("betweenness"))
    )
    return numbering.per_vertex(totals).fillna(0.0, ["betweenness"])


def _sum_donor_path_shares(numbering: Numbering, path_counts: DataFrame) -> DataFrame:
    """Sum each recipient's ``share`` of the shortest paths from donors with in-degree 0 and out-degree above 1."""
    source_arcs = orient_upstream(
        numbering.arcs("src_in_degree = 0 AND src_out_degree > 1")
    )
    distance_window = Window.partitionBy("peer", *LANDMARK_COLUMNS).orderBy("distance")
    # The default RANGE frame includes all rows of equal distance in the running sum.
    share = col("n_paths") / F.sum("n_paths").over(distance_window)
    return (
        blocked_join(source_arcs, path_counts, ["node"])
        .withColumns({"share": share, "least": F.min("distance").over(distance_window)})
        .filter("distance = least")
        .groupBy("node", *LANDMARK_COLUMNS, "distance")
        .agg(F.sum("share").alias("share"))
    )


def _count_shortest_paths(
    arcs: DataFrame, n_arcs: int, slots: DataFrame
) -> list[DataFrame]:
    """Count the shortest paths from each node to each landmark, in one materialized BFS layer per ``distance``.

    The last layer has no paths. To avoid rereading earlier layers, each layer also carries the visited set:
    rows with null ``n_paths`` hold a bitmask of all the landmarks that each node has reached.
    """
    initial_layer = slots.selectExpr(
        "node", "band", "shiftleft(1L, bit) AS bits", "1D AS n_paths", "0 AS distance"
    )
    layers = [materialize(initial_layer)]
    frontier_size = None
    with arc_join(orient_upstream(arcs), n_arcs) as join_arcs:
        while frontier_size != 0:
            visited = (
                layers[-1].groupBy("node", "band").agg(bit_or("bits").alias("bits"))
            )
            frontier = (
                join_arcs(layers[-1].filter("n_paths IS NOT NULL"))
                .groupBy(col("peer").alias("node"), *LANDMARK_COLUMNS)
                .agg(
                    F.sum("n_paths").alias("n_paths"),
                    (F.max("distance") + 1).alias("distance"),
                )
                .join(
                    visited.withColumnRenamed("bits", "old_bits"),
                    ["node", "band"],
                    "left",
                )
                .filter("nvl(old_bits, 0) & bits = 0")
                .drop("old_bits")
            )
            layer, frontier_size = materialize_measured(
                union_by_name([frontier, visited]), count("n_paths")
            )
            layers.append(layer)
    return layers
