"""Cut vertex (articulation point) detection, based on Tarjan and Vishkin (1985).

Builds a BFS spanning tree per component, where each node also represents the edge to its parent. Tree
edges on a common cycle form a biconnected block. Removing a vertex disconnects the children that are
in a different block from the vertex itself, producing one component per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, max_by

from giftgraph.graph import Graph
from giftgraph.operators.components import weakly_connected_nodes
from giftgraph.operators.numbering import IndexedGraph, symmetrize_arcs, number_graph
from giftgraph.support.frames import join_to_endpoints, run_concurrently, union_by_name
from giftgraph.support.loops import UNDIRECTED_LOOK_BACK, arc_join, expand_frontier
from giftgraph.support.salting import salted_join
from giftgraph.support.scratch import materialize, materialize_counted, read_together


def cut_vertices(graph: Graph) -> DataFrame:
    """Return the vertices whose removal disconnects their component, ignoring edge direction.

    ``n_pieces`` is the number of resulting components, ``n_cut_off`` the number of vertices outside the
    largest, and ``second_size`` the size of the second largest. Runs a few steps per level of the deepest tree.
    """
    indexed_graph = number_graph(graph)
    tree = _build_spanning_forest(indexed_graph)
    subtree_sizes, blocks = run_concurrently(
        tree.sparkSession,
        lambda: _compute_subtree_sizes(indexed_graph, tree),
        lambda: _find_biconnected_blocks(indexed_graph, tree),
    )
    annotated_tree = materialize(
        tree.join(subtree_sizes, "node")
        .join(blocks, "node", "left")
        .withColumn("block", coalesce("block", "node"))
    )
    children = annotated_tree.filter("depth > 0").selectExpr(
        "parent AS node", "block", "size"
    )
    branch_sizes = children.groupBy("node", "block").agg(F.sum("size").alias("size"))
    detached_sizes = union_by_name(
        [
            branch_sizes.join(annotated_tree, ["node", "block"], "left_anti").drop(
                "block"
            ),
            indexed_graph.leaves().selectExpr("node", "1L AS size"),
        ]
    )
    component_sizes = annotated_tree.filter("depth = 0").selectExpr(
        "top", "size AS whole"
    )
    remainder_sizes = (
        salted_join(annotated_tree.select("node", "top"), component_sizes, ["top"])
        .join(
            detached_sizes.groupBy("node").agg(F.sum("size").alias("n_below")), "node"
        )
        .selectExpr("node", "whole - 1 - n_below AS size")
    )
    size_counts = materialize(
        detached_sizes.unionByName(remainder_sizes.filter("size > 0"))
        .groupBy("node", "size")
        .count()
    )
    # Each window partition has one row per distinct component size, so it stays small even for a hub.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("node").orderBy(desc("size"))
    )
    cut_stats = (
        size_counts.withColumn("n_as_large", cumulative_count)
        .groupBy("node")
        .agg(
            F.sum("count").alias("n_pieces"),
            expr("sum(size * count) - max(size) AS n_cut_off"),
            expr("max(if(n_as_large > 1, size, NULL)) AS second_size"),
        )
    )
    return indexed_graph.nodes.join(cut_stats.filter("n_pieces > 1"), "node").drop(
        "node"
    )


def _build_spanning_forest(indexed_graph: IndexedGraph) -> DataFrame:
    """Return each inner node's BFS ``parent``, ``depth`` and root (``top``), its component's highest-degree node."""
    max_degree_node = max_by(
        "node", expr("struct(in_degree + out_degree, node)")
    ).alias("node")
    roots = (
        indexed_graph.inner_nodes()
        .join(weakly_connected_nodes(indexed_graph.inner_arcs()), "node", "left")
        .groupBy(coalesce("root", "node"))
        .agg(max_degree_node)
        .selectExpr("node", "node AS parent", "0 AS depth", "node AS top")
    )
    with arc_join(
        *materialize_counted(symmetrize_arcs(indexed_graph.inner_arcs())),
        grouped_by_peer=True,
    ) as join_arcs:

        def expand_level(frontier: DataFrame, visited: DataFrame) -> DataFrame:
            children = (
                join_arcs(frontier)
                .groupBy("peer")
                .agg(F.min("node"), F.max("depth") + 1, F.max("top"))
            )
            return children.toDF(*roots.columns).join(
                visited.select("node"), "node", "left_anti"
            )

        return materialize(
            read_together(expand_frontier(roots, expand_level, UNDIRECTED_LOOK_BACK))
        )


def _compute_subtree_sizes(indexed_graph: IndexedGraph, tree: DataFrame) -> DataFrame:
    """Count the vertices in each node's subtree, itself included, by propagating counts up one level at a time."""

    def sum_sizes(df: DataFrame, key_col: str = "node") -> DataFrame:
        return df.groupBy(col(key_col).alias("node")).agg(F.sum("size").alias("size"))

    initial_sizes = sum_sizes(
        tree.select("node")
        .union(indexed_graph.leaves().select("node"))
        .withColumn("size", lit(1))
    )
    with arc_join(
        *materialize_counted(
            tree.filter("depth > 0").selectExpr("node", "parent AS peer")
        )
    ) as join_arcs:
        return sum_sizes(
            read_together(
                expand_frontier(
                    initial_sizes,
                    lambda counts, _: sum_sizes(join_arcs(counts), "peer"),
                    look_back=1,
                )
            )
        )


def _find_biconnected_blocks(indexed_graph: IndexedGraph, tree: DataFrame) -> DataFrame:
    """Assign a ``block`` id to each node whose tree edge is on a cycle.

    Walks both endpoints of every non-tree edge up to their lowest common ancestor, linking the nodes on the way.
    """
    tree_nodes = tree.selectExpr("node AS id", "parent", "depth")

    def with_next_endpoints(endpoints: DataFrame) -> DataFrame:
        return endpoints.selectExpr(
            "src",
            "dst",
            "if(src_depth >= dst_depth, src_parent, src) AS next_src",
            "if(dst_depth >= src_depth, dst_parent, dst) AS next_dst",
        )

    def ascend_level(pairs: DataFrame, _: DataFrame) -> DataFrame:
        unconverged_pairs = pairs.filter("next_src != next_dst").selectExpr(
            "next_src AS src", "next_dst AS dst"
        )
        return with_next_endpoints(
            join_to_endpoints(unconverged_pairs.distinct(), tree_nodes)
        )

    annotated_edges = join_to_endpoints(
        indexed_graph.inner_arcs(),
        tree_nodes,
        hubs=indexed_graph.hubs.renamed("node", "id"),
    )
    non_tree_edges = annotated_edges.filter("src_parent != dst AND dst_parent != src")
    pairs = read_together(
        expand_frontier(with_next_endpoints(non_tree_edges), ascend_level, look_back=1)
    )
    parent_edges = pairs.filter("next_src != next_dst AND src != next_src").selectExpr(
        "src", "next_src AS dst"
    )
    return weakly_connected_nodes(pairs.select("src", "dst").union(parent_edges)).toDF(
        "node", "block"
    )
