"""Integer indices for vertex ids, which iterative operators join on and compare repeatedly."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    posexplode,
)

from giftgraph.functions.arithmetic import sum_counts
from giftgraph.graph import Graph, once_per_graph
from giftgraph.support.frames import (
    join_to_endpoints,
    union_by_name,
    with_increasing_id,
)
from giftgraph.support.salting import Hubs, is_small_graph, salted_join
from giftgraph.support.scratch import (
    discard,
    materialize,
    materialize_counted,
    materialize_measured,
)

SRC_IS_SOURCE_LEAF = "(src_in_degree = 0 AND src_out_degree = 1)"
SRC_IS_LEAF = "(src_in_degree + src_out_degree = 1)"
DST_IS_LEAF = "(dst_in_degree + dst_out_degree = 1)"


@dataclass(frozen=True)
class IndexedGraph:
    """A graph whose vertex ids are mapped to order-preserving integers, called nodes.

    Nodes are unique across all subgraphs defined by ``Graph.by``, so an iterative algorithm can
    process them together without using the grouping columns.

    Attributes:
        key: The columns that identify a vertex.
        node_table: The key, ``node``, ``in_degree`` and ``out_degree`` of each vertex.
        arc_table: The distinct edges as ``src`` and ``dst`` nodes, with ``Graph.by`` and the endpoint degrees.
        hubs: The skewed ``node`` keys, which have too many arcs for a single task.
    """

    key: list[str]
    node_table: DataFrame
    arc_table: DataFrame
    n_nodes: int
    n_arcs: int
    last_node: int
    hubs: Hubs

    @property
    def nodes(self) -> DataFrame:
        """The key and the ``node`` of each vertex."""
        return self.node_table.select(*self.key, "node")

    def arcs(self, condition: str = "true") -> DataFrame:
        """Return the ``(src, dst)`` nodes of the edges whose endpoint degrees satisfy ``condition``.

        Most donors give once and receive nothing. Iterative algorithms filter them out by degree
        and derive their results afterwards from those of their recipients.
        """
        return self.arc_table.filter(condition).select("src", "dst")

    def inner_arcs(self) -> DataFrame:
        """Return the arcs with no leaf endpoint, plus those of isolated pairs (two leaves)."""
        return self.arcs(f"{SRC_IS_LEAF} = {DST_IS_LEAF}")

    def arcs_with(self, values: DataFrame) -> DataFrame:
        """Inner join ``values`` to both endpoints of each arc, as ``src_*`` and ``dst_*`` columns."""
        indexed_values = (
            values.join(self.nodes, self.key)
            .drop(*self.key)
            .withColumnRenamed("node", "id")
        )
        indexed_values, n_rows = materialize_counted(indexed_values)
        if is_small_graph(values.sparkSession, n_rows):
            return join_to_endpoints(
                self.arc_table, broadcast(indexed_values), hubs=Hubs()
            )
        return join_to_endpoints(
            self.arc_table, indexed_values, hubs=self.hubs.renamed("node", "id")
        )

    def inner_nodes(self) -> DataFrame:
        """Return the rows of ``node_table`` for vertices with more than one edge."""
        return self.node_table.filter("in_degree + out_degree > 1")

    def leaves(self) -> DataFrame:
        """Return each degree-1 vertex (``leaf``) with its adjacent inner ``node``."""
        return self.arc_table.filter(f"{SRC_IS_LEAF} != {DST_IS_LEAF}").selectExpr(
            f"if({SRC_IS_LEAF}, dst, src) AS node",
            f"if({SRC_IS_LEAF}, src, dst) AS leaf",
        )

    def leaves_with(self, values: DataFrame) -> DataFrame:
        """Left join ``leaves`` to the ``values`` of their adjacent inner nodes."""
        return self.hubs.join(self.leaves(), values, ["node"], "left")

    def one_time_donor_counts(self) -> DataFrame:
        """Count, per recipient ``node``, the donors who give only to it and receive nothing."""
        by_recipient = self.arcs(SRC_IS_SOURCE_LEAF).groupBy(col("dst").alias("node"))
        return by_recipient.agg(count("*").alias("n_leaves"))

    def per_vertex(self, values: DataFrame) -> DataFrame:
        """Convert a table keyed by ``node`` to one row per vertex, with nulls for unmatched vertices."""
        return self.nodes.join(values, "node", "left").drop("node")

    def with_id(self, df: DataFrame, node_column: str, output_column: str) -> DataFrame:
        """Replace the nodes in ``node_column`` with their vertex ids in ``output_column``."""
        id_lookup = self.nodes.select(
            col("node").alias(node_column), col("id").alias(output_column)
        )
        return salted_join(df, id_lookup, [node_column]).drop(node_column)

    def name_groups(self, members: DataFrame, output_column: str) -> DataFrame:
        """Label every vertex with the minimum id in its group.

        ``members`` is a materialized table of ``node`` and the grouping columns. A vertex missing
        from it forms a singleton group.
        """
        group_keys = [column for column in members.columns if column != "node"]
        min_ids = (
            members.groupBy(*group_keys)
            .agg(F.min("node").alias("node"))
            .join(self.nodes, "node")
        )
        labeled = salted_join(
            members,
            min_ids.select(*group_keys, col("id").alias(output_column)),
            group_keys,
        )
        return self.per_vertex(labeled.select("node", output_column)).withColumn(
            output_column, coalesce(output_column, "id")
        )


@once_per_graph
def number_graph(graph: Graph) -> IndexedGraph:
    """Index the vertices with one distributed sort and map the edge endpoints to those indices."""
    links = graph.links if graph.is_clean else materialize(graph.links)
    endpoints = links.select(
        *graph.by, posexplode(array("src", "dst")).alias("end", "id")
    )
    degrees = (
        union_by_name([endpoints, graph.listed_ids])
        .groupBy(*graph.key)
        .agg(
            count_if(col("end") == 1).alias("in_degree"),
            count_if(col("end") == 0).alias("out_degree"),
        )
    )
    nodes, (n_nodes, n_arcs, last_node) = materialize_measured(
        with_increasing_id(degrees, "node", graph.key),
        array(count("node"), sum_counts("out_degree"), F.max("node")),
    )
    total_degrees = nodes.selectExpr(
        *graph.key, "node", "in_degree + out_degree AS count"
    )
    hubs = (
        Hubs()
        if is_small_graph(nodes.sparkSession, n_arcs)
        else Hubs.find(total_degrees, n_arcs)
    )
    arcs = materialize(
        join_to_endpoints(links, nodes, graph.by, hubs.without("node"))
        .drop("src", "dst")
        .withColumnsRenamed({"src_node": "src", "dst_node": "dst"})
    )
    discard(links)
    return IndexedGraph(
        graph.key,
        nodes,
        arcs,
        n_nodes,
        n_arcs,
        last_node or 0,
        hubs.without(*graph.key),
    )


def orient_downstream(arcs: DataFrame) -> DataFrame:
    """Rename the endpoints for traversal from donor (``node``) to recipient (``peer``)."""
    return arcs.withColumnsRenamed({"src": "node", "dst": "peer"})


def orient_upstream(arcs: DataFrame) -> DataFrame:
    """Rename the endpoints for traversal from recipient (``node``) to donor (``peer``)."""
    return arcs.withColumnsRenamed({"dst": "node", "src": "peer"})


def symmetrize_arcs(arcs: DataFrame) -> DataFrame:
    """Return each arc in both directions, as ``(node, peer)`` rows."""
    return orient_downstream(arcs).unionByName(orient_upstream(arcs))


def build_self_loops(nodes: DataFrame) -> DataFrame:
    """Return a self-loop for each ``node``, which carries its state forward without a second join."""
    return nodes.select("node", col("node").alias("peer"))
