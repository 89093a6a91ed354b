"""Streaming jobs that maintain vertex degrees and weakly connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)

from giftgraph.graph import Graph
from giftgraph.operators.cleaning import drop_self_loops
from giftgraph.operators.components import weak_components
from giftgraph.sources.stored import StoredTable
from giftgraph.streaming.job import StreamJob
from giftgraph.support.frames import join_to_endpoints
from giftgraph.support.salting import broadcast_if_small, is_small_graph, lookup_join
from giftgraph.support.scratch import materialize, materialize_counted

DEGREE_SCHEMA = "id string, in_degree bigint, out_degree bigint, n_of_neighbors bigint"
COMPONENT_SCHEMA = "id string, component string"


class VertexDegrees(StreamJob):
    """Maintains each vertex's counts of distinct donors, recipients and counterparties.

    An on-disk state store deduplicates ordered and unordered pairs. State is keyed by pair rather
    than by vertex, so a hub's state is spread across all partitions.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.degrees = StoredTable(
            spark, f"{folder}/degrees", DEGREE_SCHEMA, _sum_per_vertex
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        directed_edge = struct("src", "dst", lit(True).alias("directed"))
        undirected_edge = expr(
            "struct(least(src, dst) AS src, greatest(src, dst) AS dst, false AS directed)"
        )
        return (
            drop_self_loops(stream)
            .select(inline(array(directed_edge, undirected_edge)))
            .dropDuplicates()
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        endpoints = rows.select(
            "directed", posexplode(array("src", "dst")).alias("side", "id")
        )
        increments = endpoints.selectExpr(
            "id",
            "bigint(directed AND side = 1) AS in_degree",
            "bigint(directed AND side = 0) AS out_degree",
            "bigint(NOT directed) AS n_of_neighbors",
        )
        self.degrees.upsert(increments, batch_id)

    def result(self) -> DataFrame:
        return self.degrees.read()


class WeakComponents(StreamJob):
    """Maintains each vertex's weakly connected component, without storing or reprocessing earlier edges.

    The endpoints of a batch's edges are mapped to their current components. The search runs only on that
    small contracted graph, and only new vertices and members of relabeled components are written.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.components = StoredTable(
            spark, f"{folder}/components", COMPONENT_SCHEMA, _min_component_per_vertex
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_self_loops(stream).select("src", "dst")

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        # Stale rows are harmless here: they refer to components that no longer exist.
        assignments = self.components.read_unmerged(before_batch=batch_id)
        if not assignments.inputFiles():
            self.components.upsert(weak_components(Graph.from_edges(rows)), batch_id)
            return
        merged = materialize(
            weak_components(
                Graph.from_edges(_map_edges_to_components(rows, assignments))
            )
        )
        component_ids = broadcast_if_small(
            assignments.filter("id = component").select("id")
        )
        id_mapping = (
            merged.filter("id != component")
            .join(component_ids, "id", "left_semi")
            .toDF("component", "new_name")
        )
        relabeled = lookup_join(assignments, id_mapping, ["component"]).select(
            "id", "new_name"
        )
        self.components.upsert(merged.union(relabeled), batch_id)

    def result(self) -> DataFrame:
        return self.components.read()


def _map_edges_to_components(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Replace each endpoint found in ``assignments`` with its component ID.

    For a small batch, ``assignments`` is filtered to the batch's endpoints before any shuffle.
    """
    edges, n_edges = materialize_counted(edges)
    if is_small_graph(edges.sparkSession, n_edges):
        endpoint_ids = edges.select(explode(array("src", "dst")).alias("id"))
        assignments = assignments.join(broadcast(endpoint_ids), "id", "left_semi")
    labeled_edges = join_to_endpoints(
        edges, materialize(_min_component_per_vertex(assignments)), how="left"
    )
    return labeled_edges.selectExpr(
        "nvl(src_component, src) AS src", "nvl(dst_component, dst) AS dst"
    )


def _sum_per_vertex(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in rows.columns if name != "id")
    )


def _min_component_per_vertex(rows: DataFrame) -> DataFrame:
    """Return each vertex's current component ID, which is the minimum because IDs only decrease."""
    return rows.groupBy("id").agg(F.min("component").alias("component"))
