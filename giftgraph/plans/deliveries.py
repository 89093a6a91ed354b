"""Incrementally update a persisted clean graph from batches of donations, without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftgraph.graph import Graph
from giftgraph.operators.cleaning import expand_vertices, merge_parallel_edges
from giftgraph.sources.stored import StoredTable
from giftgraph.support.frames import join_to_endpoints, filter_edges_by_vertices
from giftgraph.support.scratch import frees_scratch, materialize

VERTEX_SCHEMA = "id string, nome string, partido string"
EDGE_SCHEMA = "src string, dst string, valor decimal(28,2)"
EDGE_KEY = ["src", "dst"]


class IncrementalGraph:
    """A clean graph built from a fixed set of ``seeds`` with unique ids, persisted under ``folder``.

    The aggregated links of every batch are stored alongside the vertices and edges, because a link
    between two ids outside the graph becomes an edge once later donations connect both to seeds.
    """

    def __init__(self, spark: SparkSession, folder: str, seeds: DataFrame) -> None:
        self._seeds = materialize(seeds)
        self._vertices = StoredTable(spark, f"{folder}/vertices", VERTEX_SCHEMA)
        self._edges = StoredTable(
            spark, f"{folder}/edges", EDGE_SCHEMA, merge_parallel_edges
        )
        self._links = StoredTable(spark, f"{folder}/links", EDGE_SCHEMA)

    def read(self) -> Graph:
        """Return the current graph, equivalent to running ``clean_graph`` on all batches merged so far."""
        return Graph(self._vertices.read(), self._edges.read(), is_clean=True)

    @frees_scratch
    def merge(self, donations: DataFrame, delivery: int) -> None:
        """Merge one batch of donations into the graph. ``delivery`` is an increasing batch id.

        Updates are derived from the table state before this batch, so the merge is idempotent.
        An interrupted batch must be retried before the next one is merged.
        """
        if self._links.has_batch(delivery):
            return
        last_started = self._vertices.last_batch()
        if delivery < last_started or (
            delivery > last_started > self._links.last_batch()
        ):
            raise ValueError(
                f"Delivery {delivery} is out of turn; the last one begun was {last_started}"
            )
        links = materialize(merge_parallel_edges(donations))
        old_vertices = self._vertices.read(delivery)
        old_links = self._links.read(delivery)
        new_vertices = materialize(
            expand_vertices(self._seeds, links).join(old_vertices, "id", "left_anti")
        )

        flagged_links = join_to_endpoints(
            old_links, new_vertices.selectExpr("id", "true AS is_new"), how="left"
        )
        edge_updates = links.unionByName(
            flagged_links.filter("src_is_new OR dst_is_new").select(*links.columns)
        )

        self._vertices.append(new_vertices, delivery)
        self._edges.upsert(
            materialize(filter_edges_by_vertices(edge_updates, self._vertices.read())),
            delivery,
        )
        self._links.append(links, delivery)

    def changes(self, delivery: int) -> DataFrame:
        """Return the edges that the given batch inserted or whose amount it changed."""
        old_edges = self._edges.read(delivery).selectExpr(
            *EDGE_KEY, "valor AS old_valor", "true AS existed"
        )
        return (
            self._edges.read(delivery + 1)
            .join(old_edges, EDGE_KEY, "left")
            .filter("existed IS NULL OR old_valor IS DISTINCT FROM valor")
            .selectExpr(
                *EDGE_KEY,
                "if(existed, 'update', 'insert') AS change_type",
                "old_valor",
                "valor",
            )
        )
