"""Weighted PageRank over donation amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id, when

from giftgraph.functions.arithmetic import ratio
from giftgraph.graph import Graph
from giftgraph.support.frames import join_to_endpoints
from giftgraph.support.loops import arc_join, repeat
from giftgraph.support.salting import Hubs
from giftgraph.support.scratch import materialize, materialize_counted

# Virtual node that holds the base score common to all vertices; recipients are indexed from 0.
BASE_NODE_ID = -1


def pagerank(
    graph: Graph, weight: str = "valor", damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute PageRank over the edges with positive weights; the scores sum to 1.

    A dangling vertex distributes its score uniformly. Every score is therefore a base score common
    to all vertices plus the contributions of incoming edges. The iteration state holds only the
    recipients and a virtual node for the base score, so no iteration has to wait for a global sum.
    """
    graph.require_single()
    ids, n_vertices = materialize_counted(graph.ids)
    uniform_score = 1 / max(n_vertices, 1)
    recipients, transitions = _build_transitions(
        graph.edge_rows, weight, damping, uniform_score
    )
    updated_score = F.sum(col("score") * col("share")) + when(
        col("peer") == BASE_NODE_ID, uniform_score
    ).otherwise(0)
    base_node = ids.sparkSession.range(
        BASE_NODE_ID, BASE_NODE_ID + 1, numPartitions=1
    ).toDF("node")
    with arc_join(*materialize_counted(transitions), grouped_by_peer=True) as join_arcs:

        def step(state: DataFrame) -> DataFrame:
            return (
                join_arcs(state)
                .groupBy("peer")
                .agg(updated_score)
                .toDF("node", "score")
            )

        scores = repeat(
            base_node.withColumn("score", lit(uniform_score)), step, iterations
        )
    base_row = scores.filter(col("node") == BASE_NODE_ID).first()
    score = coalesce("score", lit(0.0)) + (
        base_row.score if base_row else uniform_score
    )
    return ids.join(recipients.join(scores, "node"), "id", "left").select(
        "id", score.alias("score")
    )


def _build_transitions(
    edges: DataFrame, weight: str, damping: float, uniform_score: float
) -> tuple[DataFrame, DataFrame]:
    """Index the recipients and compute the ``share`` of each node's score sent to each ``peer``.

    The base node represents the common component of every donor's score. Since all scores sum
    to 1, any score propagated along an edge is subtracted from the next base score.
    """
    positive_edges = edges.filter(col(weight) > 0)
    amounts = materialize(
        positive_edges.groupBy("src", "dst").agg(F.sum(weight).alias("amount"))
    )
    donor_totals = materialize(
        amounts.groupBy("src").agg(F.sum("amount").alias("given"))
    )
    share = (damping * ratio("amount", "given")).alias("share")
    hubs = Hubs.of_ends(amounts)
    shares = materialize(
        hubs.renamed("id", "src")
        .join(amounts, donor_totals, ["src"])
        .select("src", "dst", share)
    )
    incoming_shares = shares.groupBy(col("dst").alias("id")).agg(
        F.sum("share").alias("share")
    )
    recipients = materialize(
        incoming_shares.withColumn("node", monotonically_increasing_id())
    )

    nodes = recipients.select("id", "node")
    between_recipients = join_to_endpoints(shares, nodes, hubs=hubs).selectExpr(
        "src_node AS node", "dst_node AS peer", "share"
    )
    from_base = recipients.select(
        lit(BASE_NODE_ID).alias("node"), col("node").alias("peer"), "share"
    )
    edge_transitions = materialize(between_recipients.unionByName(from_base))
    to_base = edge_transitions.groupBy("node").agg(
        lit(BASE_NODE_ID).alias("peer"),
        (-uniform_score * F.sum("share")).alias("share"),
    )
    return nodes, edge_transitions.unionByName(to_base)
