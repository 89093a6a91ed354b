"""Vertex embeddings that map nearby vertices in the graph to similar vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit

from giftgraph.graph import Graph
from giftgraph.operators.numbering import symmetrize_arcs, number_graph
from giftgraph.support.loops import arc_join, repeat
from giftgraph.support.salting import SHARD, get_partition_count
from giftgraph.support.scratch import materialize, materialize_counted

LEAF_NOISE_SCALE = 0.5


def vertex_embeddings(
    graph: Graph, dimensions: int = 32, iterations: int = 3, seed: int = 42
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each non-isolated vertex.

    Vectors are initialized randomly, seeded by vertex id. Each iteration averages a vector with the mean
    of its neighbours and L2-normalizes it. This is a truncated power iteration towards the smoothest
    functions on the graph (Lin and Cohen, 2010), and needs no centralized model. Leaves (degree 1) add
    no information about other vertices, so they are placed near their neighbour in a final step.
    """
    numbering = number_graph(graph)
    dim_cols = [f"x{index}" for index in range(dimensions)]
    # Uniform random values, scaled so that each initial vector has an L2 norm of about 1.
    scale = (3 / dimensions) ** 0.5 / 2**31
    random_exprs = {dim: f"hash({seed}, '{dim}', id) * {scale}D" for dim in dim_cols}

    arcs = symmetrize_arcs(numbering.inner_arcs())
    # A vertex's self-loop weighs about as much as all its neighbours combined.
    self_weights = (
        arcs.select("node")
        .union(numbering.inner_nodes().select("node"))
        .groupBy("node")
        .count()
    )
    self_loops = materialize(
        self_weights.selectExpr("node", "node AS peer", "count AS pull")
    )
    weighted_arcs = arcs.withColumn("pull", lit(1)).unionByName(self_loops)
    weighted_sums = [expr(f"sum(pull * {dim}) AS {dim}") for dim in dim_cols]
    node_ids = numbering.nodes.join(self_loops, "node").select("node", "id")
    init_exprs = [f"float({random_exprs[dim]}) AS {dim}" for dim in dim_cols]
    weighted_arcs, n_arcs = materialize_counted(weighted_arcs)
    with arc_join(weighted_arcs, n_arcs, grouped_by_peer=True) as propagate:

        def aggregate_messages(messages: DataFrame) -> DataFrame:
            totals = messages.groupBy(col("peer").alias("node")).agg(*weighted_sums)
            return _with_l2_norm(totals, dim_cols).selectExpr(
                "node", *(f"float({x} / length) AS {x}" for x in dim_cols)
            )

        if iterations:
            # Initial vectors are derived from ids, so the first iteration only has to shuffle ids.
            messages = numbering.hubs.renamed("node", "peer").deal(
                propagate(node_ids).drop("node")
            )
            partitioned = messages.repartition(
                get_partition_count(weighted_arcs.sparkSession, n_arcs), "peer", SHARD
            )
            first_step = aggregate_messages(
                partitioned.selectExpr("peer", "pull", *init_exprs)
            )
            inner_vectors = materialize(
                repeat(
                    first_step,
                    lambda vectors: aggregate_messages(propagate(vectors)),
                    iterations - 1,
                )
            )
        else:
            inner_vectors = node_ids.selectExpr("node", *init_exprs)

    # Join the ids before the vectors, so that the vectors are shuffled only once more.
    targets = numbering.leaves().unionByName(
        self_loops.selectExpr("node", "node AS leaf")
    )
    targets = targets.join(numbering.nodes.withColumnRenamed("node", "leaf"), "leaf")
    jittered = numbering.hubs.join(
        targets, inner_vectors.select("node", array(*dim_cols).alias("own")), ["node"]
    ).selectExpr(
        "*",
        *(
            f"own[{index}] + {LEAF_NOISE_SCALE}D * {random_exprs[dim]} AS {dim}"
            for index, dim in enumerate(dim_cols)
        ),
    )
    leaf_vector_expr = (
        f"array({', '.join(f'float({dim} / length)' for dim in dim_cols)})"
    )
    embedding = expr(f"if(leaf = node, own, {leaf_vector_expr})").cast("array<double>")
    return _with_l2_norm(jittered, dim_cols).select(
        *graph.key, embedding.alias("embedding")
    )


def _with_l2_norm(vectors: DataFrame, dim_cols: list[str]) -> DataFrame:
    return vectors.selectExpr(
        "*", f"sqrt({' + '.join(f'{dim} * {dim}' for dim in dim_cols)}) AS length"
    )
