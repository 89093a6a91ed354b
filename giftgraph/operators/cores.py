"""K-core decomposition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, lit, when

from giftgraph.graph import Graph
from giftgraph.operators.numbering import (
    symmetrize_arcs,
    number_graph,
    build_self_loops,
)
from giftgraph.support.frames import union_by_name
from giftgraph.support.loops import arc_join, stride
from giftgraph.support.scratch import (
    discard,
    materialize,
    materialize_counted,
    materialize_measured,
)


def core_numbers(graph: Graph) -> DataFrame:
    """Return each vertex's core number: the largest k for which it is in a subgraph of minimum degree k.

    Estimates start at the degree and are lowered to the h-index of the neighbours' estimates until they
    converge (Lü et al., 2016). No estimate can later drop below the smallest one that just changed, so
    vertices at or below that lower bound are final and are pruned from later iterations.
    """
    numbering = number_graph(graph)
    estimates = numbering.inner_nodes().selectExpr(
        "node", "in_degree + out_degree AS core"
    )
    message_arcs = (
        symmetrize_arcs(numbering.inner_arcs())
        .distinct()
        .unionByName(build_self_loops(estimates))
    )
    lower_bound, finalized, stale_tables = 1, [], []
    while True:
        message_arcs, n_arcs = materialize_counted(message_arcs)
        estimates, lower_bound = _lower_core_estimates(
            message_arcs, n_arcs, estimates, lower_bound
        )
        for table in stale_tables:
            discard(table)
        if lower_bound is None:
            break
        stale_tables = [message_arcs, estimates]
        finalized.append(materialize(estimates.filter(col("core") <= lower_bound)))
        estimates = estimates.filter(col("core") > lower_bound)
        for endpoint in ("node", "peer"):
            active_nodes = estimates.select(col("node").alias(endpoint))
            message_arcs = numbering.hubs.renamed("node", endpoint).join(
                message_arcs, active_nodes, [endpoint], "left_semi"
            )
    core_number = expr("nvl(core, least(in_degree + out_degree, 1))").alias(
        "core_number"
    )
    cores = union_by_name([*finalized, estimates])
    return numbering.node_table.join(cores, "node", "left").select(
        *graph.key, core_number
    )


def _lower_core_estimates(
    message_arcs: DataFrame, n_arcs: int, estimates: DataFrame, lower_bound: int
) -> tuple[DataFrame, int | None]:
    """Lower the estimates until every one that still changes stays above ``lower_bound``.

    Return the estimates and the smallest changed value, or None if they have converged. The window runs
    over the distinct estimates of a vertex's neighbours, so its partitions stay small even for a hub.
    """
    aggregations = expr("count_if(node != peer) AS n"), expr(
        "bool_or(node = peer) AS is_own"
    )
    cumulative_count = F.sum("n").over(Window.partitionBy("peer").orderBy(desc("core")))
    h_index = greatest(expr("max(least(core, at_least))"), lit(lower_bound))
    changed = h_index < expr("max(if(is_own, core, NULL))")
    min_changed_core = F.min(when(col("changed"), col("core")))
    next_lower_bound = lower_bound
    with arc_join(message_arcs, n_arcs, grouped_by_peer=True) as join_arcs:

        def step(state: DataFrame) -> DataFrame:
            estimate_counts = (
                join_arcs(state).groupBy("peer", "core").agg(*aggregations)
            )
            updated_estimates = (
                estimate_counts.withColumn("at_least", cumulative_count)
                .groupBy("peer")
                .agg(h_index, changed)
            )
            return updated_estimates.toDF("node", "core", "changed")

        while next_lower_bound == lower_bound:
            previous_estimates, (estimates, next_lower_bound) = (
                estimates,
                materialize_measured(stride(estimates, step), min_changed_core),
            )
            discard(previous_estimates)
    return estimates, next_lower_bound
