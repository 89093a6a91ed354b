"""Community detection by label propagation, with membership and quality reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    least,
    lit,
    log,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from giftgraph.functions.arithmetic import sum_counts, sum_money, ratio
from giftgraph.functions.block_votes import make_label_propagation_program
from giftgraph.graph import Graph
from giftgraph.operators.degrees import ties
from giftgraph.operators.numbering import (
    DST_IS_LEAF,
    SRC_IS_LEAF,
    symmetrize_arcs,
    number_graph,
)
from giftgraph.support.blocks import BlockPartitionedGraph
from giftgraph.support.frames import join_to_endpoints, merge_reports, union_by_name
from giftgraph.support.loops import UNDIRECTED_LOOK_BACK, arc_join, expand_frontier
from giftgraph.support.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
    read_together,
)

# Labels can oscillate indefinitely, so the number of iterations is fixed.
LABEL_ITERATIONS = 20


def label_propagation(graph: Graph, max_iter: int = LABEL_ITERATIONS) -> DataFrame:
    """Return each vertex's ``label`` after exactly ``max_iter`` synchronous iterations.

    Labels are initialized to ids. Every edge gives each endpoint one vote for the other's label, and a vertex
    takes the label with the most votes, the smallest on ties (Raghavan et al., 2007). So reciprocal edges
    count twice, an isolated pair swaps labels every iteration, and an isolated vertex keeps its id.

    A leaf has a single edge, so it always takes its neighbour's label from the previous iteration.
    Leaves are therefore excluded from the loop and counted as votes for that neighbour's own previous label.
    Edges stay in their blocks, and each iteration is one shuffle of compressed vote counts between blocks.
    """
    if max_iter == 0:
        return graph.ids.withColumn("label", col("id"))
    numbering = number_graph(graph)
    isolated_pair_nodes = numbering.arcs(f"{SRC_IS_LEAF} AND {DST_IS_LEAF}").selectExpr(
        "explode(array(src, dst)) AS node"
    )
    active_nodes = (
        union_by_name(
            [
                numbering.inner_nodes().select("node"),
                isolated_pair_nodes,
                numbering.leaves(),
            ]
        )
        .groupBy("node")
        .agg(
            count("leaf").alias("n_leaves"), expr("nvl(min(leaf), node) AS least_leaf")
        )
    )
    degree_diff = "dst_in_degree + dst_out_degree - src_in_degree - src_out_degree"
    message_arcs = numbering.arc_table.filter(
        f"{SRC_IS_LEAF} = {DST_IS_LEAF}"
    ).selectExpr(
        f"stack(2, src, dst, {degree_diff} > 0, dst, src, {degree_diff} < 0) AS (node, peer, is_pooled)"
    )
    block_graph = BlockPartitionedGraph.of_nodes(
        active_nodes, message_arcs, 2 * numbering.n_arcs
    )
    final_state = block_graph.run(
        make_label_propagation_program(), block_graph.seats, max_iter
    ).drop("block")

    leaf_labels = numbering.leaves_with(final_state).selectExpr(
        "leaf AS node", "previous AS current"
    )
    node_labels = numbering.with_id(
        final_state.select("node", "current").union(leaf_labels), "current", "label"
    )
    return numbering.per_vertex(node_labels).withColumn(
        "label", coalesce("label", "id")
    )


def propagate_known_labels(
    graph: Graph, known_labels: DataFrame, attribute: str
) -> DataFrame:
    """Propagate ``attribute`` from the vertices that have it in ``known_labels``, one hop at a time.

    An unlabelled vertex permanently takes the most frequent label among its neighbours, the smallest on
    ties. ``hops`` is the distance from the label's source; both columns are null for unreachable vertices.
    """
    graph.require_single()
    initial_frontier = known_labels.select(
        col("id").alias("node"), attribute, expr("0L AS hops")
    ).dropna()
    undirected_edges, n_edges = materialize_counted(ties(graph).select("src", "dst"))
    with arc_join(
        symmetrize_arcs(undirected_edges), 2 * n_edges, grouped_by_peer=True
    ) as join_arcs:

        def step(frontier: DataFrame, labelled: DataFrame) -> DataFrame:
            return (
                join_arcs(frontier)
                .groupBy(col("peer").alias("node"), attribute, "hops")
                .count()
                .groupBy("node")
                .agg(
                    weighted_mode(attribute, "count"), (F.max("hops") + 1).alias("hops")
                )
                .join(labelled.select("node"), "node", "left_anti")
            )

        labels = read_together(
            expand_frontier(initial_frontier, step, UNDIRECTED_LOOK_BACK)
        )
    return graph.ids.join(labels.withColumnRenamed("node", "id"), "id", "left")


def community_members(
    graph: Graph, labels: DataFrame, attribute: str = "partido"
) -> DataFrame:
    """Collect each community's ``attribute`` values into a sorted array, keeping duplicates.

    Null values are ignored, and communities with fewer than two values are dropped. Only
    counts are shuffled; they are expanded into arrays after the final aggregation.
    """
    value_counts = sort_array(
        collect_list(struct(col(attribute).alias("value"), "count"))
    )
    repeated_values = transform(
        value_counts,
        lambda entry: array_repeat(entry["value"], entry["count"].cast("int")),
    )
    return (
        _count_by_label_and_value(graph, labels, attribute)
        .groupBy(*graph.by, "label")
        .agg(flatten(repeated_values).alias("members"))
        .filter(size("members") > 1)
    )


def community_modes(
    graph: Graph, labels: DataFrame, attribute: str = "partido"
) -> DataFrame:
    """Return the mode of ``attribute`` for each community in ``community_members``, the smallest on ties.

    ``ocorrencias`` counts the members with that value, and ``tamanho`` those with any non-null value.
    """
    return (
        _count_by_label_and_value(graph, labels, attribute)
        .groupBy(*graph.by, "label")
        .agg(
            weighted_mode(attribute, "count"),
            F.max("count").alias("ocorrencias"),
            F.sum("count").alias("tamanho"),
        )
        .filter("tamanho > 1")
    )


def community_quality(graph: Graph, labels: DataFrame) -> DataFrame:
    """Report each community's size, internal and cut edge counts, conductance and modularity contribution."""
    graph.require_single()
    members = materialize(labels)
    endpoint_labels = (
        number_graph(graph)
        .arcs_with(members)
        .selectExpr(
            "explode(array(src_label, dst_label)) AS label",
            "src_label != dst_label AS is_cut",
        )
    )
    counts, total_volume = materialize_measured(
        union_by_name([members, endpoint_labels])
        .groupBy("label")
        .agg(
            count("id").alias("size"),
            expr("count_if(NOT is_cut) DIV 2").alias("inner_edges"),
            count_if("is_cut").alias("cut_edges"),
            count("is_cut").alias("volume"),
        ),
        sum_counts("volume"),
    )
    volume = col("volume")
    total = lit(total_volume)
    return counts.withColumns(
        {
            "conductance": ratio("cut_edges", least(volume, total - volume)),
            "modularity_term": ratio(2 * col("inner_edges"), total)
            - ratio(volume, total) ** 2,
        }
    ).drop("volume")


def community_agreement(
    graph: Graph, labels: DataFrame, attribute: str = "partido"
) -> DataFrame:
    """Compute purity and NMI against ``attribute`` for communities with at least two non-null values."""
    value_counts = materialize(_count_by_label_and_value(graph, labels, attribute))
    community_key = [*graph.by, "label"]
    sizes = value_counts.groupBy(*community_key).agg(
        F.sum("count").alias("n"), F.max("count").alias("top")
    )
    eligible_communities = sizes.filter("n > 1")
    contingency_table = materialize(
        value_counts.join(eligible_communities, community_key, "left_semi")
    )
    purity = eligible_communities.groupBy(*graph.by).agg(
        sum_counts("n").alias("n_members"),
        count("*").alias("n_communities"),
        ratio(F.sum("top"), F.sum("n")).alias("purity"),
    )
    entropies = [
        _compute_entropy(contingency_table, graph.by, ["label"], "of_labels"),
        _compute_entropy(contingency_table, graph.by, [attribute], "of_values"),
        _compute_entropy(contingency_table, graph.by, ["label", attribute], "of_both"),
    ]
    marginal_entropy_sum = col("of_labels") + col("of_values")
    nmi = ratio(marginal_entropy_sum - col("of_both"), marginal_entropy_sum / 2).alias(
        "nmi"
    )
    return merge_reports([purity, *entropies], graph.by).select(*purity.columns, nmi)


def community_flows(
    graph: Graph, labels: DataFrame, weight: str = "valor"
) -> DataFrame:
    """Aggregate the edge count and total ``weight`` within and between communities."""
    edges = graph.edge_rows.groupBy(*graph.by, "src", "dst").agg(
        sum_money(weight).alias(weight)
    )
    return (
        join_to_endpoints(edges, materialize(labels), graph.by)
        .groupBy(*graph.by, "src_label", "dst_label")
        .agg(count("*").alias("n_edges"), sum_money(weight).alias(weight))
    )


def weighted_mode(value_column: str, count_column: str) -> Column:
    """Return an aggregate expression for the value with the highest count, the smallest on ties."""
    return min_by(value_column, struct(-col(count_column), value_column)).alias(
        value_column
    )


def _count_by_label_and_value(
    graph: Graph, labels: DataFrame, attribute: str
) -> DataFrame:
    """Count vertices per label and value. The graph's vertex rows must have unique ids."""
    values = graph.vertices.select(*graph.key, attribute).dropna()
    return labels.join(values, graph.key).groupBy(*graph.by, "label", attribute).count()


def _compute_entropy(
    contingency_table: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    output_column: str,
) -> DataFrame:
    n = col("n")
    entropy = log(F.sum(n)) - ratio(F.sum(n * log(n)), F.sum(n))
    return (
        contingency_table.groupBy(*by, *columns)
        .agg(F.sum("count").alias("n"))
        .groupBy(*by)
        .agg(when(count("*") > 1, entropy).otherwise(0.0).alias(output_column))
    )
