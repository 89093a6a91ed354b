"""Weakly and strongly connected components. Each component is identified by its smallest vertex id."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from giftgraph.functions.arithmetic import sum_counts, ratio
from giftgraph.functions.partition_components import (
    MEMBERS_SCHEMA,
    strong_roots,
    weak_roots,
)
from giftgraph.graph import Graph
from giftgraph.operators.numbering import (
    orient_downstream,
    number_graph,
    build_self_loops,
    orient_upstream,
)
from giftgraph.support.frames import (
    join_to_endpoints,
    run_concurrently,
    union_by_name,
    with_increasing_id,
    filter_edges_by_vertices,
)
from giftgraph.support.loops import arc_join, iterate_until_converged
from giftgraph.support.salting import Hubs, lookup_join, salted_join
from giftgraph.support.scratch import (
    discard,
    materialize,
    materialize_counted,
    materialize_measured,
)

SMALL_CLASS_ARCS = 100_000


def weak_components(graph: Graph) -> DataFrame:
    """Label each vertex with its weakly connected ``component``, ignoring edge direction."""
    numbering = number_graph(graph)
    inner_roots = weakly_connected_nodes(numbering.inner_arcs())
    # The centre of a star component has no inner arcs, so it becomes the root for itself and its leaves.
    star_centres = (
        numbering.inner_nodes()
        .join(inner_roots, "node", "left_anti")
        .selectExpr("node", "node AS root")
    )
    leaves = numbering.leaves_with(inner_roots)
    members = union_by_name(
        [
            inner_roots,
            star_centres,
            leaves.selectExpr("leaf AS node", "coalesce(root, node) AS root"),
        ]
    )
    return numbering.name_groups(materialize(members), "component")


def strong_components(
    graph: Graph, small_class_arcs: int = SMALL_CLASS_ARCS
) -> DataFrame:
    """Label each vertex with its strongly connected ``component``.

    Each pass trims sources and sinks, ranks the other vertices by descending in-degree times out-degree,
    and finds each one's minimum upstream and downstream rank. If the two are equal, the vertex is in
    the component of that rank. The rest are grouped into classes by rank pair, and no cycle can span
    two classes. Classes of up to ``small_class_arcs`` edges are solved in parallel, each within a task,
    and larger ones go through another pass (based on Slota et al., 2014).
    """
    numbering = number_graph(graph)
    arcs = numbering.arcs("src_in_degree > 0 AND dst_out_degree > 0")
    batches = []
    hubs = numbering.hubs.renamed("node", "id")
    while arcs is not None:
        ranks, arcs = _rank_intermediate_nodes(arcs, hubs, seed=len(batches))
        min_ranks = propagate_min_ranks(arcs, ranks)
        batches.append(
            min_ranks.filter("above = below").select("node", col("above").alias("root"))
        )
        small_arcs, arcs = _split_arcs_by_class_size(
            arcs, hubs, min_ranks.filter("above != below"), small_class_arcs
        )
        batches.append(
            small_arcs.groupBy("bucket").applyInArrow(strong_roots, MEMBERS_SCHEMA)
        )
    # Roots are unique only within a batch, so tag each row with its batch number.
    members = union_by_name(
        batch.withColumn("batch", lit(batch_id))
        for batch_id, batch in enumerate(batches)
    )
    return numbering.name_groups(materialize(members), "component")


def find_weak_and_strong_components(graph: Graph) -> dict[str, DataFrame]:
    """Compute the 'weak' and 'strong' components concurrently."""
    weak, strong = run_concurrently(
        graph.edges.sparkSession,
        lambda: weak_components(graph),
        lambda: strong_components(graph),
    )
    return {"weak": weak, "strong": strong}


def component_sizes(
    graph: Graph, components: DataFrame, are_closed: bool = False
) -> DataFrame:
    """Count the vertices (``size``) and the internal edges (``n_edges``) of each component.

    Set ``are_closed`` if no edge crosses components, as with weak ones; the edge count is then the sum of the
    members' out-degrees. Otherwise the edges are joined to the members of non-singleton components.
    """
    numbering = number_graph(graph)
    component_key = [*graph.by, "component"]
    if are_closed:
        members = components.join(numbering.node_table, graph.key, "left")
        return members.groupBy(*component_key).agg(
            count("id").alias("size"), sum_counts("out_degree").alias("n_edges")
        )
    members = materialize(components)
    sizes = materialize(
        members.groupBy(*component_key).agg(
            count("id").alias("size"), expr("0L AS n_edges")
        )
    )
    non_singletons = sizes.filter("size > 1")
    internal_edges = (
        numbering.arcs_with(
            materialize(
                lookup_join(
                    members,
                    non_singletons.select(*component_key),
                    component_key,
                    "left_semi",
                )
            )
        )
        .filter("src_component = dst_component")
        .selectExpr(
            *graph.by, "src_component AS component", "0L AS size", "1L AS n_edges"
        )
    )
    totals = (sum_counts(name).alias(name) for name in ("size", "n_edges"))
    return (
        non_singletons.unionByName(internal_edges)
        .groupBy(*component_key)
        .agg(*totals)
        .unionByName(sizes.filter("size <= 1"))
    )


def largest_component(components: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Return the largest component (smallest id on ties), its size and the percentage of vertices in it."""
    sizes = components.groupBy(*by, "component").agg(count("*").alias("n"))
    return (
        sizes.groupBy(*by)
        .agg(
            min_by("component", struct(-col("n"), "component")).alias("component"),
            F.max("n").alias("size"),
            ratio(100 * F.max("n"), F.sum("n")).alias("coverage_pct"),
        )
        .filter(col("size").isNotNull())
    )


def largest_weak_component(graph: Graph) -> DataFrame:
    """Return the id and size of the largest weakly connected component."""
    return largest_component(weak_components(graph), graph.by).drop("coverage_pct")


def largest_strong_component(graph: Graph) -> DataFrame:
    """Return the id and size of the largest strongly connected component."""
    return largest_component(strong_components(graph), graph.by).drop("coverage_pct")


def weak_coverage(graph: Graph) -> DataFrame:
    """Return the percentage of vertices in the largest weakly connected component."""
    return _compute_coverage(weak_components(graph), graph.by, "largest_wcc_pct")


def strong_coverage(graph: Graph) -> DataFrame:
    """Return the percentage of vertices in the largest strongly connected component."""
    return _compute_coverage(strong_components(graph), graph.by, "largest_scc_pct")


def weakly_connected_nodes(arcs: DataFrame, level: int = 0) -> DataFrame:
    """Map each endpoint of the integer ``arcs`` to a ``root`` that identifies its weak component.

    Each task finds the components of its own partition without a shuffle, so hubs cause no skew.
    Each node is then contracted into the first-ordered root that any task assigned it, and the algorithm
    recurses on the contracted graph. Roots are chosen in a new random order at each level, which
    shrinks even a long chain by a constant factor (Łącki et al., 2018).
    """
    random_priorities = {
        f"{endpoint}_draw": xxhash64(lit(level), endpoint)
        for endpoint in ("src", "dst")
    }
    local_roots = materialize(
        arcs.withColumns(random_priorities).mapInArrow(weak_roots, MEMBERS_SCHEMA)
    )
    merged_roots, n_conflicts = materialize_measured(
        local_roots.groupBy("node").agg(
            min_by("root", xxhash64(lit(level), "root")).alias("root"),
            (F.min("root") < F.max("root")).alias("disputed"),
        ),
        count_if("disputed"),
    )
    merged_roots = merged_roots.drop("disputed")
    if n_conflicts == 0:
        discard(local_roots)
        return merged_roots

    contracted_arcs = materialize(
        join_to_endpoints(
            local_roots.toDF("src", "dst"), merged_roots.withColumnRenamed("node", "id")
        )
        .select(col("src_root").alias("src"), col("dst_root").alias("dst"))
        .filter("src != dst")
        .distinct()
    )
    discard(local_roots)
    coarse_roots = weakly_connected_nodes(contracted_arcs, level + 1).toDF(
        "root", "coarse_root"
    )
    final_root = coalesce("coarse_root", "root").alias("root")
    return materialize(
        salted_join(merged_roots, coarse_roots, ["root"], "left").select(
            "node", final_root
        )
    )


def propagate_min_ranks(arcs: DataFrame, ranks: DataFrame) -> DataFrame:
    """Find the minimum ``rank`` among each node's ancestors (``above``) and descendants (``below``).

    Both sets include the node itself. Nodes with no arcs, or with neither value, are omitted.
    """
    endpoints = arcs.select(explode(array("src", "dst")).alias("node")).distinct()
    message_arcs = union_by_name(
        [
            orient_downstream(arcs).withColumn("slope", lit(-1)),
            orient_upstream(arcs).withColumn("slope", lit(1)),
            build_self_loops(endpoints).withColumn("slope", lit(0)),
        ]
    )
    direction = col("slope")
    new_above = F.min(when(direction <= 0, col("above")))
    new_below = F.min(when(direction >= 0, col("below")))
    old_above, old_below = (
        F.min(when(direction == 0, col(name))) for name in ("above", "below")
    )
    changed = ~(new_above.eqNullSafe(old_above) & new_below.eqNullSafe(old_below))
    aggregations = [
        new_above.alias("above"),
        new_below.alias("below"),
        changed.alias("changed"),
    ]
    should_send = col("changed") | (direction == 0)
    receiver = col("peer").alias("node")

    initial_state = ranks.selectExpr(
        "node", "rank AS above", "rank AS below", "true AS changed"
    )
    with arc_join(
        *materialize_counted(message_arcs), grouped_by_peer=True
    ) as join_arcs:

        def step(state: DataFrame) -> DataFrame:
            return (
                join_arcs(state)
                .filter(should_send)
                .groupBy(receiver)
                .agg(*aggregations)
            )

        return iterate_until_converged(initial_state, step, join_arcs)


def _rank_intermediate_nodes(
    arcs: DataFrame, hubs: Hubs, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Rank the nodes with both incoming and outgoing arcs; return the ranks and the arcs among those nodes."""
    degree_product = count_if(col("pos") == 0).cast("double") * count_if(
        col("pos") == 1
    )
    intermediate_nodes = (
        arcs.select(posexplode(array("src", "dst")).alias("pos", "node"))
        .groupBy("node")
        .agg(degree_product.alias("traffic"))
        .filter("traffic > 0")
    )
    sort_order = [desc("traffic"), xxhash64(lit(seed), "node"), "node"]
    ranks = materialize(
        with_increasing_id(intermediate_nodes, "rank", sort_order).drop("traffic")
    )
    return ranks, materialize(
        filter_edges_by_vertices(arcs, ranks.withColumnRenamed("node", "id"), hubs=hubs)
    )


def _split_arcs_by_class_size(
    arcs: DataFrame, hubs: Hubs, classes: DataFrame, small_class_arcs: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the arcs within small classes, hashed into bounded buckets, and those within large classes (or None)."""
    intra_class_arcs, n_intra_class_arcs = materialize_counted(
        join_to_endpoints(arcs, classes.withColumnRenamed("node", "id"), hubs=hubs)
        .filter("src_above = dst_above AND src_below = dst_below")
        .selectExpr("src", "dst", "src_above AS above", "src_below AS below")
    )
    class_key, large_arcs = ["above", "below"], None
    if n_intra_class_arcs > small_class_arcs:
        class_sizes = intra_class_arcs.groupBy(*class_key).count()
        large_classes, n_large_classes = materialize_counted(
            class_sizes.filter(col("count") > small_class_arcs)
        )
        if n_large_classes:
            large_arcs = materialize(
                lookup_join(
                    intra_class_arcs, large_classes, class_key, "left_semi"
                ).select("src", "dst")
            )
            intra_class_arcs = lookup_join(
                intra_class_arcs, large_classes, class_key, "left_anti"
            )
    n_buckets = max(
        ceil(n_intra_class_arcs / SMALL_CLASS_ARCS),
        arcs.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        intra_class_arcs.select(
            "src", "dst", pmod(xxhash64(*class_key), n_buckets).alias("bucket")
        ),
        large_arcs,
    )


def _compute_coverage(
    components: DataFrame, by: tuple[str, ...], output_column: str
) -> DataFrame:
    return (
        largest_component(components, by)
        .groupBy(*by)
        .agg(F.max("coverage_pct").alias(output_column))
    )
