"""Triangle enumeration and clustering coefficients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    ceil,
    col,
    count,
    count_if,
    inline,
    lit,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from giftgraph.functions.arithmetic import sum_counts, ratio
from giftgraph.graph import Graph
from giftgraph.operators.degrees import stored_degrees, stored_ties
from giftgraph.support.frames import join_to_endpoints, find_hubs_by_degree
from giftgraph.support.scratch import materialize, materialize_measured

OPPOSITE_SIDES = {"a": "bc", "b": "ac", "c": "ab"}
STANDARD_ERRORS = 4


def list_triangles(
    undirected_edges: DataFrame,
    degrees: DataFrame,
    by: tuple[str, ...] = (),
    sample_fan: int | None = None,
) -> DataFrame:
    """List each triangle once, from materialized tables of undirected edges and degrees.

    The vertices are ``a``, ``b`` and ``c``. The structs ``ab``, ``ac`` and ``bc`` hold the other columns
    of the three edges. Each edge is oriented away from its lower-degree endpoint, and a triangle is found
    from the vertex with two outgoing edges (Suri and Vassilvitskii, 2011). No vertex has more than
    √(2E) outgoing edges and a hub has almost none, which avoids pairing up all of a hub's neighbours.

    With ``sample_fan``, each vertex's outgoing edges are hashed into buckets of about that size and only
    pairs within a bucket are checked. ``weight`` is then the number of triangles that a row
    represents; without sampling it is 1.
    """
    edge_attributes = struct(
        *(name for name in undirected_edges.columns if name not in (*by, "src", "dst"))
    )
    src_is_pivot = col("src_n_of_neighbors") <= col("dst_n_of_neighbors")
    oriented_edges = materialize(
        join_to_endpoints(
            undirected_edges,
            degrees,
            by,
            find_hubs_by_degree(degrees, [*by, "id"], col("n_of_neighbors")),
        )
        .filter("src_n_of_neighbors > 1 AND dst_n_of_neighbors > 1")
        .select(
            *by,
            when(src_is_pivot, col("src")).otherwise(col("dst")).alias("a"),
            when(src_is_pivot, col("dst")).otherwise(col("src")).alias("b"),
            edge_attributes.alias("ab"),
        )
    )
    join_keys = [*by, "a"]
    if sample_fan:
        bucket_counts = oriented_edges.groupBy(*join_keys).agg(
            ceil(count("*") / sample_fan).alias("weight")
        )
        oriented_edges = oriented_edges.join(bucket_counts, join_keys).withColumn(
            "group", pmod(xxhash64("a", "b"), "weight")
        )
        join_keys += ["weight", "group"]
    wedges = oriented_edges.join(
        oriented_edges.withColumnsRenamed({"b": "c", "ab": "ac"}), join_keys
    ).filter("b < c")
    closing_edges = undirected_edges.select(
        *by, col("src").alias("b"), col("dst").alias("c"), edge_attributes.alias("bc")
    )
    weight = col("weight") if sample_fan else lit(1).alias("weight")
    return wedges.join(closing_edges, [*by, "b", "c"]).select(
        *by, "a", "b", "c", "ab", "ac", "bc", weight
    )


def vertex_clustering(graph: Graph) -> DataFrame:
    """Return each vertex's degrees, triangle count, neighbourhood edge count and clustering coefficient.

    With k neighbours and t directed edges among them, the coefficient is t / (k(k - 1)). It is null
    for fewer than two neighbours, and 0.5 in a triangle without reciprocal edges.
    """
    return _estimate_vertex_clustering(graph, sample_fan=None).drop("variance")


def _estimate_vertex_clustering(graph: Graph, sample_fan: int | None) -> DataFrame:
    """Estimate ``vertex_clustering``, adding the ``variance`` of each triangle count."""
    degrees = stored_degrees(graph)
    vertex_structs = [
        struct(
            col(vertex).alias("id"), bit_count(f"{opposite_edge}.way").alias("n_edges")
        )
        for vertex, opposite_edge in OPPOSITE_SIDES.items()
    ]
    counts = (
        list_triangles(stored_ties(graph), degrees, graph.by, sample_fan)
        .select(*graph.by, "weight", inline(array(*vertex_structs)))
        .groupBy(*graph.key)
        .agg(
            F.sum("weight").alias("n_triangles"),
            F.sum(col("weight") * col("n_edges")).alias("n_of_edges_in_neighborhood"),
            F.sum(count_ordered_pairs(col("weight"))).alias("variance"),
        )
    )
    coefficient = ratio(
        "n_of_edges_in_neighborhood", count_ordered_pairs(col("n_of_neighbors"))
    )
    return (
        degrees.join(counts, graph.key, "left")
        .fillna(0, ["n_triangles", "n_of_edges_in_neighborhood", "variance"])
        .withColumn("clustering_coefficient", coefficient)
    )


def neighborhood_edge_counts(graph: Graph) -> DataFrame:
    """Count the directed edges between the neighbours of each vertex."""
    return vertex_clustering(graph).select(*graph.key, "n_of_edges_in_neighborhood")


def local_clustering(graph: Graph) -> DataFrame:
    """Return the clustering coefficient of each vertex that has at least two neighbours."""
    eligible = vertex_clustering(graph).filter(col("n_of_neighbors") > 1)
    return eligible.select(*graph.key, "clustering_coefficient")


def average_clustering(graph: Graph) -> DataFrame:
    """Average ``local_clustering``; vertices with fewer than two neighbours are excluded, not counted as 0."""
    mean = avg("clustering_coefficient").alias("avg_clustering")
    return local_clustering(graph).groupBy(*graph.by).agg(mean)


def approx_average_clustering(
    graph: Graph,
    sample_fan: int = 16,
    count_error: float = 0.1,
    mean_error: float = 0.01,
) -> DataFrame:
    """Estimate mean clustering within ``mean_error``, and the triangle count within relative error ``count_error``.

    Each edge is paired with about ``sample_fan`` others, so the cost is linear. The estimates are
    deterministic, and exact wherever the graph is sparse enough for the sample to cover every pair. If the
    sample is too small to meet both error bounds, the estimate is retried with a sample four times as large.
    """
    # Sum as decimals because floating-point addition is order-dependent.
    coefficient_sum = F.sum(col("clustering_coefficient").cast("decimal(28,18)"))
    n_eligible = count("*")
    n_triangles = sum_counts("n_triangles") / 3
    # A triangle has three vertices, and adds at most two edges to the neighbourhood of each.
    count_std_error = sqrt(F.sum("variance") / 3)
    mean_std_error = ratio(
        sqrt(
            12
            * F.sum(col("variance") / count_ordered_pairs(col("n_of_neighbors")) ** 2)
        ),
        n_eligible,
    )
    # Allow for maximum-weight triangles that the sample may have missed entirely.
    unsampled_margin = ceil(sqrt(F.sum("n_of_neighbors")) / sample_fan) - 1
    exceeds_tolerance = (
        STANDARD_ERRORS * (count_std_error + unsampled_margin)
        > count_error * n_triangles
    ) | (STANDARD_ERRORS * mean_std_error > mean_error)
    estimates, n_over_tolerance = materialize_measured(
        _estimate_vertex_clustering(graph, sample_fan)
        .filter(col("n_of_neighbors") > 1)
        .groupBy(*graph.by)
        .agg(
            n_eligible.alias("n_eligible"),
            ratio(coefficient_sum, n_eligible).alias("avg_clustering"),
            F.round(n_triangles).cast("bigint").alias("n_triangles"),
            exceeds_tolerance.alias("is_rough"),
        ),
        count_if("is_rough"),
    )
    if n_over_tolerance:
        return approx_average_clustering(graph, 4 * sample_fan, count_error, mean_error)
    return estimates.drop("is_rough")


def count_ordered_pairs(n: Column) -> Column:
    """Return n(n - 1) as a double, since it overflows a 64-bit integer for the largest hubs."""
    return n.cast("double") * (n - 1)
