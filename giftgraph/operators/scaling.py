"""Network structure as a function of degree: profiles, outliers and power-law fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    exp,
    expr,
    floor,
    least,
    lit,
    log,
    min_by,
    regr_intercept,
    regr_slope,
    row_number,
    struct,
    when,
)

from giftgraph.functions.arithmetic import ratio, has_variation
from giftgraph.graph import Graph
from giftgraph.operators.clustering import count_ordered_pairs, vertex_clustering
from giftgraph.operators.degrees import degree_histogram, ties_with_degrees
from giftgraph.operators.mixing import mean_neighbor_degrees
from giftgraph.support.scratch import materialize, materialize_measured

DEGREES_PER_BUCKET = 256


def degree_profiles(graph: Graph) -> DataFrame:
    """Compute the mean clustering, mean neighbor degree and rich-club coefficient per neighbor count.

    ``rich_club`` is the fraction of adjacent pairs among the vertices with strictly more neighbors. Its
    window processes one row per distinct degree, which is at most about 2 * sqrt(E) rows for E edges.
    """
    degree_keys = [*graph.by, "n_of_neighbors"]
    profiles = (
        vertex_clustering(graph)
        .join(mean_neighbor_degrees(graph), graph.key)
        .groupBy(*degree_keys)
        .agg(
            count("*").alias("n_vertices"),
            avg("clustering_coefficient").alias("avg_clustering"),
            avg("mean_neighbor_degree").alias("avg_neighbor_degree"),
        )
    )
    min_endpoint_degree = least("src_n_of_neighbors", "dst_n_of_neighbors").alias(
        "n_of_neighbors"
    )
    tie_counts = (
        ties_with_degrees(graph)
        .groupBy(*graph.by, min_endpoint_degree)
        .agg(count("*").alias("n_ties"))
    )
    higher_degree_window = (
        Window.partitionBy(*graph.by)
        .orderBy(desc("n_of_neighbors"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    density = ratio(
        2 * F.sum("n_ties").over(higher_degree_window),
        count_ordered_pairs(F.sum("n_vertices").over(higher_degree_window)),
    )
    return (
        profiles.join(tie_counts, degree_keys, "left")
        .fillna(0, ["n_ties"])
        .select(*profiles.columns, density.alias("rich_club"))
    )


def neighborhood_outliers(graph: Graph) -> DataFrame:
    """Compare each ego network's edge count with a power law fitted to all ego networks.

    An ``edge_ratio`` well above 1 indicates a near-clique, and one well below 1 a star (Akoglu et al.,
    2010). Vertices with fewer than two neighbors are excluded.
    """
    graph.require_single()
    egos = vertex_clustering(graph).filter("n_of_neighbors > 1")
    ego_edges = "in_degree + out_degree + n_of_edges_in_neighborhood AS ego_edges"
    x, y = log("n_of_neighbors"), log("ego_edges")
    egos, coefficients = materialize_measured(
        egos.selectExpr("id", "n_of_neighbors", ego_edges),
        when(has_variation(x), array(regr_intercept(y, x), regr_slope(y, x))),
    )
    expected_edges = (
        exp(coefficients[0] + coefficients[1] * x)
        if coefficients
        else lit(None).cast("double")
    )
    return egos.withColumns(
        {
            "expected_edges": expected_edges,
            "edge_ratio": ratio("ego_edges", expected_edges),
        }
    )


def fit_power_law(graph: Graph, min_tail: int = 50) -> DataFrame:
    """Fit a power law to the tails of the in-degree and out-degree distributions (Clauset et al., 2009).

    Each degree with at least ``min_tail`` vertices in its tail is a candidate cutoff, and the one that
    minimizes the Kolmogorov-Smirnov distance is selected. Cutoffs are joined to distinct degrees, not
    vertices, which takes at most about one comparison per edge, partitioned by degree bucket.
    """
    group_keys = [*graph.by, "direction"]
    degree_desc_window = Window.partitionBy(*group_keys).orderBy(desc("degree"))
    tails = materialize(
        degree_histogram(graph)
        .filter("direction != 'any' AND degree > 0")
        .select(
            *group_keys,
            "degree",
            F.sum("n_vertices").over(degree_desc_window).alias("n_at_least"),
            F.sum(col("n_vertices") * log("degree"))
            .over(degree_desc_window)
            .alias("log_sum"),
            floor(row_number().over(degree_desc_window) / DEGREES_PER_BUCKET).alias(
                "block"
            ),
        )
    )
    cutoffs = tails.filter(col("n_at_least") >= min_tail).selectExpr(
        *group_keys,
        "degree AS min_degree",
        "n_at_least AS n_tail",
        "1 + n_at_least / (log_sum - n_at_least * ln(degree - 0.5D)) AS alpha",
        "explode(sequence(0L, block)) AS block",
    )
    ccdf_deviation = "abs(n_at_least / n_tail - pow((degree - 0.5D) / (min_degree - 0.5D), 1 - alpha))"
    fit = struct("min_degree", "n_tail", "alpha", "ks_distance")
    return (
        cutoffs.repartition(*group_keys, "block")
        .join(tails, [*group_keys, "block"])
        .filter("degree >= min_degree")
        .groupBy(*group_keys, "min_degree", "n_tail", "alpha")
        .agg(F.max(expr(ccdf_deviation)).alias("ks_distance"))
        .groupBy(*group_keys)
        .agg(min_by(fit, struct("ks_distance", "min_degree")).alias("fit"))
        .select(*group_keys, "fit.*")
    )
