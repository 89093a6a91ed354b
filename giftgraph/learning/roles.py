"""Structural roles, such as small donor, distributor and collector, found by k-means."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    stddev_pop,
    when,
)

from giftgraph.functions.arithmetic import has_variation
from giftgraph.graph import Graph
from giftgraph.operators.clustering import vertex_clustering
from giftgraph.operators.mixing import mean_neighbor_degrees
from giftgraph.support.frames import run_concurrently
from giftgraph.support.scratch import materialize_measured

FEATURES = {
    "receives": "ln(1 + in_degree)",
    "gives": "ln(1 + out_degree)",
    "company": "ln(mean_neighbor_degree)",
    "clustering": "nvl(clustering_coefficient, 0D)",
}


def cluster_vertex_roles(
    graph: Graph, n_roles: int = 6, n_starts: int = 3
) -> DataFrame:
    """Assign each non-isolated vertex a ``role`` from its degrees, mean neighbour degree and clustering coefficient.

    Features are standardized. The lowest-cost model from ``n_starts`` seeded k-means runs is used.
    """
    vertex_stats = vertex_clustering(graph).join(
        mean_neighbor_degrees(graph), graph.key
    )
    moments = [
        array(avg(name), when(has_variation(name), stddev_pop(name)))
        for name in FEATURES
    ]
    features, feature_stats = materialize_measured(
        vertex_stats.select(
            *graph.key, *(F.expr(expr).alias(name) for name, expr in FEATURES.items())
        ),
        array(*moments),
    )
    scaled = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    if not any(stddev for _, stddev in feature_stats):
        return features.select(*graph.key, F.expr("0L AS role"))

    vectors = features.select(array_to_vector(array(*scaled)).alias("features"))
    kmeans = partial(KMeans, k=n_roles, solver="row", maxIter=100, tol=1e-3)
    estimators = [kmeans(seed=seed) for seed in range(n_starts)]
    models = run_concurrently(
        vectors.sparkSession,
        *(partial(estimator.fit, vectors) for estimator in estimators),
    )
    centroids = min(
        models, key=lambda model: model.summary.trainingCost
    ).clusterCenters()
    return features.select(
        *graph.key, _find_nearest_centroid(scaled, centroids).alias("role")
    )


def _find_nearest_centroid(point: list[Column], centroids: list[np.ndarray]) -> Column:
    """Return the index of the nearest centroid, with centroids sorted by ascending ``receives``."""
    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(point, centroid))
            for centroid in sorted(map(list, centroids))
        )
    )
    return array_position(distances, array_min(distances)) - 1
