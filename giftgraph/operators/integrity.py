"""Data quality checks for raw vertex and edge tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, when

from giftgraph.functions.arithmetic import sum_counts
from giftgraph.operators.cleaning import PERSON_ATTRIBUTES
from giftgraph.support.frames import join_to_endpoints, merge_reports
from giftgraph.support.scratch import materialize


def integrity_report(
    vertices: DataFrame, edges: DataFrame, attributes: Sequence[str] = PERSON_ATTRIBUTES
) -> DataFrame:
    """Return a single-row report counting the data quality issues that cleaning must handle."""
    version_counts = vertices.groupBy("id", *attributes).agg(count("*").alias("n"))
    id_counts = materialize(
        version_counts.groupBy("id").agg(
            F.sum("n").alias("n"), count("*").alias("kinds")
        )
    )
    pair_counts = materialize(edges.groupBy("src", "dst").agg(count("*").alias("n")))
    n_rows = col("n")
    has_id = col("id").isNotNull()
    is_valid_edge = col("src") != col("dst")

    vertex_metrics = id_counts.agg(
        sum_counts(n_rows).alias("vertex_rows"),
        sum_counts(when(~has_id, n_rows)).alias("null_id_rows"),
        count_if(has_id & (n_rows > 1)).alias("repeated_ids"),
        count_if(has_id & (col("kinds") > 1)).alias("conflicting_ids"),
    )
    edge_metrics = pair_counts.agg(
        sum_counts(n_rows).alias("edge_rows"),
        sum_counts(when(is_valid_edge.isNull(), n_rows)).alias("null_end_rows"),
        sum_counts(when(~is_valid_edge, n_rows)).alias("loop_rows"),
        count_if(is_valid_edge).alias("n_edges"),
        sum_counts(when(is_valid_edge, n_rows - 1)).alias("parallel_rows"),
    )
    valid_edges = pair_counts.filter(is_valid_edge)
    endpoint_ids = valid_edges.select(
        explode(array("src", "dst")).alias("id")
    ).distinct()
    isolated_ids = id_counts.filter(has_id).join(endpoint_ids, "id", "left_anti")
    return merge_reports(
        [
            vertex_metrics,
            edge_metrics,
            _count_dangling_edges(valid_edges, id_counts),
            isolated_ids.agg(count("*").alias("isolated_ids")),
        ]
    )


def _count_dangling_edges(edges: DataFrame, vertex_ids: DataFrame) -> DataFrame:
    edges = join_to_endpoints(
        edges, vertex_ids.selectExpr("id", "true AS known"), how="left"
    )
    src_unknown = col("src_known").isNull()
    dst_unknown = col("dst_known").isNull()
    return edges.agg(
        count_if(src_unknown != dst_unknown).alias("one_end_unknown"),
        count_if(src_unknown & dst_unknown).alias("both_ends_unknown"),
    )
