"""Temporal graph metrics: weekly growth and comparisons between elections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    weekday,
)

from giftgraph.functions.arithmetic import ratio
from giftgraph.graph import Graph
from giftgraph.operators.cleaning import drop_self_loops
from giftgraph.operators.clustering import list_triangles
from giftgraph.operators.degrees import ties
from giftgraph.support.frames import merge_reports, union_by_name
from giftgraph.support.scratch import materialize


def weekly_growth(edges: DataFrame, day: str = "day") -> DataFrame:
    """Compute cumulative graph metrics as of the end of each ``week`` with at least one edge.

    Instead of building weekly snapshots, this counts every vertex, edge, tie and triangle once, in
    the week it first appears, and takes running totals over the one row per week.
    """
    week_start = date_sub(day, weekday(day)).alias("week")
    dated_edges = materialize(
        drop_self_loops(edges).select("src", "dst", week_start)
    ).dropna()
    distinct_edges = dated_edges.groupBy("src", "dst").agg(F.min("week").alias("week"))
    graph_ties = materialize(ties(Graph.from_edges(dated_edges), week=F.min("week")))
    vertices = materialize(
        graph_ties.select(explode(array("src", "dst")).alias("id"), "week")
        .groupBy("id")
        .agg(F.min("week").alias("week"), count("*").alias("n_of_neighbors"))
    )
    triangles = list_triangles(graph_ties, vertices).selectExpr(
        "greatest(ab.week, ac.week, bc.week) AS week"
    )
    first_seen_by_metric = {
        "n_vertices": vertices,
        "n_edges": distinct_edges,
        "n_ties": graph_ties,
        "n_triangles": triangles,
    }
    weekly_counts = [
        df.groupBy("week").agg(count("*").alias(name))
        for name, df in first_seen_by_metric.items()
    ]
    running_totals = {
        name: F.sum(name).over(Window.orderBy("week")) for name in first_seen_by_metric
    }
    avg_degree = ratio(2 * col("n_ties"), "n_vertices").alias("avg_degree")
    return (
        merge_reports([dated_edges.select("week").distinct(), *weekly_counts], ["week"])
        .fillna(0)
        .withColumns(running_totals)
        .select("week", "n_vertices", "n_edges", avg_degree, "n_triangles")
    )


def compare_elections(
    previous_graph: Graph, current_graph: Graph, attribute: str = "partido"
) -> DataFrame:
    """Return both values of ``attribute`` and donor retention counts for the ids in both vertex tables.

    Each vertex table must have unique ids. Donors do not need to appear in the vertex tables.
    """
    donations = union_by_name(
        drop_self_loops(graph.edges).select("src", "dst", lit(True).alias(period))
        for period, graph in (("before", previous_graph), ("now", current_graph))
    )
    donor_counts = (
        donations.groupBy("src", "dst")
        .agg(F.max("before").alias("before"), F.max("now").alias("now"))
        .groupBy(col("dst").alias("id"))
        .agg(
            count("before").alias("donors_before"),
            count("now").alias("donors_now"),
            count_if(col("before") & col("now")).alias("donors_kept"),
        )
    )
    previous_vertices = previous_graph.vertices.select(
        "id", col(attribute).alias(f"{attribute}_before")
    )
    current_vertices = current_graph.vertices.select(
        "id", col(attribute).alias(f"{attribute}_now")
    )
    return (
        previous_vertices.join(current_vertices, "id")
        .join(donor_counts, "id", "left")
        .fillna(0, donor_counts.columns[1:])
    )
