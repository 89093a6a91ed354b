"""Assortative mixing: correlations between the degrees or attributes of edge endpoints."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    struct,
)

from giftgraph.functions.arithmetic import sum_counts, pearson, ratio
from giftgraph.graph import EDGE_ORIENTATIONS, Graph, once_per_graph
from giftgraph.operators.degrees import has_edge_to, ties_with_degrees
from giftgraph.support.frames import join_to_endpoints, union_by_name
from giftgraph.support.scratch import materialize

DEGREE_DIRECTIONS = ("in", "out")


def edge_degrees(graph: Graph) -> DataFrame:
    """Return each edge with the in- and out-degrees of both endpoints and their summed excess degrees.

    The excess degree is ``max(degree - 1, 0)``.
    """

    def sum_excess_degrees(direction: str) -> Column:
        src_excess, dst_excess = (
            greatest(col(f"{endpoint}_{direction}_degree") - 1, lit(0))
            for endpoint in ("src", "dst")
        )
        return src_excess + dst_excess

    return links_with_degrees(graph).withColumns(
        {
            f"excess_{direction}": sum_excess_degrees(direction)
            for direction in DEGREE_DIRECTIONS
        }
    )


@once_per_graph
def links_with_degrees(graph: Graph) -> DataFrame:
    """Return the distinct edges with the in- and out-degrees of both endpoints."""

    def build_edge_struct(src_col: str, dst_col: str) -> Column:
        endpoint_cols = {"src": src_col, "dst": dst_col}
        degree_cols = [
            col(f"{endpoint_cols[endpoint]}_{direction}_degree").alias(
                f"{endpoint}_{direction}_degree"
            )
            for endpoint, direction in product(endpoint_cols, DEGREE_DIRECTIONS)
        ]
        edge_exists = has_edge_to(src_col, dst_col).alias("present")
        return struct(
            col(src_col).alias("src"),
            col(dst_col).alias("dst"),
            *degree_cols,
            edge_exists,
        )

    return (
        ties_with_degrees(graph)
        .select(
            *graph.by,
            inline(
                array(build_edge_struct("src", "dst"), build_edge_struct("dst", "src"))
            ),
        )
        .filter("present")
        .drop("present")
    )


def edge_excess_degrees(graph: Graph) -> DataFrame:
    """Return each edge with only the summed excess degrees of its endpoints."""
    return edge_degrees(graph).select(
        *graph.by, "src", "dst", "excess_in", "excess_out"
    )


def assortativity(graph: Graph) -> DataFrame:
    """Compute the Pearson correlation between summed excess in-degree and out-degree across edges.

    Both endpoints contribute to both variables, so this is not the standard coefficient and is not
    comparable with published values. Use ``directed_assortativity`` for the standard coefficients.
    """
    coefficient = pearson("excess_in", "excess_out").alias("assortativity")
    return edge_degrees(graph).groupBy(*graph.by).agg(coefficient)


def directed_assortativity(graph: Graph) -> DataFrame:
    """Correlate the donor's in- and out-degree with each of the recipient's (Foster et al., 2010)."""
    coefficient_structs = [
        struct(
            lit(src_direction).alias("src_kind"),
            lit(dst_direction).alias("dst_kind"),
            pearson(f"src_{src_direction}_degree", f"dst_{dst_direction}_degree").alias(
                "coefficient"
            ),
        )
        for src_direction, dst_direction in product(
            DEGREE_DIRECTIONS, DEGREE_DIRECTIONS
        )
    ]
    coefficients = (
        edge_degrees(graph)
        .groupBy(*graph.by)
        .agg(array(*coefficient_structs).alias("rows"))
    )
    return coefficients.select(*graph.by, inline("rows"))


def mean_neighbor_degrees(graph: Graph) -> DataFrame:
    """Compute the mean undirected degree of each non-isolated vertex's neighbours."""
    endpoint_structs = [
        struct(
            col(endpoint).alias("id"), col(f"{neighbor}_n_of_neighbors").alias("degree")
        )
        for endpoint, neighbor in EDGE_ORIENTATIONS
    ]
    return (
        ties_with_degrees(graph)
        .select(*graph.by, inline(array(*endpoint_structs)))
        .groupBy(*graph.key)
        .agg(avg("degree").alias("mean_neighbor_degree"))
    )


def attribute_assortativity(
    vertices: DataFrame, edges: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compute the categorical assortativity coefficient of each attribute (Newman, 2003).

    ``vertices`` must have unique ids. Each attribute uses only the edges where both endpoint values are non-null.
    """
    edges_with_attributes = join_to_endpoints(
        Graph.from_edges(edges).links, materialize(vertices.select("id", *attributes))
    )
    endpoint_structs = [
        struct(
            lit(name).alias("attribute"),
            col(f"{endpoint}_{name}").cast("string").alias("value"),
            lit(endpoint == "src").alias("starts"),
            (col(f"src_{name}") == col(f"dst_{name}")).alias("same"),
        )
        for name, endpoint in product(attributes, ("src", "dst"))
    ]
    is_src = col("starts")
    is_same_value = col("same")
    value_counts = (
        edges_with_attributes.select(inline(array(*endpoint_structs)))
        .filter(is_same_value.isNotNull())
        .groupBy("attribute", "value")
        .agg(
            count_if(is_src).alias("n_starting"),
            count_if(~is_src).alias("n_ending"),
            count_if(is_src & is_same_value).alias("n_same"),
        )
    )
    all_attributes = edges.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(attributes))).alias("attribute")
    )
    n_edges = sum_counts("n_starting")
    observed_share = ratio(F.sum("n_same"), n_edges)
    expected_share = ratio(
        F.sum(col("n_starting").cast("double") * col("n_ending")), F.pow(n_edges, 2)
    )
    return (
        union_by_name([value_counts, all_attributes])
        .groupBy("attribute")
        .agg(
            n_edges.alias("n_edges"),
            observed_share.alias("same_share"),
            ratio(observed_share - expected_share, 1 - expected_share).alias(
                "coefficient"
            ),
        )
    )
