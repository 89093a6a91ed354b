"""Money flow analysis: backbone extraction and tracing funds to their origin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, greatest, posexplode, when

from giftgraph.functions.arithmetic import ratio
from giftgraph.functions.block_amounts import make_amount_propagation_program
from giftgraph.operators.cleaning import merge_parallel_edges
from giftgraph.support.blocks import BlockPartitionedGraph
from giftgraph.support.frames import join_to_endpoints, with_global_rank
from giftgraph.support.salting import lookup_join, salted_join
from giftgraph.support.scratch import materialize

# Ensures an edge exactly at the significance level passes despite floating-point rounding.
SIGNIFICANCE_TOLERANCE = 1e-9


def extract_disparity_backbone(donations: DataFrame, level: float = 0.05) -> DataFrame:
    """Filter the edges with a positive total to those that are significant for their donor or recipient.

    Applies the disparity filter (Serrano et al., 2009): one of a vertex's k >= 2 edges is significant if
    a uniformly random split of their total would give it at least its observed share with probability at
    most ``level``. ``for_src`` and ``for_dst`` flag the endpoints for which the edge is significant.
    """
    edges = materialize(merge_parallel_edges(donations).filter("valor > 0"))

    def is_significant(total_col: str, count_col: str) -> Column:
        p_value = (1 - ratio("valor", total_col)) ** (col(count_col) - 1)
        return (col(count_col) > 1) & (p_value < level + SIGNIFICANCE_TOLERANCE)

    return (
        join_to_endpoints(edges, materialize(_aggregate_account_totals(edges)))
        .withColumn("for_src", is_significant("src_given", "src_n_given"))
        .withColumn("for_dst", is_significant("dst_received", "dst_n_received"))
        .filter("for_src OR for_dst")
        .select("src", "dst", "valor", "for_src", "for_dst")
    )


def trace_origins(
    people: DataFrame, donations: DataFrame, group: str = "partido", max_hops: int = 20
) -> DataFrame:
    """Break down each recipient's funds by the ``group`` of the original donor, treating null as a group.

    ``people`` must have unique ids, and only donations with a positive amount are used. Any amount donated
    in excess of the amount received counts as the donor's own funds. Each donation inherits its donor's
    origin distribution, and funds are traced for up to ``max_hops`` hops. Donors who receive nothing only
    seed the initial state, so the loop iterates over recipients alone. It propagates whole origin vectors,
    once per block of recipients rather than once per donation.
    """
    edges = materialize(merge_parallel_edges(donations.filter("valor > 0")))
    accounts = _aggregate_account_totals(edges).join(
        people.select("id", col(group).alias("origin")), "id", "left"
    )
    # Wrap the origin in an array to make the join key null-safe.
    accounts = materialize(
        accounts.selectExpr("id", "given", "received", "array(origin) AS origin")
    )
    origin_codes = with_global_rank(accounts.select("origin").distinct(), ["origin"])[
        0
    ].selectExpr("origin", "int(rank) AS code")
    donors = lookup_join(
        accounts.filter("given IS NOT NULL"), origin_codes, ["origin"]
    ).withColumnRenamed("id", "src")
    weighted_edges = materialize(
        salted_join(edges, donors, ["src"]).select(
            "src",
            "dst",
            ratio("valor", greatest("given", "received")).alias("weight"),
            "code",
            expr("double(given - nvl(received, 0)) AS own"),
            col("received").isNotNull().alias("relays"),
        )
    )
    recipients = accounts.filter("received IS NOT NULL").select("id")
    block_graph = BlockPartitionedGraph.of(
        recipients, weighted_edges.filter("relays").select("src", "dst", "weight")
    )
    direct_amounts = (
        weighted_edges.filter("own > 0")
        .groupBy(col("dst").alias("id"), "code")
        .agg(expr("sum(own * weight) AS valor"))
        .join(block_graph.seats, "id")
    )
    origin_vectors = block_graph.with_ids(
        block_graph.run(
            make_amount_propagation_program(), direct_amounts.drop("id"), max_hops - 1
        )
    )
    received_amounts = origin_vectors.selectExpr(
        "id", "inline(arrays_zip(code, valor))"
    )
    return lookup_join(received_amounts, origin_codes, ["code"]).select(
        "id", col("origin")[0].alias(f"origin_{group}"), "valor"
    )


def _aggregate_account_totals(edges: DataFrame) -> DataFrame:
    """Return the count and total amount of outgoing and incoming edges per ``id``."""
    endpoints = edges.select(
        posexplode(array("src", "dst")).alias("side", "id"), "valor"
    )
    given, received = (when(col("side") == side, col("valor")) for side in (0, 1))
    return endpoints.groupBy("id").agg(
        count(given).alias("n_given"),
        F.sum(given).alias("given"),
        count(received).alias("n_received"),
        F.sum(received).alias("received"),
    )
