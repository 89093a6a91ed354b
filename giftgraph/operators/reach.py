"""Approximate reachability counts for all vertices at once, using HyperLogLog sketches.

Each recipient keeps a sketch of its upstream vertices and merges its donors' sketches once per hop
(Boldi and Vigna, 2013), so reachable pairs are never enumerated. Only changed sketches are propagated.
They are compressed together, since vertices downstream of the same sources have similar sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, lit, posexplode, when, xxhash64

from giftgraph.functions.arithmetic import sum_counts
from giftgraph.functions.block_sketches import (
    ADDRESS_BITS,
    RANK_BITS,
    make_pair_count_program,
    get_max_coupons,
    make_closeness_program,
)
from giftgraph.graph import Graph
from giftgraph.support.blocks import POSITION_COLUMNS, BlockPartitionedGraph
from giftgraph.support.frames import union_by_name
from giftgraph.support.salting import salted_join
from giftgraph.support.scratch import materialize

# 2^11 registers give a standard error of 2.3% and use at most 2 kB per vertex.
SKETCH_BITS = 11


def reach_by_hops(
    graph: Graph, max_hops: int = 12, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate the number of ordered pairs reachable within each number of ``hops``, including self-pairs."""
    blocks, coupons = _init_first_hop(graph, sketch_bits)
    pair_counts = blocks.run(
        make_pair_count_program(2**sketch_bits), coupons, max_hops - 1
    )
    pairs_within_hops = (
        when(col("hops") <= hops, col("n_pairs")) for hops in range(1, max_hops + 1)
    )
    return (
        union_by_name([graph.ids, pair_counts])
        .agg(
            array(
                *(count("id") + sum_counts(n_pairs) for n_pairs in pairs_within_hops)
            ).alias("totals")
        )
        .select(posexplode("totals").alias("index", "n_pairs"))
        .selectExpr("index + 1L AS hops", "n_pairs")
    )


def harmonic_closeness(graph: Graph, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimate, for each vertex, the sum of 1 / distance over all vertices that can reach it."""
    blocks, coupons = _init_first_hop(graph, sketch_bits)
    closeness = blocks.with_ids(
        blocks.run(make_closeness_program(2**sketch_bits), coupons)
    )
    return graph.ids.join(closeness, "id", "left").fillna(0.0, ["closeness"])


def _init_first_hop(
    graph: Graph, sketch_bits: int
) -> tuple[BlockPartitionedGraph, DataFrame]:
    """Partition the recipients into blocks and build the input for their initial sketches.

    Each recipient gets its ``n_donors`` and a HyperLogLog ``coupon`` for itself and for each donor.
    """
    graph.require_single()
    links = materialize(graph.links)
    recipients = materialize(links.groupBy("dst").count().toDF("id", "n_donors"))
    recipient_links = salted_join(
        links, recipients.selectExpr("id AS src"), ["src"], "left_semi"
    )
    blocks = BlockPartitionedGraph.of(
        recipients, recipient_links.withColumn("weight", lit(1))
    )

    donor_hashes = salted_join(
        links.selectExpr("dst AS id", "xxhash64(src) AS draw"), blocks.seats, ["id"]
    )
    member_hashes = donor_hashes.unionByName(
        blocks.seats.withColumn("draw", xxhash64("id"))
    )
    # A dense sketch only distinguishes addresses by register, so even a hub has few distinct coupons.
    is_dense = f"n_donors >= {get_max_coupons(2**sketch_bits)}"
    address = f"pmod(draw, if({is_dense}, {2**sketch_bits}, {2**ADDRESS_BITS}))"
    remaining_bits = (
        f"(shiftrightunsigned(draw, {ADDRESS_BITS}) | {2 ** (64 - ADDRESS_BITS)})"
    )
    coupon = f"shiftleft({address}, {RANK_BITS}) + bit_count({remaining_bits} ^ ({remaining_bits} - 1)) AS coupon"
    coupons = materialize(
        member_hashes.selectExpr(*POSITION_COLUMNS, "n_donors", coupon)
    )
    return blocks, coupons.filter(f"NOT {is_dense}").union(
        coupons.filter(is_dense).distinct()
    )
