"""Exact Jaccard similarity join over materialized sets with ``node``, ``size`` and ``shingles`` columns."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
)

from giftgraph.support.salting import Hubs, blocked_join, lookup_join
from giftgraph.support.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
)

LARGE_GROUP = 64
PARITY_WORDS = range(16)


def is_similar(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Return whether the given overlap and set sizes meet the Jaccard ``threshold``, using integer arithmetic."""
    weight = threshold.numerator + threshold.denominator
    return weight * overlap.cast("long") >= threshold.numerator * (size + other_size)


def confirm(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, int]:
    """Materialize and count the distinct (``src``, ``dst``) pairs whose full sets meet the ``threshold``."""
    pairs, n_pairs = materialize_counted(pairs.distinct())
    if n_pairs == 0:
        return pairs, 0
    endpoints = pairs.select(explode(array("src", "dst")).alias("node"))
    hot_keys = Hubs.find(endpoints.groupBy("node").count(), n_pairs)
    for join_key in ("src", "dst"):
        keyed_sets = sets.select(
            col("node").alias(join_key),
            struct("size", "shingles").alias(f"{join_key}_set"),
        )
        pairs = hot_keys.renamed("node", join_key).join(pairs, keyed_sets, [join_key])
    overlap = F.size(array_intersect("src_set.shingles", "dst_set.shingles"))
    is_match = is_similar(overlap, col("src_set.size"), col("dst_set.size"), threshold)
    return materialize_counted(pairs.filter(is_match).select("src", "dst"))


def find_cross_group_candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs that include every similar pair of sets with different ``root`` values.

    With shingles sorted by ascending frequency, two similar sets must share a shingle early enough that
    the remaining shingles can still meet the threshold (prefix and positional filters; Xiao et al., 2008).
    Shingles unique to one group sort first, so sets that share only a common passage produce no candidates.

    The ``room`` column is a blocking key. Each large group is indexed in its own block, which is probed
    only by sets from other groups, so pairs within a large group are never compared. All small groups
    share one block.
    """
    prefixes, n_prefixes = materialize_counted(_build_prefixes(sets, threshold))
    if n_prefixes == 0:
        return prefixes.selectExpr("node AS src", "node AS dst")
    size = col("size")
    remaining = col("remaining")
    large_groups = (
        sets.groupBy("root")
        .count()
        .filter(col("count") > LARGE_GROUP)
        .selectExpr("root", "root AS room")
    )
    # Index the smaller set of each pair (``host``). It needs at least as much overlap as with an equal-sized set.
    index = lookup_join(
        prefixes.filter(is_similar(remaining, size, size, threshold)),
        large_groups,
        ["root"],
        "left",
    ).selectExpr(
        "shingle",
        "nvl(room, -1) AS room",
        "struct(node, root, size, remaining, n_shared, parity) AS host",
    )
    block_bounds = index.groupBy("shingle", "room").agg(
        expr("struct(min(host.size) AS size, max(host.remaining) AS remaining) AS host")
    )
    indexed_size = col("host.size")
    can_match = (indexed_size <= size) & is_similar(
        least(remaining, "host.remaining"), size, indexed_size, threshold
    )
    probes = Hubs.find(prefixes.groupBy("shingle").count(), n_prefixes).join(
        prefixes, block_bounds, ["shingle"]
    )
    probes = materialize(
        probes.filter((col("root") != col("room")) & can_match).drop("host")
    )
    return (
        blocked_join(index, probes, ["shingle", "room"])
        .filter((col("root") != col("host.root")) & can_match)
        .filter(
            is_similar(_compute_parity_overlap_bound(), size, indexed_size, threshold)
        )
        .selectExpr("least(node, host.node) AS src", "greatest(node, host.node) AS dst")
    )


def _compute_parity_overlap_bound() -> Column:
    """Compute an upper bound on a pair's overlap from its parity bitmaps' Hamming distance (Sandes et al., 2020).

    The other filters are ineffective when many sets fall just below the threshold. This bound prunes
    those pairs inside the join, before any data is shuffled for them.
    """
    hamming_distance = " + ".join(
        f"bit_count(parity[{word}] ^ host.parity[{word}])" for word in PARITY_WORDS
    )
    return expr(f"(n_shared + host.n_shared - ({hamming_distance})) DIV 2")


def _build_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix shingles that also occur in another group, with the ``remaining`` shingle count.

    ``n_shared`` counts all of the set's shingles that occur in other groups. Each of them flips one bit of
    the ``parity`` bitmap.
    """
    postings = sets.select("node", "root", "size", explode("shingles").alias("shingle"))
    counts = postings.groupBy("shingle").agg(
        count("*").alias("count"), (F.min("root") < F.max("root")).alias("is_shared")
    )
    repeated, n_repeated = materialize_measured(
        counts.filter("count > 1"), F.sum("count")
    )
    hot_keys = Hubs.find(repeated.drop("is_shared"), n_repeated)
    node_window = Window.partitionBy("node")
    frequency_window = node_window.orderBy(desc("count"), "shingle")
    word_index = pmod(shiftright("shingle", 6), len(PARITY_WORDS))
    bit_mask = expr("shiftleft(1L, int(shingle & 63))")
    parity = array(
        *(
            bit_xor(when(word_index == word, bit_mask).otherwise(0)).over(node_window)
            for word in PARITY_WORDS
        )
    )
    remaining = col("remaining")
    return (
        hot_keys.join(
            postings, repeated.filter("is_shared").drop("is_shared"), ["shingle"]
        )
        .withColumn("remaining", row_number().over(frequency_window))
        .withColumns({"n_shared": count("*").over(node_window), "parity": parity})
        .filter(is_similar(remaining, col("size"), remaining, threshold))
        .drop("count")
    )
