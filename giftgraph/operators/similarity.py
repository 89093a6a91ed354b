"""Set-similarity joins that find recipients funded by the same donors.

A self-join on donor is quadratic for a committee that funds a whole party, and nearly all of the
resulting pairs share no other donor. Both searches here are exact and avoid that full self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    row_number,
    sort_array,
)

from giftgraph.functions.arithmetic import ratio
from giftgraph.graph import Graph
from giftgraph.support.frames import join_to_endpoints, with_global_rank, union_by_name
from giftgraph.support.salting import blocked_join, salted_join
from giftgraph.support.scratch import materialize

PAIR = ["id_a", "id_b"]
SIGNATURE_LENGTH = 3


def shared_donor_pairs(
    graph: Graph, min_shared: int = 3, prolific_above: int = 64, short_list: int = 16
) -> DataFrame:
    """Return the pairs of recipients with at least ``min_shared`` donors in common.

    Only donors with a bounded number of recipients are self-joined. Pairs that share only prolific
    donors are found by matching on combinations of those donors.

    Args:
        graph: The donation graph.
        min_shared: The minimum number of common donors per pair.
        prolific_above: Donors with more recipients than this are prolific. Affects performance only.
        short_list: The maximum number of prolific donors in a short list. Affects performance only.
    """
    gifts, donor_counts = _get_eligible_edges(graph, min_shared)
    is_prolific = col("fan") > prolific_above
    regular_edges, prolific_edges = (
        gifts.filter(condition).select("src", "dst")
        for condition in (~is_prolific, is_prolific)
    )
    prolific_counts = materialize(
        prolific_edges.groupBy("dst").agg(count("*").alias("size"))
    )

    left, right = (regular_edges.toDF("src", name) for name in PAIR)
    candidate_dfs = [
        left.join(right, "src")
        .filter("id_a < id_b")
        .select(*PAIR, lit(1).alias("n_shared")),
        _prolific_donor_candidates(
            prolific_edges, prolific_counts, min_shared, short_list
        ),
    ]
    partial_counts = materialize(
        union_by_name(candidate_dfs)
        .groupBy(*PAIR)
        .agg(count("n_shared").alias("n_shared"))
    )
    max_prolific_overlap = expr("least(nvl(size_a, 0), nvl(size_b, 0))")
    candidates = materialize(
        _with_sizes(partial_counts, prolific_counts).filter(
            col("n_shared") + max_prolific_overlap >= min_shared
        )
    )
    verified_pairs = materialize(
        union_by_name([candidates, _count_shared(candidates, prolific_edges)])
        .groupBy(*PAIR)
        .agg(F.sum("n_shared").alias("n_shared"))
        .filter(col("n_shared") >= min_shared)
    )
    return _with_sizes(verified_pairs, donor_counts).select(
        *PAIR, "n_shared", _jaccard(col("n_shared")).alias("jaccard")
    )


def similar_recipients(
    graph: Graph, min_jaccard: float = 0.5, min_donors: int = 5
) -> DataFrame:
    """Return recipient pairs with at least ``min_donors`` donors each and similarity of at least ``min_jaccard``."""
    gifts, _ = _get_eligible_edges(graph, min_donors)
    candidates = materialize(_similar_candidates(gifts, min_jaccard))
    pairs = _count_shared(candidates, gifts.select("src", "dst"))
    return pairs.select(*PAIR, _jaccard(col("n_shared")).alias("jaccard")).filter(
        col("jaccard") >= min_jaccard
    )


def _similar_candidates(gifts: DataFrame, min_jaccard: float) -> DataFrame:
    """Generate the candidate pairs that could reach ``min_jaccard``, using prefix filtering.

    ``gifts`` must include the donor's fan-out (``fan``) and the recipient's donor count (``size``).
    With donors sorted rarest first, a matching pair must share one early enough that sufficient donors
    remain in both lists (Xiao et al., 2008). A national committee sorts last, so it generates no pairs.
    """
    ranked, _ = with_global_rank(gifts, ["dst", desc("fan"), "src"])
    min_ranks = ranked.groupBy("dst").agg(F.min("rank").alias("top"))
    positions = salted_join(ranked, min_ranks, ["dst"]).selectExpr(
        "src", "dst", "size", "rank - top + 1 AS remaining"
    )
    prefixes = materialize(positions.filter(ratio("remaining", "size") >= min_jaccard))
    # The shorter list of a pair needs at least as much overlap as it would with a list of equal length.
    index_prefixes = prefixes.filter(
        _jaccard(col("remaining"), "size", "size") >= min_jaccard
    )
    sorted_pair = sort_array(
        expr("array(struct(dst, size), struct(other AS dst, other_size AS size))")
    )
    return (
        blocked_join(
            prefixes,
            index_prefixes.toDF("src", "other", "other_size", "other_remaining"),
            ["src"],
        )
        .filter("other_size < size OR (other_size = size AND other < dst)")
        .filter(
            _jaccard(least("remaining", "other_remaining"), "size", "other_size")
            >= min_jaccard
        )
        .select(
            sorted_pair[0]["dst"],
            sorted_pair[1]["dst"],
            sorted_pair[0]["size"],
            sorted_pair[1]["size"],
        )
        .toDF(*PAIR, "size_a", "size_b")
        .distinct()
    )


def _get_eligible_edges(graph: Graph, min_donors: int) -> tuple[DataFrame, DataFrame]:
    """Return the edges from donors shared by eligible recipients, and each recipient's donor count (``size``).

    A recipient is eligible if it has at least ``min_donors`` donors.
    """
    graph.require_single()
    links = materialize(graph.links)
    donor_counts = materialize(
        links.groupBy("dst")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_donors)
    )
    eligible_edges = materialize(salted_join(links, donor_counts, ["dst"]))
    fan_outs = (
        eligible_edges.groupBy("src").agg(count("*").alias("fan")).filter("fan > 1")
    )
    return materialize(salted_join(eligible_edges, fan_outs, ["src"])), donor_counts


def _prolific_donor_candidates(
    prolific_edges: DataFrame,
    prolific_counts: DataFrame,
    min_shared: int,
    short_list: int,
) -> DataFrame:
    """Find every pair that could reach ``min_shared`` through prolific donors alone.

    Short lists are joined on donor combinations (signatures), so smaller overlaps produce no
    candidates (Deng et al., 2018). A long list has too many combinations and is joined on individual
    donors instead, skipping the most prolific ones, which could not reach ``min_shared`` by themselves.
    """
    donor_lists = salted_join(
        prolific_edges, prolific_counts.filter(col("size") >= min_shared), ["dst"]
    )
    donor_lists = materialize(
        donor_lists.withColumn("is_short", col("size") <= short_list)
    )

    fan_outs = donor_lists.groupBy("src").agg(count("*").alias("fan"))
    long_lists = donor_lists.filter("NOT is_short").select("src", "dst")
    rank = row_number().over(Window.partitionBy("dst").orderBy(desc("fan"), "src"))
    skipped_edges = (
        salted_join(long_lists, fan_outs, ["src"])
        .withColumn("rank", rank)
        .filter(col("rank") < min_shared)
    )
    probe_edges = materialize(
        long_lists.join(skipped_edges, ["src", "dst"], "left_anti")
    )
    long_list_candidates = (
        blocked_join(
            donor_lists.selectExpr("src", "dst AS other"), probe_edges, ["src"]
        )
        .filter("dst != other")
        .selectExpr("least(dst, other) AS id_a", "greatest(dst, other) AS id_b")
    )
    return _match_by_signature(
        donor_lists.filter("is_short"), min(min_shared, SIGNATURE_LENGTH)
    ).union(long_list_candidates)


def _match_by_signature(gifts: DataFrame, signature_length: int) -> DataFrame:
    """Pair recipients that share ``signature_length`` donors, deduplicated on their smallest common signature."""
    signatures = gifts.groupBy("dst").agg(
        sort_array(collect_list("src")).alias("donors")
    )
    signature_columns = [f"donor{index}" for index in range(signature_length)]
    for index, column in enumerate(signature_columns):
        signatures = signatures.withColumn(column, explode("donors"))
        if index:
            signatures = signatures.filter(
                col(signature_columns[index - 1]) < col(column)
            )
    signatures = materialize(signatures)
    left, right = (
        signatures.toDF(f"id_{side}", f"donors_{side}", *signature_columns)
        for side in "ab"
    )
    is_min_signature = F.slice(
        array_intersect("donors_a", "donors_b"), 1, signature_length
    ) == array(*signature_columns)
    return (
        blocked_join(left, right, signature_columns)
        .filter((col("id_a") < col("id_b")) & is_min_signature)
        .select(*PAIR)
    )


def _count_shared(pairs: DataFrame, gifts: DataFrame) -> DataFrame:
    """Count the donors in ``gifts`` shared by each materialized pair, scanning the shorter donor list."""
    group_keys = [*PAIR, "size_a", "size_b"]
    oriented_pairs = pairs.filter("size_a > 0 AND size_b > 0").selectExpr(
        *group_keys,
        "if(size_a <= size_b, id_a, id_b) AS dst",
        "if(size_a <= size_b, id_b, id_a) AS other",
    )
    return (
        blocked_join(gifts, oriented_pairs, ["dst"])
        .join(gifts.withColumnRenamed("dst", "other"), ["src", "other"], "left_semi")
        .groupBy(*group_keys)
        .agg(count("*").alias("n_shared"))
    )


def _with_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    pair_edges = pairs.withColumnsRenamed({"id_a": "src", "id_b": "dst"})
    joined = join_to_endpoints(
        pair_edges, sizes.withColumnRenamed("dst", "id"), how="left"
    )
    return joined.withColumnsRenamed(
        {"src": "id_a", "dst": "id_b", "src_size": "size_a", "dst_size": "size_b"}
    )


def _jaccard(
    overlap: Column, size: str = "size_a", other_size: str = "size_b"
) -> Column:
    return ratio(overlap, col(size) + col(other_size) - overlap)
