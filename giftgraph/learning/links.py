"""Predicting which politicians will next exchange money.

New ties form inside circles: the partners of one person, a slate, a city, or a party's candidates
for one office. The model learns each member's chance of gaining a tie to any given fellow member.
Someone's score for another is that other's best chance in a circle that they share. Neither the
learning nor the exact search for the best scores has to list the pairs of a circle.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    log,
    log1p,
    log2,
    row_number,
    sequence,
    when,
    xxhash64,
)

from giftgraph.graph import Graph
from giftgraph.learning.logistic import fit_chance
from giftgraph.operators.clustering import OPPOSITE_SIDES, list_triangles
from giftgraph.operators.degrees import ties
from giftgraph.operators.numbering import symmetrize_arcs
from giftgraph.support.frames import (
    join_to_endpoints,
    find_hubs_by_degree,
    with_global_rank,
    union_by_name,
)
from giftgraph.support.salting import (
    Hubs,
    get_partition_count,
    is_small_input,
    salted_join,
)
from giftgraph.support.scratch import materialize, materialize_measured

MAYOR = "PREFEITO"
# The kinds of circle that come from the register, and the columns that their members share.
ATTRIBUTE_GROUP_KEYS = {
    "slate": ["cod_cidade", "partido"],
    "city": ["cod_cidade"],
    "office": ["partido", "cargo"],
}


def predict_new_links(
    people: DataFrame,
    donations: DataFrame,
    as_of: datetime,
    n_suggestions: int = 10,
    rehearsal: timedelta = timedelta(days=14),
) -> DataFrame:
    """Suggest to each of ``people`` (unique ids) the likeliest new counterparties among them.

    Only filings before ``as_of`` are used. The model learns by predicting the ties that formed in
    the last ``rehearsal`` before then.
    """
    people = materialize(people.select("id", "cod_cidade", "partido", "cargo"))
    early = Graph(people, donations.filter(col("filed_at") < as_of))
    is_old = col("since") < as_of - rehearsal
    known = materialize(
        ties(early, since=F.min("filed_at")).select(
            "src", "dst", is_old.alias("is_old")
        )
    )
    counts = (
        symmetrize_arcs(known)
        .groupBy(col("node").alias("id"))
        .agg(*_count_old_and_current("degree"))
    )
    people = materialize(
        people.join(counts, "id", "left").fillna(0, ["degree", "degree_then"])
    )
    hubs = find_hubs_by_degree(people, ["id"], col("degree"))
    members = materialize(_build_memberships(people, known, hubs))
    then = [
        "size_then AS size",
        "degree_then AS degree",
        "n_ties_then AS n_old",
        "n_new",
    ]
    chance = _fit_link_probability(
        members.filter("is_old").selectExpr("kind", "cargo", *then)
    )
    placed = _rank_members(members.withColumn("chance", chance), n_suggestions)
    return _select_top_suggestions(placed, known, hubs, n_suggestions)


def _count_old_and_current(name: str) -> list[Column]:
    return [count_if("is_old").alias(f"{name}_then"), count("*").alias(name)]


def _build_memberships(people: DataFrame, known: DataFrame, hubs: Hubs) -> DataFrame:
    """List everyone's circles with their ties inside each, both now and as they were before the rehearsal.

    A tie or a membership ``is_old`` if it dates from then. ``kind`` is 0 for partners, and counts on from there.
    """
    partners = symmetrize_arcs(known).selectExpr(
        "node AS id", "xxhash64(peer) AS circle", "is_old"
    )
    founders = people.withColumn("is_old", lit(True))
    registered = (
        founders.dropna(subset=["id", *shared]).select(
            "id", xxhash64(*shared).alias("circle"), "is_old"
        )
        for shared in ATTRIBUTE_GROUP_KEYS.values()
    )
    members = union_by_name(
        rows.withColumn("kind", lit(kind))
        for kind, rows in enumerate([partners, *registered])
    )
    described = (
        union_by_name([members, _find_intra_group_ties(people, known, hubs)])
        .groupBy("circle", "id")
        .agg(
            F.max("kind").alias("kind"),
            F.max("is_old").alias("is_old"),
            count("is_old_tie").alias("n_ties"),
            expr("count_if(is_among_old AND NOT is_old_tie) AS n_new"),
            expr("count_if(is_among_old AND is_old_tie) AS n_ties_then"),
        )
    )
    sizes, n_members = materialize_measured(
        members.groupBy("circle").agg(*_count_old_and_current("size")), F.sum("size")
    )
    crowds = (
        Hubs()
        if is_small_input(members)
        else Hubs.find(sizes.selectExpr("circle", "size AS count"), n_members)
    )
    described = hubs.join(
        described, people.select("id", "cargo", "degree", "degree_then"), ["id"]
    )
    return crowds.join(described, sizes, ["circle"])


def _get_shared_group(shared: list[str]) -> Column:
    """Name the circle that both ends are in by their ``shared`` columns; null unless they agree in all."""
    agree = expr(" AND ".join(f"src_{name} = dst_{name}" for name in shared))
    return when(agree, xxhash64(*(f"src_{name}" for name in shared)))


def _find_intra_group_ties(
    people: DataFrame, known: DataFrame, hubs: Hubs
) -> DataFrame:
    """Return each tie once for either end and every ``circle`` that has both.

    A tie among someone's partners closes a triangle. It ``is_among_old`` if both memberships are.
    """
    shared_circles = map(_get_shared_group, ATTRIBUTE_GROUP_KEYS.values())
    registered = join_to_endpoints(known, people, hubs=hubs).select(
        "src",
        "dst",
        "is_old",
        explode(array(*shared_circles)).alias("circle"),
        lit(True).alias("is_among_old"),
    )
    corners = ", ".join(
        f"{x}, {y}, {x}{y}.is_old, xxhash64({corner}), {OPPOSITE_SIDES[x]}.is_old AND {OPPOSITE_SIDES[y]}.is_old"
        for corner, (x, y) in OPPOSITE_SIDES.items()
    )
    closed = list_triangles(
        known, people.selectExpr("id", "degree AS n_of_neighbors")
    ).selectExpr(f"stack(3, {corners})")
    inner = registered.filter("circle IS NOT NULL").union(closed)
    return inner.selectExpr(
        "circle",
        "explode(array(src, dst)) AS id",
        "is_old AS is_old_tie",
        "is_among_old",
    )


def _fit_link_probability(members: DataFrame) -> Column:
    """Fit to all untied pairs of every circle, as two weighted rows for each member."""
    outcomes = (
        "stack(2, true, n_new, false, size - 1 - n_old - n_new) AS (tied, n_pairs)"
    )
    traits = [lit(1), log("size"), log1p("degree"), (col("cargo") == MAYOR).cast("int")]
    kinds = range(1 + len(ATTRIBUTE_GROUP_KEYS))
    features = [when(col("kind") == kind, trait) for kind in kinds for trait in traits]
    examples = members.selectExpr("*", outcomes).filter("n_pairs > 0")
    return fit_chance(
        examples, features, col("tied"), weight=col("n_pairs") / col("size")
    )


def _rank_members(members: DataFrame, n_suggestions: int) -> DataFrame:
    """Store each member's ``place`` in the circle, likeliest first, and the last place that they need to read."""
    ranking, _ = with_global_rank(
        members.select("id", "circle", "chance", "n_ties"),
        ["circle", desc("chance"), "id"],
    )
    tops = materialize(ranking.groupBy("circle").agg(F.min("rank").alias("top")))
    return materialize(
        salted_join(ranking, tops, ["circle"]).selectExpr(
            "id",
            "circle",
            "chance",
            "rank - top AS place",
            f"n_ties + {n_suggestions} AS last_needed",
        )
    )


def _select_top_suggestions(
    placed: DataFrame, known: DataFrame, hubs: Hubs, n_suggestions: int
) -> DataFrame:
    """Pick everyone's best contenders among those not yet tied to them.

    One shuffle by ``id`` serves to merge, filter and rank the contenders. Only those of hubs take a second, so
    that they are merged and cut down in many tasks.
    """
    tied = symmetrize_arcs(known).selectExpr(
        "node AS id", "peer AS other_id", "true AS is_tied"
    )

    def offers(condition: str) -> DataFrame:
        seekers, partners = (
            hubs.with_n_shards(rows, "n").filter(condition).drop("n")
            for rows in (placed, tied)
        )
        return union_by_name(
            [_generate_candidate_pairs(seekers, placed, n_suggestions), partners]
        )

    def best(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy("id", "other_id")
            .agg(F.max("chance").alias("chance"), F.max("is_tied").alias("is_tied"))
            .filter("is_tied IS NULL")
            .withColumn(
                "place",
                row_number().over(
                    Window.partitionBy("id").orderBy(desc("chance"), "other_id")
                ),
            )
            .filter(col("place") <= n_suggestions)
            .selectExpr("id", "bigint(place) AS suggestion_rank", "other_id")
        )

    n_partitions = get_partition_count(
        placed.sparkSession, 2 * n_suggestions * placed.count()
    )
    ordinary = best(offers("n = 1").repartition(n_partitions, "id"))
    return ordinary.unionByName(best(offers("n > 1"))) if hubs else ordinary


def _generate_candidate_pairs(
    seekers: DataFrame, placed: DataFrame, n_suggestions: int
) -> DataFrame:
    """Pair the ``seekers`` with each person who could be among their best ``n_suggestions``.

    A circle is read from its top until enough strangers have been passed. Anyone further down is
    beaten by all of those, unless another circle gives them a better score and so finds them too.
    Places are joined in tiers of doubling length, since only the well-connected read far down.
    """

    def tier(place: str) -> Column:
        return floor(log2(1 + col(place) / (2 * n_suggestions)))

    tiers_needed = explode(sequence(lit(0), tier("last_needed"))).alias("tier")
    seekers = seekers.select("id", "circle", "last_needed", tiers_needed)
    others = placed.selectExpr("id AS other_id", "circle", "chance", "place")
    return (
        salted_join(
            seekers, others.withColumn("tier", tier("place")), ["circle", "tier"]
        )
        .filter("place <= last_needed AND id != other_id")
        .select("id", "other_id", "chance")
    )
