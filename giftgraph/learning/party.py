"""Infer a candidate's party from their donors and recipients."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, log, log1p

from giftgraph.functions.arithmetic import sum_counts
from giftgraph.functions.hashing import is_held_out
from giftgraph.graph import Graph
from giftgraph.learning.logistic import fit_chance
from giftgraph.operators.communities import weighted_mode
from giftgraph.operators.degrees import stored_ties
from giftgraph.operators.numbering import symmetrize_arcs
from giftgraph.support.frames import union_by_name
from giftgraph.support.salting import SHARD, Hubs, lookup_join
from giftgraph.support.scratch import materialize, materialize_counted
from giftgraph.support.session import shuffle_partitions

EVIDENCE = ("n_direct", "direct_share", "n_indirect", "indirect_share")
EVIDENCE_DIGITS = 9
OPTIONS_PER_TASK = 1_000_000


def predict_party(people: DataFrame, donations: DataFrame) -> DataFrame:
    """Predict the ``partido`` of each row of ``people``, which must have unique ids.

    Every party within two hops of a person is an option. A model trained on the people who are not
    ``held_out`` scores the options, and the highest-scoring one is returned as ``predicted``.
    People with no options default to the largest party.
    """
    people = materialize(
        people.select("id", "partido", is_held_out(col("id")).alias("held_out"))
    )
    train_labels = people.filter("NOT held_out").select("id", "partido").dropna()
    party_sizes = materialize(
        train_labels.groupBy("partido").agg(count("*").alias("party_size"))
    )
    options, n_options = materialize_counted(
        lookup_join(
            _build_party_features(people, train_labels, donations),
            party_sizes,
            ["partido"],
        )
    )

    examples = options.filter("own IS NOT NULL")
    features = [*map(log1p, EVIDENCE), log("party_size")]
    probability = fit_chance(examples, features, col("partido") == col("own"))
    scored = _repartition_by_row_count(
        options.select("id", "partido", probability.alias("chance")), n_options, "id"
    )
    top_parties = scored.groupBy("id").agg(weighted_mode("partido", "chance"))
    largest_party = (
        party_sizes.agg(weighted_mode("partido", "party_size")).first().partido
    )
    predicted = coalesce("predicted", lit(largest_party))
    return people.join(top_parties.toDF("id", "predicted"), "id", "left").withColumn(
        "predicted", predicted
    )


def _build_party_features(
    people: DataFrame, train_labels: DataFrame, donations: DataFrame
) -> DataFrame:
    """Compute per-party counts and shares among each person's one-hop and two-hop neighbours.

    The second hop joins each intermediate vertex's aggregated party counts rather than its individual
    edges. A person's own training label is subtracted from those counts to prevent label leakage.
    ``own`` holds that label, and is null for people outside the training set.
    """
    ties = stored_ties(Graph.from_edges(donations))
    arcs = symmetrize_arcs(ties).select("node", "peer")
    hubs = Hubs.of_ends(ties)
    node_hubs = hubs.renamed("id", "node")
    peer_hubs = hubs.renamed("id", "peer")
    neighbor_labels = peer_hubs.join(
        arcs, train_labels.toDF("peer", "partido"), ["peer"]
    )
    counts = materialize(neighbor_labels.groupBy("node", "partido").count())
    totals = counts.groupBy("node").agg(F.sum("count").alias("total"))
    party_counts = materialize(counts.join(totals, "node"))
    targets = people.selectExpr("id AS peer", "if(held_out, NULL, partido) AS own")
    direct = party_counts.join(
        targets.withColumnRenamed("peer", "node"), "node"
    ).selectExpr(
        "node AS id",
        "own",
        "partido",
        "count AS n_direct",
        "count / total AS direct_share",
    )
    target_arcs = materialize(peer_hubs.join(arcs, targets, ["peer"]))
    join_sizes = (
        union_by_name([target_arcs, party_counts])
        .groupBy("node")
        .agg(expr("(count(peer) + 1) * (count(partido) + 1) AS n"))
    )
    estimated_rows = join_sizes.agg(sum_counts("n")).first()[0]
    salted_key = ["node", SHARD]
    indirect = (
        _repartition_by_row_count(
            node_hubs.deal(target_arcs), estimated_rows, *salted_key
        )
        .join(node_hubs.copy(party_counts).hint("merge"), salted_key)
        .withColumn("n_others", expr("count - int(own <=> partido)"))
        .filter("n_others > 0")
        .selectExpr(
            "peer AS id",
            "own",
            "partido",
            "1 AS n_indirect",
            "n_others / (total - int(own IS NOT NULL)) AS indirect_share",
        )
    )
    option_key = ["id", "own", "partido"]
    evidence = union_by_name([direct, indirect])
    if hubs:
        # A hub's options have too many rows for one task, so pre-aggregate them before the shuffle.
        evidence = hubs.with_n_shards(evidence, "n_shards")
        subtotals = (
            evidence.filter("n_shards > 1")
            .groupBy(*option_key)
            .agg(*(F.sum(name).alias(name) for name in EVIDENCE))
        )
        evidence = subtotals.unionByName(
            evidence.filter("n_shards = 1").drop("n_shards")
        )
    sums = [F.round(F.sum(name), EVIDENCE_DIGITS).alias(name) for name in EVIDENCE]
    return (
        _repartition_by_row_count(evidence, estimated_rows, *option_key)
        .groupBy(*option_key)
        .agg(*sums)
    )


def _repartition_by_row_count(rows: DataFrame, n_rows: int, *key: str) -> DataFrame:
    """Repartition by ``key`` into enough partitions to process ``n_rows`` with bounded memory per task."""
    return rows.repartition(
        max(shuffle_partitions(rows.sparkSession), ceil(n_rows / OPTIONS_PER_TASK)),
        *key,
    )
