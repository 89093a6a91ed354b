"""Donation aggregates by funding source and recipient."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from giftgraph.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    sum_counts,
    sum_money,
    ratio,
)
from giftgraph.operators.cleaning import drop_self_loops, merge_parallel_edges
from giftgraph.support.frames import join_to_endpoints, union_by_name
from giftgraph.support.salting import lookup_join
from giftgraph.support.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DONOR_SKETCH_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def group_money_flows(
    people: DataFrame, donations: DataFrame, group: str = "partido"
) -> DataFrame:
    """Aggregate donations between ``people`` (unique ids) per pair of groups, treating null as a group."""
    edges = (
        drop_self_loops(donations)
        .groupBy("src", "dst")
        .agg(count("*").alias("n_donations"), sum_money("valor").alias("valor"))
    )
    return (
        join_to_endpoints(edges, materialize(people.select("id", group)))
        .groupBy(f"src_{group}", f"dst_{group}")
        .agg(
            F.sum("n_donations").alias("n_donations"),
            count("*").alias("n_edges"),
            sum_money("valor").alias("valor"),
        )
    )


def funding_sources(candidates: DataFrame, donations: DataFrame) -> DataFrame:
    """Return each candidate's total received per donor type, along with the total they donated to others."""
    candidate_ids = materialize(candidates.select("id").dropna().distinct())
    pair_totals = (
        donations.filter("dst IS NOT NULL")
        .groupBy("src", "dst")
        .agg(F.sum("valor").alias("valor"))
    )
    flagged_pairs = lookup_join(
        pair_totals,
        candidate_ids.selectExpr("id AS src", "true AS src_is_candidate"),
        ["src"],
        "left",
    )
    source_type = (
        when(col("src").isNull(), "from_unknown")
        .when(col("src") == col("dst"), "from_self")
        .when(col("src_is_candidate"), "from_candidates")
        .otherwise("from_outsiders")
    )
    candidate_donor_id = when(source_type == "from_candidates", col("src"))
    ledger_entries = array(
        struct(col("dst").alias("id"), source_type.alias("account")),
        struct(candidate_donor_id.alias("id"), lit("given_away").alias("account")),
    )
    accounts = [
        "from_self",
        "from_candidates",
        "from_outsiders",
        "from_unknown",
        "given_away",
    ]
    totals = (
        flagged_pairs.select("valor", inline(ledger_entries))
        .groupBy("id")
        .agg(
            *(
                F.sum(when(col("account") == name, col("valor"))).alias(name)
                for name in accounts
            )
        )
    )
    return candidate_ids.join(totals, "id", "left").select(
        "id",
        *(
            coalesce(name, lit(0)).cast(MONEY_TOTAL_TYPE).alias(name)
            for name in accounts
        ),
    )


def top_donors(donations: DataFrame, n_donors: int = 3) -> DataFrame:
    """Rank each recipient's top donors by net amount, with their share of its total over positive edges.

    Spark applies the rank limit in each task before the shuffle, so a hub's donors are never all
    collected into one window partition.
    """
    edges = merge_parallel_edges(donations).filter("valor > 0")
    rank = row_number().over(Window.partitionBy("dst").orderBy(desc("valor"), "src"))
    top_edges = edges.withColumn("donor_rank", rank).filter(
        col("donor_rank") <= n_donors
    )
    totals = edges.groupBy("dst").agg(F.sum("valor").alias("total"))
    return top_edges.join(totals, "dst").select(
        "dst",
        col("donor_rank").cast("bigint"),
        "src",
        "valor",
        ratio("valor", "total").alias("share"),
    )


def approx_distinct_donors(people: DataFrame, donations: DataFrame) -> DataFrame:
    """Estimate distinct donors per city, per recipient party and overall, in a single scan.

    ``people`` must have unique ids. HyperLogLog sketches are built per recipient before the join, then merged.
    """
    sketch = hll_sketch_agg(xxhash64("src"), DONOR_SKETCH_BITS)
    city_party_sketches = materialize(
        drop_self_loops(donations)
        .groupBy(col("dst").alias("id"), "cod_cidade")
        .agg(count("*").alias("n"), sketch.alias("donors"))
        .join(people.select("id", "partido"), "id", "left")
        .groupBy("cod_cidade", "partido")
        .agg(F.sum("n").alias("n"), hll_union_agg("donors").alias("donors"))
    )
    aggregations = [
        sum_counts("n").alias("n_donations"),
        hll_sketch_estimate(hll_union_agg("donors")).alias("n_donors"),
    ]

    def aggregate_by(scope: str, column: str) -> DataFrame:
        keys = lit(scope).alias("scope"), col(column).cast("string").alias("group_key")
        return (
            city_party_sketches.dropna(subset=[column])
            .groupBy(*keys)
            .agg(*aggregations)
        )

    overall = city_party_sketches.agg(
        lit("all").alias("scope"), lit("all").alias("group_key"), *aggregations
    )
    return union_by_name(
        [aggregate_by("city", "cod_cidade"), aggregate_by("party", "partido"), overall]
    )


def approx_amount_quantiles(
    people: DataFrame,
    donations: DataFrame,
    group: str = "cargo",
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles of donor-to-recipient totals per ``group`` of the recipient.

    The relative rank error is about 1 / ``accuracy``. The sketch operates on doubles, so a second
    scan maps each estimate back to its exact decimal value.
    """
    recipient_groups = people.select(col("id").alias("dst"), group).dropna()
    edges_with_group = lookup_join(
        merge_parallel_edges(donations), recipient_groups, ["dst"]
    )
    amounts = materialize(edges_with_group.select(group, "valor").dropna())
    amount_as_double = col("valor").cast("double")
    approx_quantiles = percentile_approx(
        amount_as_double, list(quantiles.values()), accuracy
    )
    estimates = materialize(
        amounts.groupBy(group)
        .agg(count("*").alias("n_edges"), approx_quantiles.alias("estimates"))
        .select(group, "n_edges", posexplode("estimates").alias("index", "estimate"))
    )
    decimal_lookup = amounts.groupBy(group, amount_as_double.alias("estimate")).agg(
        F.min("valor").alias("valor")
    )
    quantile_cols = [
        F.max(when(col("index") == index, col("valor"))).alias(name)
        for index, name in enumerate(quantiles)
    ]
    return (
        estimates.join(decimal_lookup, [group, "estimate"])
        .groupBy(group, "n_edges")
        .agg(*quantile_cols)
    )
