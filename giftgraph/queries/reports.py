"""Queries that combine multiple graph metrics into one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftgraph.operators.cleaning import split_graph
from giftgraph.plans import summary
from giftgraph.queries.catalog import query
from giftgraph.queries.election import CITY, ElectionDataset
from giftgraph.sources.stored import StoredTable
from giftgraph.support.scratch import scratch_path


@query
def network_summary(spark: SparkSession, folder: str, city: str = CITY) -> DataFrame:
    """Report the eight structural metrics of one city's network in one row."""
    return summary.network_summary(ElectionDataset(spark, folder).city_graph(city))


@query
def city_network_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Report the eight structural metrics for every city, so that cities can be compared."""
    return summary.network_summary(ElectionDataset(spark, folder).city_graphs())


@query
def null_model_comparison(
    spark: SparkSession, folder: str, city: str = CITY
) -> DataFrame:
    """Compare one city's metrics with five random rewirings, to show what degrees alone explain."""
    return summary.null_model_comparison(
        ElectionDataset(spark, folder).city_graph(city)
    )


@query
def party_cohesion(spark: SparkSession, folder: str) -> DataFrame:
    """Report cohesion metrics for the subgraph induced by each party's candidates."""
    election = ElectionDataset(spark, folder)
    return summary.cohesion_summary(
        split_graph(election.people("partido"), election.donations, "partido")
    )


@query
def vertex_profile_table(
    spark: SparkSession, folder: str, city: str = CITY, output: str | None = None
) -> DataFrame:
    """Write all per-vertex metrics of one city's network, overwriting any existing table."""
    election = ElectionDataset(spark, folder)
    profiles = summary.vertex_profiles(
        election.city_graph(city), election.registrations(city)
    )
    return StoredTable(spark, output or scratch_path(spark, "profiles")).replace(
        profiles
    )
