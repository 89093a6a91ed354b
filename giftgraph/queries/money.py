"""Queries on donation amounts and donors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftgraph.graph import Graph
from giftgraph.operators import flows, funding, history, motifs, similarity
from giftgraph.operators.cleaning import dedupe_vertices
from giftgraph.queries.catalog import query
from giftgraph.queries.election import ElectionDataset
from giftgraph.sources.delimited import (
    CANDIDATE_LAYOUT,
    DONATION_LAYOUT,
    get_valid_rows,
    parse_lines,
)
from giftgraph.sources.tables import read_table


@query
def party_money_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate donations between politicians by donor party and recipient party."""
    election = ElectionDataset(spark, folder)
    return funding.group_money_flows(election.people("partido"), election.donations)


@query
def candidate_funding_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each candidate's funding by source: self, other candidates and non-candidates."""
    election = ElectionDataset(spark, folder)
    return funding.funding_sources(election.candidates, election.donations)


@query
def top_donors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each recipient's top three donors and their shares of the total received."""
    return funding.top_donors(ElectionDataset(spark, folder).donations)


@query
def approx_distinct_donors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct donors per city, per party and overall."""
    election = ElectionDataset(spark, folder)
    return funding.approx_distinct_donors(
        election.people("partido"), election.donations
    )


@query
def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the donor-to-candidate totals for each office."""
    election = ElectionDataset(spark, folder)
    return funding.approx_amount_quantiles(election.people("cargo"), election.donations)


@query
def donation_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """List the directed donation cycles of length two and three."""
    return motifs.short_cycles(ElectionDataset(spark, folder).donation_graph())


@query
def shared_donor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of recipients with at least three donors in common."""
    return similarity.shared_donor_pairs(
        ElectionDataset(spark, folder).donation_graph()
    )


@query
def similar_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Find recipients whose donor sets have high Jaccard similarity, a sign of coordinated donations."""
    return similarity.similar_recipients(
        ElectionDataset(spark, folder).donation_graph()
    )


@query
def money_backbone(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the disparity filter for visualization, keeping edges significant for either endpoint."""
    return flows.extract_disparity_backbone(ElectionDataset(spark, folder).donations)


@query
def trace_money_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute the funds each vertex received to their originating parties or external donors."""
    election = ElectionDataset(spark, folder)
    return flows.trace_origins(election.people("partido"), election.donations)


@query
def compare_elections(spark: SparkSession, folder: str) -> DataFrame:
    """Report party changes and donor retention for candidates who also ran in the raw files' election."""
    candidates, donations = (
        get_valid_rows(
            parse_lines(read_table(spark, folder, table_name), layout), layout
        )
        for table_name, layout in (
            ("candidate_lines", CANDIDATE_LAYOUT),
            ("donation_lines", DONATION_LAYOUT),
        )
    )
    previous_graph = Graph(
        dedupe_vertices(candidates), donations, ends_are_vertices=True
    )
    return history.compare_elections(
        previous_graph, ElectionDataset(spark, folder).network("partido")
    )
