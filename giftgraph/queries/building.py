"""Queries that validate the raw tables and build clean graphs from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from giftgraph.operators import cleaning, identity, integrity
from giftgraph.plans.deliveries import IncrementalGraph
from giftgraph.queries.catalog import query
from giftgraph.queries.election import CITY, DAY_AFTER_ELECTION, ElectionDataset
from giftgraph.sources import dot
from giftgraph.sources.delimited import (
    CANDIDATE_LAYOUT,
    DONATION_LAYOUT,
    get_invalid_lines,
    parse_lines,
)
from giftgraph.sources.tables import read_table
from giftgraph.support.frames import join_to_endpoints, union_by_name
from giftgraph.support.scratch import scratch_path


@query
def validate_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """List every raw line that would fail a strict load, with its source file and the invalid field."""
    layouts = {"candidate_lines": CANDIDATE_LAYOUT, "donation_lines": DONATION_LAYOUT}
    return union_by_name(
        get_invalid_lines(
            parse_lines(read_table(spark, folder, name), layout), layout
        ).select(lit(name).alias("source"), "*")
        for name, layout in layouts.items()
    )


@query
def graph_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null ids, duplicates, self-loops and dangling edges in the data before cleaning."""
    election = ElectionDataset(spark, folder)
    return integrity.integrity_report(election.candidates, election.donations)


@query
def resolve_donor_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each donor record to a person, tolerating malformed or missing ids and misspelled names."""
    election = ElectionDataset(spark, folder)
    return identity.resolve_donor_identities(election.candidates, election.donations)


@query
def select_seeds(spark: SparkSession, folder: str, city: str = CITY) -> DataFrame:
    """Return the registrations of one city's candidates, which are the seeds of its graph."""
    return ElectionDataset(spark, folder).registrations(city)


@query
def dedupe_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate candidates by id, keeping the name and party from their first registration."""
    return ElectionDataset(spark, folder).people(*cleaning.PERSON_ATTRIBUTES)


@query
def drop_self_loops(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the donations whose donor and recipient ids are non-null and different."""
    return cleaning.drop_self_loops(ElectionDataset(spark, folder).donations)


@query
def merge_parallel_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Sum donation amounts by donor and recipient, excluding self-donations."""
    return cleaning.merge_parallel_edges(ElectionDataset(spark, folder).donations)


@query
def boundary_vertices(spark: SparkSession, folder: str, city: str = CITY) -> DataFrame:
    """Find the non-seed vertices that donate to or receive from one city's candidates."""
    election = ElectionDataset(spark, folder)
    return cleaning.boundary_vertices(election.registrations(city), election.donations)


@query
def expand_vertices(spark: SparkSession, folder: str, city: str = CITY) -> DataFrame:
    """Return one city's candidates and their one-hop neighbors."""
    election = ElectionDataset(spark, folder)
    return cleaning.expand_vertices(election.seeds(city), election.donations)


@query
def induced_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the donation rows whose donor and recipient are both candidates."""
    election = ElectionDataset(spark, folder)
    return cleaning.induced_edges(election.candidates, election.donations)


@query
def simple_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct donor-recipient pairs among candidates, excluding self-loops."""
    return cleaning.simple_edges(ElectionDataset(spark, folder).politicians())


@query
def drop_isolated_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the candidates who donate to or receive from someone else."""
    return cleaning.drop_isolated_vertices(
        ElectionDataset(spark, folder).network(*cleaning.PERSON_ATTRIBUTES)
    )


@query
def clean_graph(
    spark: SparkSession, folder: str, city: str = CITY, output: str | None = None
) -> DataFrame:
    """Build and persist one city's graph, and return its edges with each endpoint's name and party."""
    graph = ElectionDataset(spark, folder).city_graph(
        city, output or scratch_path(spark, "graph")
    )
    enriched_edges = join_to_endpoints(graph.edges, graph.vertices)
    return enriched_edges.select(
        "src", "dst", "valor", "src_nome", "src_partido", "dst_nome", "dst_partido"
    )


@query
def city_graphs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build and persist every city's graph in one run, and return all their edges."""
    return (
        ElectionDataset(spark, folder)
        .city_graphs(output or scratch_path(spark, "graphs"))
        .edges
    )


@query
def merge_late_filings(
    spark: SparkSession, folder: str, city: str = CITY, output: str | None = None
) -> DataFrame:
    """Persist a city's graph as of election day, merge late filings, and return the changed edges."""
    election = ElectionDataset(spark, folder)
    graph = IncrementalGraph(
        spark, output or scratch_path(spark, "graph"), election.seeds(city)
    )
    is_on_time = col("filed_at") < DAY_AFTER_ELECTION
    graph.merge(election.donations.filter(is_on_time), delivery=0)
    graph.merge(election.donations.filter(~is_on_time), delivery=1)
    return graph.changes(delivery=1)


@query
def export_dot(
    spark: SparkSession, folder: str, city: str = CITY, output: str | None = None
) -> DataFrame:
    """Export one city's graph in DOT format and return the output lines."""
    graph = ElectionDataset(spark, folder).city_graph(city)
    return dot.export_dot(
        graph, f"{city.lower()}_full", output or scratch_path(spark, "dot")
    )
