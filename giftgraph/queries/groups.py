"""Queries for connected components and community detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from giftgraph.operators import communities, components, cuts, modularity, resilience
from giftgraph.queries.catalog import query
from giftgraph.queries.election import CITY, ElectionDataset
from giftgraph.support.frames import union_by_name


@query
def weak_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the network's weakly connected components, ignoring donation direction."""
    return components.weak_components(ElectionDataset(spark, folder).network())


@query
def strong_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the network's strongly connected components, in which all members are mutually reachable."""
    return components.strong_components(ElectionDataset(spark, folder).network())


@query
def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """List every weak and strong component with its size and internal edge count."""
    graph = ElectionDataset(spark, folder).network()
    return union_by_name(
        components.component_sizes(graph, members, are_closed=kind == "weak").select(
            lit(kind).alias("kind"), "*"
        )
        for kind, members in components.find_weak_and_strong_components(graph).items()
    )


@query
def largest_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the largest weak and strong components among candidates, with each one's share of the vertices."""
    graph = ElectionDataset(spark, folder).politicians()
    return union_by_name(
        components.largest_component(members).select(lit(kind).alias("kind"), "*")
        for kind, members in components.find_weak_and_strong_components(graph).items()
    )


@query
def largest_weak_component(spark: SparkSession, folder: str) -> DataFrame:
    """Return the id and size of the full network's largest weakly connected component."""
    return components.largest_weak_component(ElectionDataset(spark, folder).network())


@query
def largest_strong_component(spark: SparkSession, folder: str) -> DataFrame:
    """Return the id and size of the full network's largest strongly connected component."""
    return components.largest_strong_component(ElectionDataset(spark, folder).network())


@query
def weak_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of all vertices that are in the largest weakly connected component."""
    return components.weak_coverage(ElectionDataset(spark, folder).network())


@query
def strong_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of all vertices that are in the largest strongly connected component."""
    return components.strong_coverage(ElectionDataset(spark, folder).network())


@query
def bow_tie_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each vertex as upstream of, downstream of, inside or separate from the strongly connected core."""
    return resilience.bow_tie_regions(ElectionDataset(spark, folder).network())


@query
def hub_removal_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how removing the highest-degree vertices affects network connectivity."""
    return resilience.hub_removal_coverage(ElectionDataset(spark, folder).network())


@query
def cut_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Find the articulation points and the number of vertices that removing each would disconnect."""
    return cuts.cut_vertices(ElectionDataset(spark, folder).donation_graph())


@query
def label_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each vertex to a community using 20 iterations of label propagation."""
    return communities.label_propagation(ElectionDataset(spark, folder).network())


@query
def modularity_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities by modularity optimization, as a cross-check on label propagation."""
    return modularity.modularity_communities(ElectionDataset(spark, folder).network())


@query
def spread_party_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate party labels to donors and other unlabeled vertices from their nearest candidates."""
    election = ElectionDataset(spark, folder)
    return communities.propagate_known_labels(
        election.network(), election.people("partido"), "partido"
    )


@query
def community_members(spark: SparkSession, folder: str, city: str = CITY) -> DataFrame:
    """List the parties of the members of each community in one city's network."""
    graph = ElectionDataset(spark, folder).city_graph(city)
    return communities.community_members(graph, communities.label_propagation(graph))


@query
def community_dominant(spark: SparkSession, folder: str, city: str = CITY) -> DataFrame:
    """Return the most frequent party of each community in one city's network."""
    graph = ElectionDataset(spark, folder).city_graph(city)
    return communities.community_modes(graph, communities.label_propagation(graph))


@query
def city_community_dominant(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent party of each community in every city's network."""
    graphs = ElectionDataset(spark, folder).city_graphs()
    return communities.community_modes(graphs, communities.label_propagation(graphs))


@query
def community_money_flows(
    spark: SparkSession, folder: str, city: str = CITY
) -> DataFrame:
    """Sum donation amounts within and between the communities of one city's network."""
    graph = ElectionDataset(spark, folder).city_graph(city)
    return communities.community_flows(graph, communities.label_propagation(graph))


@query
def community_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score how well separated each community is, using conductance and modularity."""
    graph = ElectionDataset(spark, folder).network()
    return communities.community_quality(graph, communities.label_propagation(graph))


@query
def community_party_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the agreement between community labels and party affiliation."""
    graph = ElectionDataset(spark, folder).network("partido")
    return communities.community_agreement(graph, communities.label_propagation(graph))
