"""Queries on local structure: neighbors, degrees, assortativity, clustering and motifs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftgraph.operators import clustering, degrees, history, mixing, motifs, scaling
from giftgraph.queries.catalog import query
from giftgraph.queries.election import ElectionDataset

MIXING_ATTRIBUTES = ("partido", "cargo", "genero", "cod_cidade")


@query
def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    """List each vertex's out-neighbors, in-neighbors and neighbors in either direction."""
    return degrees.adjacency_lists(ElectionDataset(spark, folder).network())


@query
def out_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """List each vertex's out-neighbors (recipients)."""
    return degrees.out_neighbors(ElectionDataset(spark, folder).network())


@query
def in_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """List each vertex's in-neighbors (donors)."""
    return degrees.in_neighbors(ElectionDataset(spark, folder).network())


@query
def neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """List each vertex's neighbors in either direction."""
    return degrees.neighbors(ElectionDataset(spark, folder).network())


@query
def neighbor_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate each vertex's neighbors into rows of about 1,000, regardless of its degree."""
    return degrees.neighbor_pages(ElectionDataset(spark, folder).network())


@query
def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vertex's in-degree, out-degree and distinct neighbor count."""
    return degrees.vertex_degrees(ElectionDataset(spark, folder).network())


@query
def in_out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vertex's in-degree (distinct donors) and out-degree (distinct recipients)."""
    return degrees.in_out_degrees(ElectionDataset(spark, folder).network())


@query
def neighbor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each vertex's distinct neighbors."""
    return degrees.neighbor_counts(ElectionDataset(spark, folder).network())


@query
def vertex_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the vertices (people and committees) in the network."""
    return degrees.vertex_count(ElectionDataset(spark, folder).network())


@query
def edge_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the edges (distinct donor-recipient pairs) in the network."""
    return degrees.edge_count(ElectionDataset(spark, folder).network())


@query
def average_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the network's vertex count, edge count and mean neighbor count."""
    return degrees.average_degree(ElectionDataset(spark, folder).network())


@query
def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the in-degree, out-degree and neighbor count distributions, with their CCDFs."""
    return degrees.degree_distribution(ElectionDataset(spark, folder).network())


@query
def fit_degree_power_law(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a power law to the degree distribution tails, to assess whether the network is scale-free."""
    return scaling.fit_power_law(ElectionDataset(spark, folder).donation_graph())


@query
def degree_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean clustering, mean neighbor degree and the rich-club coefficient by degree."""
    return scaling.degree_profiles(ElectionDataset(spark, folder).donation_graph())


@query
def neighborhood_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Score how unusually star-like or clique-like each vertex's ego network is for its degree."""
    return scaling.neighborhood_outliers(
        ElectionDataset(spark, folder).donation_graph()
    )


@query
def edge_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Annotate each edge with the degrees and excess degrees of both endpoints."""
    return mixing.edge_degrees(ElectionDataset(spark, folder).donation_graph())


@query
def edge_excess_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Annotate each edge with the two excess degrees that ``assortativity`` correlates."""
    return mixing.edge_excess_degrees(ElectionDataset(spark, folder).donation_graph())


@query
def assortativity(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate the excess in-degree and excess out-degree at the endpoints of each edge."""
    return mixing.assortativity(ElectionDataset(spark, folder).donation_graph())


@query
def directed_assortativity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the four standard directed degree correlations, for comparison with other networks."""
    return mixing.directed_assortativity(
        ElectionDataset(spark, folder).donation_graph()
    )


@query
def attribute_assortativity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the assortativity of donations between politicians by party, office, gender and city."""
    election = ElectionDataset(spark, folder)
    people = election.people(*MIXING_ATTRIBUTES)
    return mixing.attribute_assortativity(people, election.donations, MIXING_ATTRIBUTES)


@query
def neighborhood_edge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the edges among each vertex's neighbors."""
    return clustering.neighborhood_edge_counts(ElectionDataset(spark, folder).network())


@query
def local_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the local clustering coefficient of each vertex with at least two neighbors."""
    return clustering.local_clustering(ElectionDataset(spark, folder).donation_graph())


@query
def average_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the network's mean clustering coefficient."""
    return clustering.average_clustering(
        ElectionDataset(spark, folder).donation_graph()
    )


@query
def approx_average_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the mean clustering coefficient and triangle count, at a cost linear in the edge count."""
    return clustering.approx_average_clustering(
        ElectionDataset(spark, folder).donation_graph()
    )


@query
def triad_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count the triads of each of the 13 connected types, such as chains, stars and cycles."""
    return motifs.triad_census(ElectionDataset(spark, folder).donation_graph())


@query
def weekly_network_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Report the cumulative network's size, mean degree and triangle count for each campaign week."""
    return history.weekly_growth(ElectionDataset(spark, folder).dated_donations)
