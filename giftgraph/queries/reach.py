"""Queries on donation paths: distances, shortest paths, reachability and centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftgraph.graph import Graph
from giftgraph.operators import betweenness, cores, pagerank, paths, reach, tracing
from giftgraph.queries.catalog import query
from giftgraph.queries.election import CITY, ElectionDataset


@query
def sample_landmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Select a deterministic sample of about 400 vertices as shortest-path landmarks."""
    return paths.sample_landmarks(ElectionDataset(spark, folder).network())


@query
def shortest_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shortest-path distance in hops from each vertex to each watchlist vertex."""
    election = ElectionDataset(spark, folder)
    return paths.shortest_paths(election.network(), election.watchlist)


@query
def average_path_length(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the network's mean directed path length from the sampled landmarks."""
    return paths.average_path_length(ElectionDataset(spark, folder).network())


@query
def path_length_distribution(
    spark: SparkSession, folder: str, city: str = CITY
) -> DataFrame:
    """Compute the path length distribution of one city's network, which gives its effective diameter."""
    return paths.path_length_distribution(
        ElectionDataset(spark, folder).city_graph(city)
    )


@query
def watchlist_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shortest path from each vertex to its nearest watchlist vertex."""
    election = ElectionDataset(spark, folder)
    return tracing.routes_to_nearest(election.network(), election.watchlist)


@query
def watchlist_ego_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the one-hop and two-hop ego networks of each watchlist vertex."""
    election = ElectionDataset(spark, folder)
    ego_networks = tracing.ego_networks(election.network(), election.watchlist)
    return ego_networks.withColumnRenamed("n_listed", "n_candidates")


@query
def time_respecting_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Find the vertices reachable from each watchlist vertex through donations in date order."""
    election = ElectionDataset(spark, folder)
    return tracing.time_respecting_reach(
        Graph.from_edges(election.dated_donations), election.watchlist
    )


@query
def approx_reach_by_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of ordered vertex pairs within k hops, for k from 1 to 12."""
    return reach.reach_by_hops(ElectionDataset(spark, folder).network())


@query
def approx_harmonic_closeness(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each vertex's harmonic closeness centrality over incoming paths."""
    return reach.harmonic_closeness(ElectionDataset(spark, folder).network())


@query
def money_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank with edges weighted by donation amount."""
    return pagerank.pagerank(ElectionDataset(spark, folder).network())


@query
def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vertex's core number in the k-core decomposition."""
    return cores.core_numbers(ElectionDataset(spark, folder).network())


@query
def landmark_betweenness(
    spark: SparkSession, folder: str, city: str = CITY
) -> DataFrame:
    """Estimate betweenness centrality in one city's network from the sampled landmarks."""
    graph = ElectionDataset(spark, folder).city_graph(city)
    return betweenness.landmark_betweenness(graph, paths.sample_landmarks(graph))
