"""Machine learning queries on the donation graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftgraph.learning import embeddings, links, party, results, roles
from giftgraph.queries.catalog import query
from giftgraph.queries.election import DAY_AFTER_ELECTION, ElectionDataset


@query
def predict_elected(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate how well funding and graph features predict whether a candidate is elected."""
    election = ElectionDataset(spark, folder)
    return results.predict_elected(
        election.people("status", "cargo", "cod_cidade"), election.donations
    )


@query
def predict_party(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each candidate's party from their donations, which also imputes missing parties."""
    election = ElectionDataset(spark, folder)
    return party.predict_party(election.people("partido"), election.donations)


@query
def predict_new_links(spark: SparkSession, folder: str) -> DataFrame:
    """Predict new donation edges between politicians from donations filed up to election day."""
    election = ElectionDataset(spark, folder)
    people = election.people("cod_cidade", "partido", "cargo")
    return links.predict_new_links(people, election.donations, DAY_AFTER_ELECTION)


@query
def cluster_vertex_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vertices into six structural roles, such as small donor, distributor and collector."""
    return roles.cluster_vertex_roles(ElectionDataset(spark, folder).donation_graph())


@query
def vertex_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Learn an embedding for each vertex, so that nearby vertices have similar vectors."""
    return embeddings.vertex_embeddings(ElectionDataset(spark, folder).donation_graph())
