"""Access to one election's tables and the graphs derived from them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from giftgraph.functions.parsing import parse_date
from giftgraph.graph import Graph
from giftgraph.operators.cleaning import (
    PERSON_ATTRIBUTES,
    clean_graph,
    clean_graphs_by,
    dedupe_vertices,
    select_seeds,
)
from giftgraph.sources.tables import read_table

# The default city, and the cutoff at or after which a filing is considered late.
CITY = "CURITIBA"
DAY_AFTER_ELECTION = datetime(2016, 10, 3, tzinfo=timezone.utc)
CANDIDATE_ORDER_COLUMNS = ("seq",)


@dataclass(frozen=True)
class ElectionDataset:
    """An election dataset backed by the Parquet tables in ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def candidates(self) -> DataFrame:
        """One row per candidate registration; a person can have several."""
        return read_table(self.spark, self.folder, "candidates")

    @property
    def donations(self) -> DataFrame:
        """One row per filing of a donation receipt."""
        return read_table(self.spark, self.folder, "donations")

    @property
    def dated_donations(self) -> DataFrame:
        """The donations with a ``day`` column parsed from ``data``, null if it is not a valid date."""
        return self.donations.withColumn("day", parse_date(col("data")))

    @property
    def watchlist(self) -> DataFrame:
        """The ids monitored by an analyst."""
        return read_table(self.spark, self.folder, "watchlist")

    def people(self, *attributes: str) -> DataFrame:
        """Return one row per candidate, with attributes from their first registration."""
        return dedupe_vertices(self.candidates, attributes, CANDIDATE_ORDER_COLUMNS)

    def registrations(self, city: str) -> DataFrame:
        """Return the registrations of one city's candidates."""
        return select_seeds(self.candidates, col("cidade") == city)

    def seeds(self, city: str) -> DataFrame:
        """Return one city's candidates, with the name and party from their first registration in that city."""
        return dedupe_vertices(
            self.registrations(city), PERSON_ATTRIBUTES, CANDIDATE_ORDER_COLUMNS
        )

    def network(self, *attributes: str) -> Graph:
        """Return the full network of all candidates, donors and recipients."""
        vertices = self.people(*attributes) if attributes else self.candidates
        return Graph(vertices, self.donations, ends_are_vertices=True)

    def donation_graph(self) -> Graph:
        """Return the network built from the donations table alone, which excludes isolated candidates."""
        return Graph.from_edges(self.donations)

    def politicians(self) -> Graph:
        """Return the subgraph induced by the candidates."""
        return Graph(self.candidates, self.donations)

    def city_graph(self, city: str, output: str | None = None) -> Graph:
        """Return the clean graph of one city's candidates and their counterparties, persisted to ``output``."""
        in_city = col("cidade") == city
        return clean_graph(
            self.candidates,
            self.donations,
            in_city,
            PERSON_ATTRIBUTES,
            CANDIDATE_ORDER_COLUMNS,
            output=output,
        )

    def city_graphs(self, output: str | None = None) -> Graph:
        """Return one clean graph per city code, persisted to ``output``."""
        tables = self.candidates, self.donations
        return clean_graphs_by(
            *tables,
            "cod_cidade",
            PERSON_ATTRIBUTES,
            CANDIDATE_ORDER_COLUMNS,
            output=output,
        )
