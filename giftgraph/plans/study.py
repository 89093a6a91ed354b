"""Resumable end-to-end pipeline for one city, from raw files to persisted reports."""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from giftgraph.graph import Graph
from giftgraph.operators.cleaning import clean_graph
from giftgraph.operators.communities import (
    community_modes,
    community_members,
    label_propagation,
)
from giftgraph.plans.summary import network_summary
from giftgraph.sources.delimited import (
    CANDIDATE_LAYOUT,
    DEFAULT_OPTIONS,
    DONATION_LAYOUT,
    FileOptions,
    load_files,
)
from giftgraph.sources.dot import export_dot
from giftgraph.sources.stored import StoredTable, graph_exists, read_graph
from giftgraph.support.frames import run_concurrently


class StudyReports(NamedTuple):
    """The structural summary, plus the member parties and dominant party of each community."""

    summary: DataFrame
    members: DataFrame
    dominant: DataFrame


class Study:
    """A staged analysis pipeline. Stages are persisted under ``output`` and never recomputed once complete."""

    def __init__(
        self,
        spark: SparkSession,
        candidates_path: str,
        donations_path: str,
        city: str,
        output: str,
        options: FileOptions = DEFAULT_OPTIONS,
    ) -> None:
        self._spark = spark
        self._city = city
        self._output = output
        self._options = options
        self._inputs = {
            "candidates": (candidates_path, CANDIDATE_LAYOUT),
            "donations": (donations_path, DONATION_LAYOUT),
        }
        self._graph: Graph | None = None
        self._claim_output(
            json.dumps([candidates_path, donations_path, city, asdict(options)])
        )

    def graph(self) -> Graph:
        """Return the city's clean graph, which is shared by all reports."""
        if self._graph is None:
            folder = f"{self._output}/graph"
            if graph_exists(self._spark, folder):
                self._graph = read_graph(self._spark, folder)
            else:
                self._graph = self._clean_graph(folder)
        return self._graph

    def summary(self) -> DataFrame:
        """Return the eight structural metrics."""
        return self._stage("summary").read_or_build(
            lambda: network_summary(self.graph())
        )

    def communities(self) -> DataFrame:
        """Return each community's member parties and dominant party, computed from the same labels."""
        return self._stage("communities").read_or_build(self._describe_communities)

    def _clean_graph(self, folder: str) -> Graph:
        candidates, donations = run_concurrently(
            self._spark,
            lambda: self._loaded("candidates"),
            lambda: self._loaded("donations"),
        )
        return clean_graph(
            candidates, donations, col("cidade") == self._city, output=folder
        )

    def _describe_communities(self) -> DataFrame:
        graph = self.graph()
        labels = self._stage("labels").read_or_build(lambda: label_propagation(graph))
        return community_members(graph, labels).join(
            community_modes(graph, labels), "label"
        )

    def _loaded(self, name: str) -> DataFrame:
        table = self._stage(f"{name}/table")
        if table.exists():
            return table.read()
        return load_files(
            self._spark, *self._inputs[name], f"{self._output}/{name}", self._options
        )

    def _claim_output(self, settings: str) -> None:
        """Persist the settings on the first run, and raise if a resumed run uses different ones."""
        settings_df = self._spark.range(1, numPartitions=1).select(
            lit(settings).alias("settings")
        )
        stored_settings = (
            self._stage("settings").read_or_build(lambda: settings_df).first().settings
        )
        if stored_settings != settings:
            raise ValueError(f"{self._output} holds another study: {stored_settings}")

    def _stage(self, name: str) -> StoredTable:
        return StoredTable(self._spark, f"{self._output}/{name}")


def analyze_files(
    spark: SparkSession,
    candidates_path: str,
    donations_path: str,
    city: str,
    output: str,
    options: FileOptions = DEFAULT_OPTIONS,
) -> StudyReports:
    """Run or resume the study of ``city`` and return its persisted reports."""
    study = Study(spark, candidates_path, donations_path, city, output, options)
    study.graph()
    summary, communities = run_concurrently(spark, study.summary, study.communities)
    return StudyReports(
        summary, communities.select("label", "members"), communities.drop("members")
    )


def export_study_dot(spark: SparkSession, study_folder: str, path: str) -> DataFrame:
    """Export a study's persisted graph to ``path`` in DOT format and return the output lines.

    Only ``study_folder`` is read, so the raw input files are not required.
    """
    _, _, city, _ = json.loads(
        StoredTable(spark, f"{study_folder}/settings").read().first().settings
    )
    return export_dot(
        read_graph(spark, f"{study_folder}/graph"), f"{city.lower()}_full", path
    )
