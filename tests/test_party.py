"""Tests that party prediction scores its options in tasks of bounded size."""

import re

from giftgraph.learning import party
from giftgraph.support.salting import SMALL_GRAPH_SETTING
from tests.helpers import checking_stored_plans, make_graph, session_settings


def test_partition_count_scales_with_number_of_party_options(spark, monkeypatch):
    monkeypatch.setattr(party, "OPTIONS_PER_TASK", 30, raising=False)
    rows = [(f"c{index}", f"P{index % 3}") for index in range(120)]
    edges = [
        (donor, candidate)
        for candidate, party_name in rows
        for donor in (f"fund of {party_name}", "c0")
    ]
    candidates = spark.createDataFrame(rows, "id string, partido string")
    with session_settings(
        spark, {SMALL_GRAPH_SETTING: "10"}
    ), checking_stored_plans() as plans:
        predictions = party.predict_party(
            candidates, make_graph(spark, edges).edges
        ).collect()
    assert sorted((row.id, row.predicted) for row in predictions) == sorted(rows)
    partition_counts = re.findall(
        r"hashpartitioning\(id#[^)]*partido#\d+, (\d+)\)", "".join(plans)
    )
    assert max(map(int, partition_counts)) >= 3 * len(rows) / 30
