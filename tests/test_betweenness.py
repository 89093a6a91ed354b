"""Test that vertices with no incoming edges contribute to betweenness without being stored in the BFS layers."""

import pytest

from giftgraph.operators.betweenness import landmark_betweenness
from tests.brute_force import Model
from tests.helpers import (
    collect_by_id,
    parse_edges,
    make_graph,
    measuring_stored_tables,
)


def test_path_counts_are_not_materialized_for_multi_recipient_donors(
    spark, as_if_large
):
    donor_edges = [
        (f"donor{index}", dst)
        for index in range(300)
        for dst in ("AB", "BC", "ACE", "AF")[index % 4]
    ]
    edges = [*parse_edges("AB AC BD CD DE FD DA"), *donor_edges]
    landmarks = ["D", "E", "donor0"]
    graph = make_graph(spark, edges)
    with measuring_stored_tables(
        lambda table: len(table) * ("n_paths" in table.column_names)
    ) as row_counts:
        scores = landmark_betweenness(
            graph,
            spark.createDataFrame([(landmark,) for landmark in landmarks], "id string"),
        )
    assert collect_by_id(scores, "betweenness") == pytest.approx(
        Model(edges).betweenness(landmarks)
    )
    assert 0 < max(row_counts) < 30
