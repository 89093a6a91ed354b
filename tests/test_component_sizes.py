"""Test that component sizes reuse the edges materialized during component detection."""

from giftgraph import Graph
from giftgraph.operators import components
from tests.helpers import (
    assert_scalable,
    checking_stored_plans,
    parse_edges,
    collect_tuples,
)


def test_component_detection_and_sizes_scan_edges_once(spark, as_if_large, tmp_path):
    path = str(tmp_path / "gifts")
    rows = [
        (town, *edge)
        for town, edge_spec in ((1, "AB BA BA BC DE"), (2, "AB BC CA"))
        for edge in parse_edges(edge_spec)
    ]
    spark.createDataFrame(rows, "place int, giver string, taker string").write.parquet(
        path
    )
    edges = spark.read.parquet(path).toDF("town", "src", "dst")
    graph = Graph(
        spark.createDataFrame([(2, "Z")], "town int, id string"),
        edges,
        ("town",),
        ends_are_vertices=True,
    )
    with checking_stored_plans() as plans:
        components_by_kind = components.find_weak_and_strong_components(graph)
        strong_sizes = components.component_sizes(graph, components_by_kind["strong"])
    assert (
        sum(
            plan.count("struct<place")
            for plan in [*plans, assert_scalable(strong_sizes)]
        )
        == 1
    )
    town2_rows = [(2, "A", 3, 3), (2, "Z", 1, 0)]
    assert collect_tuples(strong_sizes) == [
        (1, "A", 2, 2),
        (1, "C", 1, 0),
        (1, "D", 1, 0),
        (1, "E", 1, 0),
        *town2_rows,
    ]
    for are_closed in (False, True):
        weak_sizes = components.component_sizes(
            graph, components_by_kind["weak"], are_closed
        )
        assert collect_tuples(weak_sizes) == [
            (1, "A", 3, 3),
            (1, "D", 2, 1),
            *town2_rows,
        ]
