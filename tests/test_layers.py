"""Test that breadth-first traversals return complete results without shuffling all previous layers on each hop."""

from datetime import date

import pytest

from giftgraph import Graph
from giftgraph.operators.communities import propagate_known_labels
from giftgraph.operators.tracing import routes_to_nearest, time_respecting_reach
from giftgraph.support import loops
from giftgraph.support.salting import SMALL_GRAPH_SETTING
from giftgraph.support.scratch import materialize
from tests.helpers import (
    assert_scalable,
    collect_by_id,
    make_graph,
    session_settings,
    collect_tuples,
)


@pytest.fixture
def few_is_two(spark, as_if_large):
    """Set the small-layer threshold to two rows so that one traversal covers both small and large layers."""
    with session_settings(spark, {SMALL_GRAPH_SETTING: "2"}):
        yield


def test_small_frontier_filters_visited_rows_before_shuffle(spark, few_is_two):
    unvisited_df = loops.drop_visited(
        spark.range(999, 1001), materialize(spark.range(1000)), ["id"]
    )
    plan = assert_scalable(unvisited_df)
    assert plan.rindex("LeftSemi") > plan.rindex("Exchange hashpartitioning")
    assert collect_tuples(unvisited_df) == [(1000,)]


def test_large_frontier_is_not_broadcast(spark, few_is_two):
    unvisited_df = loops.drop_visited(
        spark.range(999, 1002), materialize(spark.range(1000)), ["id"]
    )
    assert "Broadcast" not in assert_scalable(unvisited_df)
    assert collect_tuples(unvisited_df) == [(1000,), (1001,)]


def test_directed_cycle_does_not_revisit_first_layer(spark, few_is_two):
    graph = make_graph(spark, "BA XA YA CB DC AD")
    routes = collect_by_id(
        routes_to_nearest(graph, graph.ids.filter("id = 'A'")), "route"
    )
    assert sorted(map("".join, routes.values())) == [
        "A",
        "BA",
        "CBA",
        "DCBA",
        "XA",
        "YA",
    ]


def test_temporal_reach_follows_longer_path_with_earlier_arrival(spark, few_is_two):
    edges = [("A", "C", 9), ("A", "B", 1), ("B", "C", 2), ("C", "D", 3), ("D", "A", 4)]
    rows = [(src, dst, date(2016, 9, day)) for src, dst, day in edges]
    graph = Graph.from_edges(
        spark.createDataFrame(rows, "src string, dst string, day date")
    )
    arrivals = collect_by_id(
        time_respecting_reach(graph, graph.ids.filter("id = 'A'")), "earliest_day"
    )
    assert {vertex: arrival.day for vertex, arrival in arrivals.items()} == {
        "B": 1,
        "C": 2,
        "D": 3,
    }


def test_label_propagation_on_odd_cycle_reads_at_most_two_layers_per_hop(
    spark, monkeypatch
):
    read_together = loops.read_together
    layer_counts = []
    monkeypatch.setattr(
        loops,
        "read_together",
        lambda layers: layer_counts.append(len(layers)) or read_together(layers),
    )
    cycle = make_graph(
        spark, [(vertex, (vertex + 1) % 9) for vertex in range(9)], id_type="int"
    )
    labels = propagate_known_labels(
        cycle, spark.createDataFrame([(0, "P")], "id int, partido string"), "partido"
    )
    assert collect_by_id(labels, "hops") == {
        vertex: min(vertex, 9 - vertex) for vertex in range(9)
    }
    assert layer_counts == [1, 2, 2, 2, 2]
