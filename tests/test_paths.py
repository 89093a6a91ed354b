"""Tests for shortest paths, reachability and centrality."""

from collections import Counter
from itertools import accumulate

import pytest

from giftgraph import Graph
from giftgraph.operators import paths, reach
from giftgraph.operators.betweenness import landmark_betweenness
from giftgraph.operators.cores import core_numbers
from giftgraph.queries.election import ElectionDataset
from tests.brute_force import Model
from tests.helpers import (
    collect_by_id,
    make_graph,
    generate_messy_edges,
    collect_tuples,
)


def test_shortest_paths_with_more_landmarks_than_fit_in_one_row(spark):
    edges = generate_messy_edges(seed=4) + [
        ("hub", f"w{index}") for index in range(500)
    ]
    graph = make_graph(spark, edges, ["alone"])
    model = Model(edges, ["alone"])
    expected = [
        (v, landmark, hops)
        for landmark in model.vertices
        for v, hops in model.distances_to(landmark).items()
    ]
    assert collect_tuples(paths.shortest_paths(graph, graph.ids)) == sorted(
        expected, key=repr
    )


def test_average_path_length_matches_brute_force_with_salted_hubs(spark, as_if_large):
    edges = generate_messy_edges(seed=5)
    model = Model(edges)
    lengths = [
        hops
        for landmark in model.vertices
        for hops in model.distances_to(landmark).values()
        if hops
    ]
    expected = (len(model.vertices), len(lengths), sum(lengths) / len(lengths))
    assert collect_tuples(paths.average_path_length(make_graph(spark, edges))) == [
        pytest.approx(expected)
    ]


def test_landmark_sample_depends_on_seed_but_not_row_order(spark):
    edges = generate_messy_edges(seed=6)
    sampled = collect_tuples(paths.sample_landmarks(make_graph(spark, edges), size=30))
    assert 15 < len(sampled) < 45
    assert (
        collect_tuples(paths.sample_landmarks(make_graph(spark, edges[::-1]), size=30))
        == sampled
    )
    assert (
        collect_tuples(
            paths.sample_landmarks(make_graph(spark, edges), size=30, seed=7)
        )
        != sampled
    )


def test_landmark_betweenness_matches_brute_force(spark):
    edges = generate_messy_edges(seed=7)
    landmark_ids = ["hub", "v05", "v11", "donor3", "sink", "alone"]
    landmarks = spark.createDataFrame(
        [(vertex,) for vertex in [*landmark_ids, "hub", "stranger", None]], "id string"
    )
    scores = landmark_betweenness(make_graph(spark, edges, ["alone"]), landmarks)
    assert collect_by_id(scores, "betweenness") == pytest.approx(
        Model(edges, ["alone"]).betweenness(landmark_ids)
    )


def test_core_numbers_match_peeling_algorithm(spark):
    edges = [
        *generate_messy_edges(seed=8, n_edges=170),
        ("p", "q"),
        ("q", "p"),
        ("s", "t"),
        ("t", "u"),
    ]
    cores = core_numbers(make_graph(spark, edges, ["alone"]))
    assert collect_by_id(cores, "core_number") == Model(edges, ["alone"]).core_numbers()


def test_sketches_are_exact_on_small_graph(spark):
    edges = generate_messy_edges(seed=9)
    model = Model(edges, ["alone"])
    expected = {
        v: sum(1 / hops for hops in model.distances_to(v).values() if hops)
        for v in model.vertices
    }
    closeness = reach.harmonic_closeness(make_graph(spark, edges, ["alone"]))
    assert collect_by_id(closeness, "closeness") == pytest.approx(expected)


def test_reach_is_constant_beyond_longest_path(spark):
    pairs = reach.reach_by_hops(make_graph(spark, "AB AB BC CC", ["Z"]), max_hops=5)
    assert collect_tuples(pairs) == [(1, 6), (2, 7), (3, 7), (4, 7), (5, 7)]


@pytest.fixture(scope="module")
def network(spark, samples):
    """Return the sample graph and, for each vertex, the number of upstream vertices at each distance."""
    graph = ElectionDataset(spark, str(samples / "sf0.01")).network()
    model = Model(graph.links.collect(), [row.id for row in graph.ids.collect()])
    return graph, {
        vertex: Counter(model.distances_to(vertex).values())
        for vertex in model.vertices
    }


def test_estimated_reach_is_within_ten_percent(network):
    graph, distance_counts = network
    exact = list(
        accumulate(
            sum(counts[hops] for counts in distance_counts.values())
            for hops in range(13)
        )
    )
    estimates = [n_pairs for _, n_pairs in sorted(reach.reach_by_hops(graph).collect())]
    assert estimates == sorted(estimates) == pytest.approx(exact[1:], rel=0.1)


def test_estimated_closeness_is_within_ten_percent(network):
    graph, distance_counts = network
    exact = {
        v: sum(n / hops for hops, n in counts.items() if hops)
        for v, counts in distance_counts.items()
    }
    assert collect_by_id(reach.harmonic_closeness(graph), "closeness") == pytest.approx(
        exact, rel=0.1
    )


def test_grouped_graphs_share_one_landmark_band(spark, monkeypatch):
    star_edges = spark.range(1, 300).selectExpr(
        "explode(array(1, 2)) AS town", "id AS src", "0L AS dst"
    )
    graphs = Graph(
        star_edges.selectExpr("town", "src AS id"),
        star_edges,
        by=("town",),
        ends_are_vertices=True,
    )
    assign_slots, captured = paths.assign_slots, []
    monkeypatch.setattr(
        paths,
        "assign_slots",
        lambda *args: captured.append(assign_slots(*args)) or captured[-1],
    )
    assert collect_tuples(paths.average_path_length(graphs)) == [
        (1, 300, 299, 1.0),
        (2, 300, 299, 1.0),
    ]
    assert collect_tuples(captured[0].select("band").distinct()) == [(0,)]
