"""Test label propagation and modularity-based community detection."""

import random
from dataclasses import replace

import pytest

from giftgraph.operators.communities import label_propagation
from giftgraph.operators.numbering import number_graph
from giftgraph.queries import groups
from tests.brute_force import Model
from tests.helpers import collect_by_id, make_graph, generate_messy_edges, open_tables


@pytest.mark.parametrize("iterations", [0, 1, 2, 3])
def test_labels_match_reference_in_early_iterations(spark, iterations):
    edges = generate_messy_edges(seed=2)
    labels = label_propagation(make_graph(spark, edges, ["alone"]), iterations)
    assert collect_by_id(labels, "label") == Model(edges, ["alone"]).labels(iterations)


def test_labels_match_reference_with_salted_hubs(spark, as_if_large):
    edges = generate_messy_edges(seed=3)
    assert collect_by_id(
        label_propagation(make_graph(spark, edges), 7), "label"
    ) == Model(edges).labels(7)


def test_labels_match_reference_when_votes_exceed_64_bits(spark, monkeypatch):
    monkeypatch.setattr(
        "giftgraph.operators.communities.number_graph",
        lambda graph: replace(number_graph(graph), last_node=2**62),
    )
    edges = generate_messy_edges(seed=3)
    assert collect_by_id(
        label_propagation(make_graph(spark, edges), 4), "label"
    ) == Model(edges).labels(4)


def test_reciprocal_edges_count_twice_and_isolated_pair_swaps_labels(spark):
    labels = label_propagation(make_graph(spark, "AB AC AD DA XY"), max_iter=1)
    assert collect_by_id(labels, "label") == dict(
        A="D", B="A", C="A", D="A", X="Y", Y="X"
    )


def test_modularity_is_close_to_louvain_and_communities_are_connected(spark, samples):
    data_dir = samples / "sf0.01"
    membership = collect_by_id(
        groups.modularity_communities(spark, str(data_dir)), "community"
    )
    model = Model(
        open_tables(data_dir).sql("SELECT src, dst FROM donations").fetchall(),
        membership,
    )
    assert model.modularity(membership) >= 0.97 * model.modularity(model.louvain())
    assert_connected(model, membership)


def assert_connected(model, membership):
    subgraph = Model(
        [(src, dst) for src, dst in model.edges if membership[src] == membership[dst]]
    )
    reachable = {
        label: subgraph.distances(label, subgraph.neighbors)
        for label in set(membership.values())
    }
    assert all(
        vertex in reachable[label] and label <= vertex
        for vertex, label in membership.items()
    )
