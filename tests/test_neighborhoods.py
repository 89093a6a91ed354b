"""Tests for neighbor pagination, clustering coefficients and shared-donor similarity."""

import random

import pytest

from giftgraph.operators import clustering, degrees, mixing, similarity
from tests.brute_force import Model
from tests.helpers import (
    collect_by_id,
    make_graph,
    generate_messy_edges,
    collect_tuples,
)


def test_neighbor_pages_list_each_neighbor_once_and_have_bounded_size(spark):
    edges = generate_messy_edges(seed=10) + [
        (f"fan{index}", "hub") for index in range(1000)
    ]
    pages = degrees.neighbor_pages(
        make_graph(spark, edges, ["alone", "hub"]), page_size=50
    ).collect()
    model = Model(edges, ["alone"])
    actual = sorted(
        (page.id, neighbor) for page in pages for neighbor in page.neighbors
    )
    assert actual == sorted(
        (vertex, neighbor)
        for vertex in model.vertices
        for neighbor in model.neighbors[vertex]
    )
    assert {page.id for page in pages} == model.vertices
    assert max(len(page.neighbors) for page in pages) < 100


@pytest.mark.parametrize(
    ("edges", "expected"),
    [("AB BC CA", 0.5), ("AB BA BC CB CA AC", 1.0), ("AB BA", None)],
)
def test_clustering_counts_directed_edges(spark, edges, expected):
    assert collect_tuples(clustering.average_clustering(make_graph(spark, edges))) == [
        (expected,)
    ]


def test_local_clustering_matches_brute_force_without_broadcasts(spark, as_if_large):
    edges = generate_messy_edges(seed=11, n_edges=300)
    scores = collect_by_id(
        clustering.local_clustering(make_graph(spark, edges)), "clustering_coefficient"
    )
    assert scores == pytest.approx(Model(edges).clustering())


def test_approx_clustering_is_accurate_and_deterministic_on_dense_graph(spark):
    edges = generate_messy_edges(seed=12, n_vertices=150, n_edges=9000)
    model = Model(edges)
    exact = model.clustering()
    estimate = clustering.approx_average_clustering(make_graph(spark, edges)).first()
    assert estimate.n_eligible == len(exact)
    assert estimate.avg_clustering == pytest.approx(
        sum(exact.values()) / len(exact), abs=0.01
    )
    assert estimate.n_triangles == pytest.approx(model.n_triangles(), rel=0.03)
    assert estimate.n_triangles != model.n_triangles()
    assert (
        clustering.approx_average_clustering(make_graph(spark, edges[::-1])).first()
        == estimate
    )


def test_approx_clustering_resamples_when_too_few_triangles_are_found(spark):
    edges = [(f"a{left}", f"b{right}") for left in range(40) for right in range(60)] + [
        ("a0", "a1")
    ]
    assert (
        clustering.approx_average_clustering(make_graph(spark, edges))
        .first()
        .n_triangles
        == 60
    )


def test_assortativity_is_undefined_when_all_degrees_are_equal(spark):
    assert collect_tuples(mixing.assortativity(make_graph(spark, "AB BC CA"))) == [
        (None,)
    ]


@pytest.mark.parametrize("min_shared", [1, 3, 4])
def test_shared_donor_pairs_are_complete_with_high_degree_donors(spark, min_shared):
    rng = random.Random(min_shared)
    committee_edges = [
        (f"c{c}", f"v{v:02d}")
        for c in range(9)
        for v in range(60)
        if rng.random() < 0.45
    ]
    edges = generate_messy_edges(seed=13, n_edges=200) + committee_edges
    expected = [
        (*pair, n_shared, n_shared / n_union)
        for pair, (n_shared, n_union) in Model(edges).shared_donors().items()
        if n_shared >= min_shared
    ]
    pairs = similarity.shared_donor_pairs(
        make_graph(spark, edges), min_shared, prolific_above=5, short_list=4
    )
    assert collect_tuples(pairs) == sorted(expected, key=repr)
