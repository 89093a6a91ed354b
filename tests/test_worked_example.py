"""End-to-end tests on a nine-vertex donation graph whose metrics can all be verified by hand."""

from decimal import Decimal

import pytest

from giftgraph import Graph
from giftgraph.operators import cleaning, clustering, communities, degrees, paths
from giftgraph.plans.summary import network_summary, vertex_profiles
from tests.helpers import collect_by_id, collect_tuples

CANDIDATES = [
    ("A", "P1", "CURITIBA", 1),
    ("A", "P0", "CURITIBA", 2),
    ("B", "P1", "CURITIBA", 1),
    ("C", "P2", "CURITIBA", 1),
    ("D", "P2", "CURITIBA", 1),
    ("E", "P3", "CURITIBA", 1),
    ("F", "P3", "CURITIBA", 1),
    ("Y", "P4", "LONDRINA", 1),
]
DONATIONS = "AB:100 AB:50.50 BA:20 BC:30 CA:40 CD:10 EE:999 XA:5 XB:6 DY:7 XY:8 ZX:9 QR:11 WF:12"


def build(spark, donations):
    candidates_df = spark.createDataFrame(
        CANDIDATES, "id string, partido string, cidade string, seq int"
    )
    donation_rows = [
        (token[0], token[1], Decimal(token[3:])) for token in donations.split()
    ]
    return cleaning.clean_graph(
        candidates_df.selectExpr("*", "'Name ' || id AS nome"),
        spark.createDataFrame(
            donation_rows, "src string, dst string, valor decimal(18,2)"
        ),
        "cidade = 'CURITIBA'",
        order_by=["seq"],
    )


@pytest.fixture(scope="module")
def graph(spark):
    return build(spark, DONATIONS)


def test_seeds_keep_first_party_and_non_seeds_have_null_party(graph):
    expected_parties = dict(
        A="P1", B="P1", C="P2", D="P2", E="P3", F="P3", W=None, X=None, Y=None
    )
    assert collect_by_id(graph.vertices, "partido") == expected_parties


def test_edges_are_aggregated_and_limited_to_one_hop_from_seeds(graph):
    amounts = {src + dst: amount for src, dst, amount in graph.edges.collect()}
    assert amounts == dict(
        AB=Decimal("150.50"), BA=20, BC=30, CA=40, CD=10, XA=5, XB=6, DY=7, XY=8, WF=12
    )


def test_adjacency_lists_are_sorted_and_empty_for_isolated_vertices(graph):
    adjacency = {
        row.id: tuple(map("".join, row[1:]))
        for row in degrees.adjacency_lists(graph).collect()
    }
    assert (adjacency["A"], adjacency["X"], adjacency["E"]) == (
        ("B", "BCX", "BCX"),
        ("ABY", "", "ABY"),
        ("", "", ""),
    )


def test_reciprocal_edges_between_neighbors_count_as_two(graph):
    counts = collect_by_id(
        clustering.neighborhood_edge_counts(graph), "n_of_edges_in_neighborhood"
    )
    assert counts == dict(A=2, B=2, C=2, D=0, E=0, F=0, W=0, X=2, Y=0)


def test_shortest_paths_follow_edge_direction_to_landmark(graph):
    distances_df = paths.shortest_paths(graph, graph.vertices.filter("id = 'A'"))
    assert collect_by_id(distances_df, "distance") == dict(A=0, B=1, C=1, X=1)


def test_vertex_profiles(graph):
    assert collect_tuples(vertex_profiles(graph, graph.vertices.dropna())) == [
        ("A", True, 3, 1, 3, 1 / 3, "A", "A", "A"),
        ("B", True, 2, 2, 3, 1 / 3, "A", "A", "A"),
        ("C", True, 1, 2, 3, 1 / 3, "A", "A", "A"),
        ("D", True, 1, 1, 2, 0.0, "A", "D", "A"),
        ("E", True, 0, 0, 0, None, "E", "E", "E"),
        ("F", True, 1, 0, 1, None, "F", "F", "F"),
        ("W", False, 0, 1, 1, None, "F", "W", "W"),
        ("X", False, 0, 3, 3, 1 / 3, "A", "X", "A"),
        ("Y", False, 2, 0, 2, 0.0, "A", "Y", "A"),
    ]


def test_network_summary(graph):
    expected = (9, 10, 2.0, 0.222222, 1.736842, 0.087163, 33.333333, 66.666667)
    assert collect_tuples(network_summary(graph)) == [pytest.approx(expected, abs=1e-6)]


def test_non_seed_vertex_that_is_both_donor_and_recipient_is_deduplicated(spark):
    expected = (9, 11, 2.0, 0.25, 1.636364, 0.528892, 44.444444, 66.666667)
    assert collect_tuples(network_summary(build(spark, f"{DONATIONS} AX:1"))) == [
        pytest.approx(expected, abs=1e-6)
    ]


def test_community_reports_exclude_members_with_null_party(spark, graph):
    labels_df = spark.createDataFrame(
        list(zip("ABCDEFWXY", "AAAAEFWAA")), "id string, label string"
    )
    assert collect_tuples(communities.community_members(graph, labels_df)) == [
        ("A", ["P1", "P1", "P2", "P2"])
    ]
    assert collect_tuples(communities.community_modes(graph, labels_df)) == [
        ("A", "P1", 2, 4)
    ]


def test_dangling_edges_are_ignored_by_default(graph):
    assert collect_tuples(
        degrees.average_degree(Graph(graph.vertices.dropna(), graph.edges))
    ) == [(6, 5, 8 / 6)]


def test_graph_validation_error_lists_missing_columns(graph):
    with pytest.raises(ValueError, match="dst"):
        Graph(graph.vertices, graph.edges.drop("dst"))
