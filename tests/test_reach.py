"""Tests that the near-identical sketches downstream of a hub are stored compactly."""

import pyarrow as pa
import pytest

from giftgraph.operators import reach
from tests.helpers import collect_by_id, make_graph, measuring_stored_tables

N_DONORS, N_CHAINS, CHAIN_LENGTH = 3000, 100, 5
FULL_SKETCH_BYTES = N_CHAINS * CHAIN_LENGTH * 2**reach.SKETCH_BITS


@pytest.fixture
def chains_below_a_hub(spark):
    """Return a graph with donors upstream of a hub (vertex 0) and chains downstream of it.

    Donors have negative ids. The last digit of any other id is its distance from the hub.
    """
    edges = [(-donor, 0) for donor in range(1, N_DONORS + 1)]
    for head in range(1, 10 * N_CHAINS, 10):
        edges += [
            (0, head),
            *((vertex, vertex + 1) for vertex in range(head, head + CHAIN_LENGTH - 1)),
        ]
    return make_graph(spark, edges, id_type="int")


def binary_bytes(table):
    return sum(
        column.nbytes for column in table.columns if pa.types.is_binary(column.type)
    )


def test_closeness_downstream_of_hub_does_not_store_full_sketch_per_vertex(
    chains_below_a_hub,
):
    with measuring_stored_tables(binary_bytes) as sizes:
        actual = collect_by_id(
            reach.harmonic_closeness(chains_below_a_hub), "closeness"
        )
    exact = [
        N_DONORS / (depth + 1) + sum(1 / hops for hops in range(1, depth + 1))
        for depth in range(10)
    ]
    assert len(actual) == N_DONORS + 1 + N_CHAINS * CHAIN_LENGTH
    assert actual == pytest.approx(
        {vertex: exact[vertex % 10] if vertex >= 0 else 0 for vertex in actual}, rel=0.1
    )
    assert 0 < max(sizes) < FULL_SKETCH_BYTES / 10


def test_reach_downstream_of_hub_does_not_store_full_sketch_per_vertex(
    chains_below_a_hub,
):
    with measuring_stored_tables(binary_bytes) as sizes:
        actual = dict(reach.reach_by_hops(chains_below_a_hub, max_hops=7).collect())
    depths = [0, *list(range(1, CHAIN_LENGTH + 1)) * N_CHAINS]

    def exact_reach(hops):
        return N_DONORS + sum(
            1 + min(depth, hops) + N_DONORS * (depth < hops) for depth in depths
        )

    assert actual == pytest.approx(
        {hops: exact_reach(hops) for hops in range(1, 8)}, rel=0.1
    )
    assert actual[1] == exact_reach(1)
    assert 0 < max(sizes) < FULL_SKETCH_BYTES / 10


def test_converged_reach_sets_are_dropped_from_later_hops(spark):
    n_edges, n_recipients = 20_000, 200
    graph = make_graph(
        spark,
        [(-1 - donor, donor % n_recipients) for donor in range(n_edges)],
        id_type="int",
    )
    with measuring_stored_tables(binary_bytes) as sizes:
        actual = dict(reach.reach_by_hops(graph, max_hops=7).collect())
    assert actual == dict.fromkeys(range(1, 8), 2 * n_edges + n_recipients)
    assert 0 < max(sizes) < n_edges
