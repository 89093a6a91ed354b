"""Test weakly and strongly connected components on topologies that are hard for naive algorithms."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from giftgraph import Graph
from giftgraph.functions.partition_components import strong_roots, weak_roots
from giftgraph.operators import components
from giftgraph.operators.cuts import cut_vertices
from tests.brute_force import Model
from tests.helpers import (
    collect_by_id,
    parse_edges,
    make_graph,
    generate_messy_edges,
    collect_tuples,
)

NODES = st.integers(0, 14)
ARCS = st.lists(
    st.tuples(NODES, NODES).filter(lambda arc: arc[0] != arc[1]),
    min_size=1,
    max_size=30,
)


def label_by_min_node(members):
    roots = dict(zip(members["node"].to_pylist(), members["root"].to_pylist()))
    return {
        node: min(other for other in roots if roots[other] == root)
        for node, root in roots.items()
    }


@settings(deadline=None, database=None)
@given(ARCS)
def test_partition_local_components_match_reference(arcs):
    src, dst = map(list, zip(*arcs))
    priorities = {
        "src_draw": [-node for node in src],
        "dst_draw": [-node for node in dst],
    }
    table = pa.table({"src": src, "dst": dst, **priorities})
    assert (
        label_by_min_node(next(weak_roots(table.to_batches())))
        == Model(arcs).weak_components()
    )
    assert label_by_min_node(strong_roots(table)) == Model(arcs).strong_components()


def test_long_chain_across_partitions_is_one_weak_component(spark, as_if_large):
    chain = [(vertex, vertex + 1) for vertex in range(3000)]
    result_df = components.weak_components(
        make_graph(spark, [*chain, (-5, -6)], [-1], "bigint")
    )
    assert collect_by_id(result_df, "component") == dict.fromkeys(range(3001), 0) | {
        -5: -6,
        -6: -6,
        -1: -1,
    }


def test_chained_two_cycles_are_separate_strong_components(spark):
    cycle_edges = [
        edge
        for first in range(0, 24, 2)
        for edge in ((first, first + 1), (first + 1, first))
    ]
    edges = cycle_edges + [(first + 1, first + 2) for first in range(0, 22, 2)]
    result_df = components.strong_components(make_graph(spark, edges, id_type="int"))
    assert collect_by_id(result_df, "component") == {
        vertex: vertex - vertex % 2 for vertex in range(24)
    }


def test_strong_components_match_reference_when_classes_exceed_task_limit(
    spark, as_if_large
):
    downstream_cycle = [
        ("hub", "r0"),
        *((f"r{index}", f"r{(index + 1) % 4}") for index in range(4)),
    ]
    edges = [
        *generate_messy_edges(seed=1),
        *downstream_cycle,
        ("p", "q"),
        ("q", "p"),
        ("q", "hub"),
    ]
    result_df = components.strong_components(
        make_graph(spark, edges, ["alone"]), small_class_arcs=2
    )
    assert (
        collect_by_id(result_df, "component")
        == Model(edges, ["alone"]).strong_components()
    )


def test_cut_vertices_of_chains_cycles_stars_and_sparse_random_graphs(spark):
    edge_spec = "AB BC DE EF FD GH HG IJ JI JK LM MN NO OL NP PQ QR RN RS"
    random_edges = [
        (f"{seed}{a}", f"{seed}{b}")
        for seed in range(4)
        for a, b in generate_messy_edges(seed, 30, 36)[:36]
    ]
    edges = [*parse_edges(edge_spec), *random_edges]
    actual = collect_tuples(cut_vertices(make_graph(spark, edges, ["alone"])))
    assert actual == sorted(Model(edges).cut_vertices(), key=repr)
    assert ("B", 2, 1, 1) in actual


def test_largest_component_breaks_ties_by_smallest_id(spark):
    assert collect_tuples(
        components.largest_weak_component(make_graph(spark, "DC BE", ["A"]))
    ) == [("B", 2)]


def test_components_are_computed_per_group(spark):
    edges = spark.createDataFrame(
        [(1, "A", "B"), (2, "B", "C")], "town int, src string, dst string"
    )
    vertices = spark.createDataFrame(
        [(town, v) for town in (1, 2) for v in "ABC"], "town int, id string"
    )
    assert collect_tuples(
        components.weak_components(Graph(vertices, edges, by=("town",)))
    ) == [
        (1, "A", "A"),
        (1, "B", "A"),
        (1, "C", "C"),
        (2, "A", "A"),
        (2, "B", "B"),
        (2, "C", "B"),
    ]
