"""Tests that the graph summary operators limit the number and width of intermediate rows."""

from collections import Counter

from giftgraph.operators.paths import distance_histogram
from giftgraph.support.frames import join_shared_groups
from giftgraph.support.scratch import materialize
from tests.brute_force import Model
from tests.helpers import (
    assert_scalable,
    make_graph,
    measuring_stored_tables,
    session_settings,
    collect_tuples,
)


def test_distance_histogram_with_over_512_landmarks_does_not_materialize_bitsets(spark):
    edges = [(vertex // 9, vertex) for vertex in range(1, 700)] + [
        (-1, 0),
        (-2, 3),
        (-2, 70),
        (5, 0),
        (650, 2),
    ]
    with measuring_stored_tables(
        lambda table: "word0" in table.column_names
    ) as has_bitset_column:
        histogram = dict(
            distance_histogram(
                make_graph(spark, edges, [-3], "int"), size=1000
            ).collect()
        )
    model = Model(edges, [-3])
    assert histogram == Counter(
        hops
        for vertex in model.vertices
        for hops in model.distances_to(vertex).values()
    )
    assert not any(has_bitset_column)


def test_join_shared_groups_uses_two_sort_merge_joins(spark):
    memberships = [("hub", town) for town in range(20)] + [
        ("A", 1),
        ("A", 2),
        ("B", 2),
        ("C", 30),
    ]
    members_df = materialize(spark.createDataFrame(memberships, "id string, town int"))
    edges_df = materialize(
        make_graph(spark, [("hub", "A"), ("B", "hub"), ("A", "B"), ("hub", "C")]).edges
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shared_groups_df = join_shared_groups(edges_df, members_df, "town")
        assert assert_scalable(shared_groups_df).count("SortMergeJoin") == 2
        assert collect_tuples(shared_groups_df) == [
            (1, "hub", "A"),
            (2, "A", "B"),
            (2, "B", "hub"),
            (2, "hub", "A"),
        ]
