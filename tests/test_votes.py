"""Tests that label propagation exchanges aggregated vote counts between blocks instead of one row per edge."""

from giftgraph.operators.communities import label_propagation
from tests.brute_force import Model
from tests.helpers import (
    collect_by_id,
    checking_stored_plans,
    make_graph,
    generate_messy_edges,
)


def test_join_count_does_not_grow_with_iterations_on_multi_block_graph(
    spark, as_if_large
):
    edges = generate_messy_edges(seed=5, n_vertices=3000, n_edges=5000)
    join_counts = []
    for n_iterations in (2, 9):
        with checking_stored_plans() as plans:
            labels_df = label_propagation(make_graph(spark, edges), n_iterations)
        assert collect_by_id(labels_df, "label") == Model(edges).labels(n_iterations)
        join_counts.append(sum(plan.count("Join") for plan in plans))
    assert join_counts[0] == join_counts[1]
