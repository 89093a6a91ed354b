"""Test that link suggestions for non-hub vertices are merged, filtered and ranked in a single shuffle."""

from pyspark.sql.functions import col

from giftgraph.learning.links import predict_new_links
from giftgraph.queries.election import DAY_AFTER_ELECTION
from giftgraph.support.scratch import materialize
from tests.brute_force import Model
from tests.helpers import (
    LARGE_GRAPH_SETTINGS,
    assert_scalable,
    make_graph,
    session_settings,
    collect_tuples,
)


def test_candidate_links_are_shuffled_once_and_hub_handling_preserves_results(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "giftgraph.learning.links.fit_chance", lambda *_, **__: col("degree")
    )
    edges = [(0, vertex) for vertex in range(1, 30)] + [
        (vertex, vertex + 1) for vertex in range(25, 36)
    ]
    model, expected = Model(edges), []
    for person in model.vertices:
        neighbors = model.neighbors[person]
        two_hop_neighbors = {
            other for neighbor in neighbors for other in model.neighbors[neighbor]
        } - {person, *neighbors}
        top_k = sorted(
            two_hop_neighbors, key=lambda other: (-len(model.neighbors[other]), other)
        )[:10]
        expected += [(person, rank, other) for rank, other in enumerate(top_k, start=1)]

    people = spark.range(37).selectExpr(
        "id", "bigint(NULL) AS cod_cidade", "string(NULL) AS partido", "'' AS cargo"
    )
    donations = materialize(
        make_graph(spark, edges, id_type="bigint").edges.selectExpr(
            "*", "timestamp(0) AS filed_at"
        )
    )
    suggestions = predict_new_links(people, donations, DAY_AFTER_ELECTION)
    shuffles = [
        line
        for line in assert_scalable(suggestions).splitlines()
        if "Exchange hashpartitioning(id#" in line
    ]
    assert len(shuffles) == 1
    assert collect_tuples(suggestions) == sorted(expected, key=repr)
    with session_settings(spark, LARGE_GRAPH_SETTINGS):
        assert collect_tuples(
            predict_new_links(people, donations, DAY_AFTER_ELECTION)
        ) == sorted(expected, key=repr)
