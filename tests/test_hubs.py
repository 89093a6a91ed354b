"""Test that hub vertices do not skew join keys, even when adaptive query execution cannot mitigate skew."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from giftgraph import Graph
from giftgraph.operators import (
    cleaning,
    communities,
    components,
    degrees,
    paths,
    similarity,
)
from giftgraph.support.salting import SMALL_GRAPH_SETTING, blocked_join, salted_join
from giftgraph.support.scratch import materialize
from tests.helpers import largest_task_share, session_settings

N_DONORS = 6000
OPERATORS = {
    "induced_edges": lambda graph: cleaning.induced_edges(graph.vertices, graph.edges),
    "clean_graph": lambda graph: cleaning.clean_graph(
        graph.vertices, graph.edges, "id < 10", ()
    ).edges,
    "shortest_paths": lambda graph: paths.shortest_paths(
        graph, graph.vertices.filter("id = 0")
    ),
    "weak_components": components.weak_components,
    "label_propagation": lambda graph: communities.label_propagation(graph, max_iter=1),
    "neighbor_pages": lambda graph: degrees.neighbor_pages(graph, page_size=100),
}


@pytest.fixture
def key_sizes(spark):
    """Record the maximum row count per join key on each side of every shuffle join, using 2,001 partitions."""
    dataframe_cls = type(spark.range(0))
    max_key_counts = []
    original_join = dataframe_cls.join

    def measure_and_join(left, right, on, how=None):
        plan = right._jdf.queryExecution().analyzed().toString()
        if "strategy=broadcast" not in plan.splitlines()[0]:
            max_key_counts.extend(
                side.groupBy(on).count().agg(F.max("count")).first()[0] or 0
                for side in (left, right)
            )
        return original_join(left, right, on, how)

    settings = {
        SMALL_GRAPH_SETTING: "5",
        "spark.sql.shuffle.partitions": "2001",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    with session_settings(spark, settings), patch.object(
        dataframe_cls, "join", measure_and_join
    ):
        yield max_key_counts


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_joins_avoid_hub_skew(spark, key_sizes, name):
    edges = spark.range(1, N_DONORS + 1).selectExpr(
        "id AS src", "0L AS dst", "1 AS valor"
    )
    assert OPERATORS[name](Graph(spark.range(N_DONORS + 1), edges)).count() >= N_DONORS
    assert 0 < max(key_sizes) < N_DONORS / 100


def test_salted_join_handles_null_key_skew(spark, key_sizes):
    null_keys_df = spark.range(N_DONORS).selectExpr("id", "CAST(NULL AS bigint) AS key")
    assert (
        salted_join(null_keys_df, spark.range(9).toDF("key"), ["key"], "left").count()
        == N_DONORS
    )
    assert max(key_sizes) < N_DONORS / 100


def test_blocked_join_distributes_hot_key_across_tasks(spark):
    left, right = (
        materialize(spark.range(800).selectExpr(f"id AS {name}", "0 AS key"))
        for name in "ab"
    )
    pairs = blocked_join(left, right, ["key"])
    assert pairs.distinct().count() == pairs.count() == 800 * 800
    assert largest_task_share(pairs) < 0.4


def test_hub_donors_generate_no_similarity_candidate_pairs(spark):
    """Each recipient has three national committees, one committee per 100 recipients, and three private donors."""
    donors_expr = "explode(array(-1, -2, -3, -4 - id DIV 100, 10 * twin + 1, 10 * twin + 2, 10 * twin + 3)) AS src"
    recipients = spark.range(20_000).selectExpr(
        "id", "1000000 + if(id = 1, 0, id) AS twin"
    )
    graph = Graph.from_edges(recipients.selectExpr(donors_expr, "id AS dst"))
    with patch.object(
        similarity, "_count_shared", wraps=similarity._count_shared
    ) as count_shared_spy:
        assert similarity.similar_recipients(graph).collect() == [(0, 1, 1.0)]
    assert count_shared_spy.call_args.args[0].count() == 1
