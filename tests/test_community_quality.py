"""Test that community quality metrics reuse the edges materialized during community detection."""

from giftgraph import Graph
from giftgraph.operators.communities import community_quality, label_propagation
from tests.helpers import checking_stored_plans, make_graph, collect_tuples


def test_community_detection_and_quality_scan_edges_once(spark, as_if_large, tmp_path):
    path = str(tmp_path / "gifts")
    make_graph(spark, "AB AB BC CA CD DE ED EF FE FD DF").edges.toDF(
        "giver", "taker"
    ).write.parquet(path)
    graph = Graph.from_edges(spark.read.parquet(path).toDF("src", "dst"))
    with checking_stored_plans() as plans:
        quality_df = community_quality(graph, label_propagation(graph, 4))
    assert collect_tuples(
        quality_df.select("label", "size", "inner_edges", "cut_edges")
    ) == [("A", 3, 3, 1), ("D", 3, 6, 1)]
    assert sum(plan.count("struct<giver") for plan in plans) == 1
