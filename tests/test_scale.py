"""Tests for cluster scalability: skew handling for hot keys and checkpointing to shared storage."""

import pytest
from pyspark.sql.functions import col, desc, explode, lit

from giftgraph import Graph
from giftgraph.operators.degrees import neighbor_pages
from giftgraph.operators.funding import top_donors
from giftgraph.operators.mixing import edge_degrees
from giftgraph.operators.numbering import orient_upstream
from giftgraph.operators.paths import assign_slots, shortest_paths
from giftgraph.operators.similarity import shared_donor_pairs
from giftgraph.plans.summary import vertex_profiles
from giftgraph.queries import building
from giftgraph.queries.election import ElectionDataset
from giftgraph.support import loops
from giftgraph.support.frames import run_concurrently, with_global_rank
from giftgraph.support.loops import arc_join
from giftgraph.support.salting import SMALL_GRAPH_SETTING, salted_join
from giftgraph.support.scratch import (
    CHECKPOINT_SETTING,
    discard,
    frees_scratch,
    materialize,
)
from tests.brute_force import Model
from tests.helpers import (
    collect_by_id,
    checking_stored_plans,
    make_graph,
    largest_task_share,
    generate_messy_edges,
    session_settings,
    collect_tuples,
)

N_EDGES = 60_000


@pytest.fixture
def hub_edges(spark, as_if_large):
    """Yield skewed edges, half of which point to vertex 0, with the skew thresholds scaled down to match."""
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.files.minPartitionNum": "16",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, settings):
        yield spark.range(1, N_EDGES + 1, 1, 16).selectExpr(
            "id AS src", "if(id % 2 = 0, 0, id + 1) AS dst"
        )


def test_arc_join_spreads_hub_arcs_across_tasks(spark, hub_edges):
    with arc_join(orient_upstream(hub_edges), N_EDGES) as join_arcs:
        joined = join_arcs(spark.range(N_EDGES + 1).toDF("node"))
        assert joined.select("peer").distinct().count() == joined.count() == N_EDGES
        assert largest_task_share(joined) < 0.2


def test_edge_degrees_salts_hubs_without_adaptive_execution(spark, hub_edges):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        edges_with_degrees = edge_degrees(Graph.from_edges(hub_edges))
        assert collect_tuples(edges_with_degrees.groupBy("dst_in_degree").count()) == [
            (1, 30_000),
            (30_000, 30_000),
        ]
        assert largest_task_share(edges_with_degrees) < 0.2


def test_salted_join_spreads_hot_key_and_keeps_unmatched_rows(spark, hub_edges):
    names = spark.range(100).selectExpr("id AS dst", "string(id) AS name")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = salted_join(hub_edges, names, ["dst"], "left")
        assert collect_tuples(joined) == collect_tuples(
            hub_edges.join(names, "dst", "left")
        )
        assert largest_task_share(joined) < 0.2


def test_non_iterative_joins_spread_hub_edges_across_tasks(spark, hub_edges):
    graph = Graph(spark.range(N_EDGES + 1), hub_edges)
    assert largest_task_share(graph.links) < 0.2
    assert largest_task_share(edge_degrees(graph)) < 0.2
    assert largest_task_share(neighbor_pages(graph).select(explode("neighbors"))) < 0.2


def test_top_donors_applies_partial_limit_before_shuffle(hub_edges, capsys):
    top_donors(hub_edges.withColumn("valor", lit(1))).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


def test_two_donors_shared_by_all_recipients_cause_no_pair_explosion(spark):
    edges = spark.range(200_000).selectExpr(
        "explode(array(-1, -2, -3 - id % 199999)) AS src", "id AS dst"
    )
    assert collect_tuples(shared_donor_pairs(Graph.from_edges(edges))) == [
        (0, 199_999, 3, 1.0)
    ]


def test_predicate_pushdown_and_column_pruning(spark, samples, capsys):
    building.select_seeds(spark, str(samples / "sf0.001")).explain("formatted")
    building.merge_parallel_edges(spark, str(samples / "sf0.001")).explain("formatted")
    plans = capsys.readouterr().out
    assert "EqualTo(cidade,CURITIBA)" in plans
    assert "ReadSchema: struct<src:string,dst:string,valor:decimal(18,2)>" in plans


def test_donations_are_filtered_before_shuffle_for_small_city(spark, samples, capsys):
    building.boundary_vertices(spark, str(samples / "sf0.001")).explain()
    plan_above_first_scan = capsys.readouterr().out.split("FileScan")[0]
    assert plan_above_first_scan.rindex("LeftSemi") > plan_above_first_scan.rindex(
        "Exchange hashpartitioning"
    )


@pytest.mark.parametrize(
    "small_edges", [0, 100, 400_000], ids=["many_seeds", "many_members", "small"]
)
def test_city_graph_scans_donations_at_most_twice(
    spark, samples, tmp_path, small_edges
):
    with session_settings(
        spark, {SMALL_GRAPH_SETTING: str(small_edges)}
    ), checking_stored_plans() as plans:
        ElectionDataset(spark, str(samples / "sf0.001")).city_graph(
            "CURITIBA", str(tmp_path)
        )
    assert 1 <= sum(plan.count("donations.parquet") for plan in plans) <= 2
    assert "Join" in plans[-1], "The edges should be written where they are computed"


def test_landmark_slots_are_contiguous_regardless_of_partitioning(spark, as_if_large):
    slots = assign_slots(spark.range(400).toDF("node"), n_words=8)
    assert sorted(slots.select("band", "bit").collect()) == [
        (0, bit) for bit in range(400)
    ]


def test_late_search_iterations_process_only_reached_nodes(spark, monkeypatch):
    fan_in = [
        edge
        for relay in range(100, 400)
        for edge in ((relay, 0), (relay + 1000, relay))
    ]
    chain = [(step + 1, step) for step in range(10)] + [
        (8, 0),
        (8, 20),
        (20, 21),
        (21, 22),
        (22, 1399),
    ]
    # Landmark 1399 falls into a second band, whose frontier reaches vertex 8 just as the state stabilizes.
    landmarks = [0, *range(1100, 1164), 1399]
    graph = make_graph(spark, fan_in + chain, id_type="int")
    model = Model(fan_in + chain)
    sizes = []
    stride = loops.stride
    monkeypatch.setattr(
        loops,
        "stride",
        lambda state, *args: sizes.append(state.count()) or stride(state, *args),
    )
    with session_settings(spark, {SMALL_GRAPH_SETTING: "100"}):
        actual = shortest_paths(graph, graph.ids.filter(col("id").isin(landmarks)))
    expected = [
        (v, landmark, hops)
        for landmark in landmarks
        for v, hops in model.distances_to(landmark).items()
    ]
    assert collect_tuples(actual) == sorted(expected, key=repr)
    initial_size, *later_sizes = sizes
    assert (
        initial_size == len(landmarks)
        and len(later_sizes) >= 3
        and max(later_sizes) < 15
    )


def test_iterative_algorithms_survive_executor_loss(
    spark, as_if_large, executor_losses
):
    edges = generate_messy_edges(seed=16)
    graph = make_graph(spark, edges)
    model = Model(edges)
    profiles = materialize(vertex_profiles(graph, graph.vertices))
    assert collect_by_id(profiles, "label") == model.labels(20)
    assert collect_by_id(profiles, "weak_component") == model.weak_components()
    assert collect_by_id(profiles, "strong_component") == model.strong_components()


def test_global_rank_is_consecutive_across_partitions(spark, as_if_large):
    ranked_df, n_rows = with_global_rank(spark.range(1000), [desc("id")])
    assert (n_rows, dict(ranked_df.collect())) == (
        1000,
        {value: 999 - value for value in range(1000)},
    )


def test_job_keeps_only_checkpoints_referenced_by_its_result(spark, tmp_path):
    @frees_scratch
    def job():
        numbers, _ = run_concurrently(spark, *[lambda: materialize(spark.range(5))] * 2)
        return materialize(numbers.filter("id > 2")).selectExpr("id * 2")

    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {CHECKPOINT_SETTING: str(tmp_path)}):
            assert collect_tuples(job()) == [(6,), (8,)]
    assert len(list(tmp_path.glob("giftgraph-*/table-*"))) == 1


def test_discard_deletes_only_intermediate_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "mine"))
    discard(spark.read.parquet(str(tmp_path / "mine")))
    assert spark.read.parquet(str(tmp_path / "mine")).count() == 3
