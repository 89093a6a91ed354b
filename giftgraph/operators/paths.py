"""Directed shortest-path distances from every vertex to a set of landmarks.

Uses multi-source BFS with one bit per landmark (Then et al., 2014). Each vertex therefore needs one
row of a few integers per 512 landmarks, rather than one row per landmark.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    when,
)

from giftgraph.functions.arithmetic import sum_counts, ratio
from giftgraph.functions.block_landmarks import WORD_BITS, make_distance_count_program
from giftgraph.functions.hashing import HASH_RANGE, seeded_hash
from giftgraph.graph import Graph
from giftgraph.operators.numbering import (
    SRC_IS_SOURCE_LEAF,
    IndexedGraph,
    number_graph,
    build_self_loops,
    orient_upstream,
)
from giftgraph.support.blocks import BlockPartitionedGraph
from giftgraph.support.frames import with_global_rank, union_by_name
from giftgraph.support.loops import (
    STEPS_PER_CUT,
    IterationState,
    arc_join,
    report_until_converged,
)
from giftgraph.support.salting import lookup_join
from giftgraph.support.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
)

# The expected size of the landmark sample, and the seed that makes it reproducible.
N_LANDMARKS = 400
LANDMARK_SEED = 42

IS_RELAY = "in_degree > 0 OR out_degree > 1"
WORDS_PER_ROW = 8
# The state keeps a digest of its bitset for each step since the last checkpoint, newest first.
DIGESTS = [f"digest{age}" for age in range(STEPS_PER_CUT + 1)]


def sample_landmarks(
    graph: Graph, size: int = N_LANDMARKS, seed: int = LANDMARK_SEED
) -> DataFrame:
    """Deterministically sample about ``size`` vertices, or all of them if the graph has fewer."""
    ids, n_ids = materialize_counted(graph.ids)
    return _draw(ids, n_ids, graph.by, size, seed)


def shortest_paths(graph: Graph, landmarks: DataFrame) -> DataFrame:
    """Return the minimum hop count from each vertex to each reachable ``landmark``.

    A landmark is at ``distance`` 0 from itself. Landmark ids that are not vertices are ignored.
    """
    indexed_graph = number_graph(graph)
    landmark_nodes = indexed_graph.nodes.join(
        landmarks.select(*graph.key), graph.key, "left_semi"
    )
    slots = assign_slots(landmark_nodes, n_words=1)
    relay_updates = _multi_source_bfs(indexed_graph, slots, n_words=1, digest="word0")
    leaf_updates = indexed_graph.hubs.join(
        orient_upstream(indexed_graph.arcs(SRC_IS_SOURCE_LEAF)), relay_updates, ["node"]
    ).selectExpr("peer AS node", "band", "distance + 1 AS distance", "before", "after")
    pairs = (
        relay_updates.unionByName(leaf_updates)
        .join(indexed_graph.nodes, "node")
        .withColumn("bit", explode(sequence(lit(0), lit(WORD_BITS - 1))))
        .filter("bit_get(before ^ after, bit) = 1")
    )
    landmark_lookup = slots.join(indexed_graph.nodes, "node").selectExpr(
        "band", "bit", "id AS landmark"
    )
    return lookup_join(pairs, landmark_lookup, ["band", "bit"]).select(
        *graph.key, "landmark", "distance"
    )


def distance_histogram(
    graph: Graph, size: int = N_LANDMARKS, seed: int = LANDMARK_SEED
) -> DataFrame:
    """Count the (vertex, sampled landmark) pairs at each ``distance``, including 0."""
    indexed_graph = number_graph(graph)
    landmarks = materialize(
        _draw(
            indexed_graph.node_table, indexed_graph.n_nodes, graph.by, size, seed
        ).drop("id")
    )
    slots = assign_slots(landmarks.filter("in_degree > 0"), WORDS_PER_ROW, graph.by)
    nodes, last_band = materialize_measured(
        indexed_graph.node_table.filter(IS_RELAY)
        .join(slots, "node", "left")
        .join(indexed_graph.one_time_donor_counts(), "node", "left")
        .selectExpr(*graph.by, "node", "band", "bit", "nvl(n_leaves, 0) AS n_leaves"),
        F.max("band"),
    )
    arcs = indexed_graph.arc_table.filter(f"NOT {SRC_IS_SOURCE_LEAF}")
    upstream_arcs = orient_upstream(
        arcs.selectExpr("src", "dst", "src_out_degree > dst_in_degree AS is_pooled")
    )
    blocks = BlockPartitionedGraph.of_nodes(nodes, upstream_arcs, indexed_graph.n_arcs)
    program = make_distance_count_program(WORDS_PER_ROW, graph.by)
    distance_counts = union_by_name(
        blocks.run(
            program, blocks.seats.withColumn("bit", expr(f"if(band = {band}, bit, -1)"))
        )
        for band in range((last_band or 0) + 1)
    )
    if graph.by:
        distance_counts = distance_counts.join(nodes.select("node", *graph.by), "node")
    unreachable_landmarks = landmarks.filter("in_degree = 0").selectExpr(
        *graph.by, "0L AS distance", "1L AS n_new"
    )
    return (
        union_by_name([distance_counts, unreachable_landmarks])
        .selectExpr(
            *graph.by,
            "stack(2, distance, n_new, distance + 1, n_by_leaves) AS (distance, n)",
        )
        .filter("n > 0")
        .groupBy(*graph.by, "distance")
        .agg(F.sum("n").alias("n_pairs"))
    )


def average_path_length(
    graph: Graph, size: int = N_LANDMARKS, seed: int = LANDMARK_SEED
) -> DataFrame:
    """Estimate the mean distance over all reachable (vertex, sampled landmark) pairs."""
    distance = col("distance")
    n_pairs = col("n_pairs")
    n_nonzero_pairs = sum_counts(when(distance > 0, n_pairs))
    return (
        distance_histogram(graph, size, seed)
        .groupBy(*graph.by)
        .agg(
            sum_counts(when(distance == 0, n_pairs)).alias("n_landmarks"),
            n_nonzero_pairs.alias("n_pairs"),
            ratio(F.sum(distance * n_pairs), n_nonzero_pairs).alias("avg_path_length"),
        )
    )


def path_length_distribution(
    graph: Graph, size: int = N_LANDMARKS, seed: int = LANDMARK_SEED
) -> DataFrame:
    """Return the pair count and cumulative share of pairs at each positive distance.

    The window functions process only one row per distance.
    """
    graph_window = Window.partitionBy(*graph.by)
    cumulative_pairs = F.sum("n_pairs").over(graph_window.orderBy("distance"))
    return (
        distance_histogram(graph, size, seed)
        .filter("distance > 0")
        .withColumn(
            "cumulative_share",
            ratio(cumulative_pairs, F.sum("n_pairs").over(graph_window)),
        )
    )


def assign_slots(
    landmarks: DataFrame, n_words: int, by: tuple[str, ...] = ()
) -> DataFrame:
    """Assign each landmark ``node`` a ``bit`` within a ``band``, a bitset row of ``n_words`` integers.

    The subgraphs defined by ``by`` are disconnected from each other, so slot numbering restarts in each.
    """
    bits_per_row = n_words * WORD_BITS
    if by:
        rank = row_number().over(Window.partitionBy(*by).orderBy("node")) - 1
        ranked = materialize(landmarks.select("node", rank.alias("rank")))
    else:
        ranked, _ = with_global_rank(landmarks.select("node"), ["node"])
    return ranked.selectExpr(
        "node", f"rank DIV {bits_per_row} AS band", f"int(rank % {bits_per_row}) AS bit"
    )


def _draw(
    ids: DataFrame, n_ids: int, by: tuple[str, ...], size: int, seed: int
) -> DataFrame:
    if by:
        ids_with_count = lookup_join(ids, ids.groupBy(*by).count(), by)
    else:
        ids_with_count = ids.withColumn("count", lit(max(n_ids, 1)))
    # Equivalent to hash * count < size * HASH_RANGE, which could overflow.
    hash_threshold = expr(f"{size * HASH_RANGE - 1} DIV count")
    return ids_with_count.filter(seeded_hash(col("id"), seed) <= hash_threshold).drop(
        "count"
    )


def _multi_source_bfs(
    indexed_graph: IndexedGraph, slots: DataFrame, n_words: int, digest: str
) -> DataFrame:
    """Propagate the bitsets of reachable landmarks upstream, one hop per step, until convergence.

    Returns a row for each ``node``, ``band`` and ``distance`` at which the bitset changed. ``before``
    and ``after`` hold the values of ``digest``, an expression over the bitset's words. Donors who give
    once and receive nothing are excluded: their distance is their recipient's plus one.
    """
    words = [f"word{index}" for index in range(n_words)]
    initial_words = [
        f"if(bit DIV {WORD_BITS} = {index}, shiftleft(1L, bit % {WORD_BITS}), 0L) AS {word}"
        for index, word in enumerate(words)
    ]
    merged_words = [bit_or(word).alias(word) for word in words]
    shifted_digests = [
        expr(f"bit_or(if(peer = node, {newer}, 0)) AS {older}")
        for newer, older in pairwise(DIGESTS)
    ]
    new_digest = [
        expr(f"bigint({digest}) AS digest0"),
        expr(f"{digest} != digest1 AS changed"),
    ]

    empty_digests = [f"0L AS {name}" for name in DIGESTS[1:]]
    initial_state = slots.selectExpr(
        "node", "band", *initial_words, *empty_digests
    ).select("*", *new_digest)
    relay_nodes = indexed_graph.node_table.filter(IS_RELAY)
    upstream_arcs = orient_upstream(
        indexed_graph.arcs(f"NOT {SRC_IS_SOURCE_LEAF}")
    ).unionByName(build_self_loops(relay_nodes))
    with arc_join(
        *materialize_counted(upstream_arcs), grouped_by_peer=True
    ) as join_arcs:

        def step(state: DataFrame) -> DataFrame:
            return (
                join_arcs(state)
                .filter("changed OR peer = node")
                .groupBy(col("peer").alias("node"), "band")
                .agg(*merged_words, *shifted_digests)
                .select("*", *new_digest)
            )

        return union_by_name(
            [
                _explode_digest_history(IterationState(initial_state, 1, 0)),
                *report_until_converged(
                    initial_state, step, join_arcs, _explode_digest_history
                ),
            ]
        )


def _explode_digest_history(progress: IterationState) -> DataFrame:
    """Explode the digest history of a checkpointed state into one row per change."""
    step_structs = ", ".join(
        f"struct({progress.n_done - age}L AS distance, {older} AS before, {newer} AS after)"
        for age, (newer, older) in enumerate(pairwise(DIGESTS[: progress.n_steps + 1]))
    )
    return progress.rows.selectExpr(
        "node", "band", f"inline(array({step_structs}))"
    ).filter("before != after")
