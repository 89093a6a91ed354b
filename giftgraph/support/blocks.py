"""Iterative message passing of wide per-vertex vectors along arcs, as in block matrix multiplication.

A join would shuffle each vector once per arc, and once more to co-locate it with the arcs. Instead, small
neighborhoods are hash-partitioned into blocks of bounded size, the arcs stay in place, and each superstep is
one shuffle of compressed messages between blocks. A message holds a single vector for all of its arcs that
share a higher-degree endpoint, so the work on a hub's arcs is spread over the blocks of its neighbors.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, inf

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from giftgraph.functions.parcels import (
    STATE_SENDER,
    ROUTE_SCHEMA,
    MESSAGE_SCHEMA,
    BlockProgram,
    lane_ends,
    make_init_function,
    make_superstep_function,
)
from giftgraph.support.frames import join_to_endpoints
from giftgraph.support.loops import (
    MIN_ARCS_PER_TASK,
    STEPS_PER_CUT,
    arc_join,
    repeat,
    stride,
)
from giftgraph.support.salting import lookup_join
from giftgraph.support.scratch import (
    discard,
    materialize,
    materialize_counted,
    materialize_measured,
)
from giftgraph.support.session import shuffle_partitions

# The row counts include both vertices and arcs.
ROWS_PER_BLOCK = 200_000
NARROW_ROWS_PER_BLOCK = 1_000_000
MAX_NEIGHBORHOOD_SIZE = 1000
NODES_PER_RUN = 512
POSITION_COLUMNS = ["block", "place"]


@dataclass(frozen=True)
class BlockPartitionedGraph:
    """A graph partitioned into blocks of vertices.

    Attributes:
        seats: The vertex rows, each with its ``block`` and its zero-based index in that block (``place``).
        lanes: The routing table: packed arcs for each pair of blocks, in the form that each side needs.
    """

    seats: DataFrame
    lanes: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, vertices: DataFrame, arcs: DataFrame) -> BlockPartitionedGraph:
        """Partition ``vertices``, which have a unique ``id``, and the ``(src, dst, weight)`` arcs between them."""
        (vertices, n_vertices), (arcs, n_arcs) = materialize_counted(
            vertices
        ), materialize_counted(arcs)
        n_blocks = max(
            ceil((n_vertices + n_arcs) / ROWS_PER_BLOCK),
            arcs.sparkSession.sparkContext.defaultParallelism,
        )
        degrees = (
            arcs.select(posexplode(array("src", "dst")).alias("end", "id"))
            .groupBy("id")
            .agg(expr("count_if(end = 0) AS n_out"), expr("count_if(end = 1) AS n_in"))
        )
        positions = materialize(
            vertices.join(degrees, "id", "left")
            .withColumn("home", F.hash("id"))
            .join(_assign_locality_labels(arcs), "home", "left")
            .withColumn(
                "block", pmod(xxhash64(coalesce("label", "home")), n_blocks).cast("int")
            )
            .repartition(n_blocks, "block")
            .withColumn(
                "place",
                row_number().over(Window.partitionBy("block").orderBy("label", "id"))
                - 1,
            )
            .drop("home", "label")
        )
        block_arcs = join_to_endpoints(
            arcs, positions.select("id", *POSITION_COLUMNS, "n_in", "n_out")
        ).selectExpr(
            "src_block",
            "dst_block",
            "src_place",
            "dst_place",
            "weight",
            "dst_n_in > src_n_out AS is_pooled",
        )
        routes = materialize(
            block_arcs.groupBy("src_block", "dst_block").applyInArrow(
                lane_ends, ROUTE_SCHEMA
            )
        )
        return cls(positions.drop("n_in", "n_out"), routes, n_blocks)

    @classmethod
    def of_nodes(
        cls, nodes: DataFrame, arcs: DataFrame, n_arcs: int
    ) -> BlockPartitionedGraph:
        """Partition numbered vertices for a program with small per-vertex state, in one shuffle and without a join.

        Ranges of consecutive nodes share a block, and the ``node`` number serves as ``place``. Each of the up to
        ``n_arcs`` arcs goes from ``node`` to ``peer``, with ``is_pooled`` set if ``peer`` has the higher degree.
        """
        nodes, n_nodes = materialize_counted(nodes)
        n_tasks = min(
            arcs.sparkSession.sparkContext.defaultParallelism,
            2 + n_arcs // MIN_ARCS_PER_TASK,
        )
        n_blocks = max(ceil((n_nodes + n_arcs) / NARROW_ROWS_PER_BLOCK), n_tasks)
        src_block, dst_block = (
            f"int(pmod(xxhash64({endpoint} DIV {NODES_PER_RUN}), {n_blocks}))"
            for endpoint in ("node", "peer")
        )
        position_exprs = [
            f"{src_block} AS src_block",
            f"{dst_block} AS dst_block",
            "node AS src_place",
            "peer AS dst_place",
        ]
        block_arcs = arcs.selectExpr(*position_exprs, "1 AS weight", "is_pooled")
        routes = materialize(
            block_arcs.groupBy("src_block", "dst_block").applyInArrow(
                lane_ends, ROUTE_SCHEMA
            )
        )
        return cls(nodes.withColumn("block", expr(src_block)), routes, n_blocks)

    def run(
        self, program: BlockProgram, initial_state: DataFrame, n_steps: float = inf
    ) -> DataFrame:
        """Run ``program`` for ``n_steps`` supersteps, or until no messages are sent, and materialize its result.

        ``initial_state`` has a ``block`` column and any other columns that the program needs to initialize.
        """
        n_partitions = max(
            self.n_blocks, shuffle_partitions(initial_state.sparkSession)
        )
        routes = (
            self.lanes.repartition(n_partitions, "block")
            .sortWithinPartitions("block")
            .persist()
        )

        def run_superstep(messages: DataFrame, is_last: bool = False) -> DataFrame:
            schema = f"block int, {program.schema}" if is_last else MESSAGE_SCHEMA
            grouped_messages = messages.repartition(n_partitions, "block").groupBy(
                "block"
            )
            return grouped_messages.cogroup(routes.groupBy("block")).applyInArrow(
                make_superstep_function(program, is_last), schema
            )

        block_sizes = materialize(self.seats.groupBy("block").count()).groupBy("block")
        grouped_state = initial_state.repartition(n_partitions, "block").groupBy(
            "block"
        )
        messages, n_messages = (
            grouped_state.cogroup(block_sizes).applyInArrow(
                make_init_function(program), MESSAGE_SCHEMA
            ),
            None,
        )
        try:
            while n_steps > STEPS_PER_CUT and n_messages != 0:
                previous_messages, n_steps = messages, n_steps - STEPS_PER_CUT
                messages, n_messages = materialize_measured(
                    stride(messages, run_superstep),
                    count_if(col("sender") != STATE_SENDER),
                )
                discard(previous_messages)
            result = materialize(
                run_superstep(
                    stride(messages, run_superstep, 0 if n_messages == 0 else n_steps),
                    is_last=True,
                )
            )
        finally:
            routes.unpersist()
        discard(messages)
        return result

    def with_ids(self, result: DataFrame) -> DataFrame:
        """Replace ``block`` and ``place`` with the vertex ``id``."""
        ids, rows = (
            df.repartition(self.n_blocks, *POSITION_COLUMNS)
            for df in (self.seats.select("id", *POSITION_COLUMNS), result)
        )
        return (
            ids.hint("shuffle_hash")
            .join(rows, POSITION_COLUMNS)
            .drop(*POSITION_COLUMNS)
        )


def _assign_locality_labels(arcs: DataFrame) -> DataFrame:
    """Assign a ``label`` to each hashed vertex ID (``home``) with a few rounds of label propagation.

    Labels with too many vertices to co-locate are dropped. A hash collision only puts two vertices in the same block.
    """
    pairs = arcs.selectExpr(
        "stack(2, hash(src), hash(dst), hash(dst), hash(src)) AS (node, peer)"
    )
    nodes = materialize(pairs.select("node").distinct())
    # Pack the count and label into one integer, so that taking the maximum needs no sort.
    most_frequent_label = expr(
        f"pmod(max(shiftleft(count, 32) + label), {2**32}) AS label"
    )
    with arc_join(
        *materialize_counted(pairs.union(nodes.select("node", "node"))),
        grouped_by_peer=True,
    ) as join_arcs:

        def propagate_labels(labels: DataFrame) -> DataFrame:
            return (
                join_arcs(labels)
                .groupBy("peer", "label")
                .count()
                .groupBy(col("peer").alias("node"))
                .agg(most_frequent_label)
            )

        labels = repeat(
            nodes.selectExpr("node", f"node + {2**31} AS label"),
            propagate_labels,
            STEPS_PER_CUT,
        )
    oversized_labels = (
        labels.groupBy("label").count().filter(col("count") > MAX_NEIGHBORHOOD_SIZE)
    )
    return lookup_join(
        labels, oversized_labels, ["label"], "left_anti"
    ).withColumnRenamed("node", "home")
