"""Shared edge join and checkpointing helpers for iterative graph algorithms."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, count, count_if, expr, lit

from giftgraph.support.salting import (
    SHARD,
    Hubs,
    broadcast_if_small,
    is_small_graph,
    get_partition_count,
    is_small_input,
)
from giftgraph.support.scratch import (
    discard,
    materialize,
    materialize_counted,
    materialize_measured,
    read_together,
)

MIN_ARCS_PER_TASK = 15_000
STEPS_PER_CUT = 4
SPARSE_SHARE = 0.05
# In an undirected graph, a BFS layer's neighbours are unvisited, in that layer, or in the previous one.
UNDIRECTED_LOOK_BACK = 2

Step = Callable[[DataFrame], DataFrame]


@contextmanager
def arc_join(
    arcs: DataFrame, n_arcs: int, grouped_by_peer: bool = False
) -> Iterator[Step]:
    """Prepare ``arcs`` once and yield a function that joins a DataFrame to them on ``node``.

    ``n_arcs`` is the row count of ``arcs``. Small graphs use a broadcast join. They cannot have large
    groups, so if the result will be ``grouped_by_peer``, a single shuffle on ``peer`` serves all
    levels of that aggregation.

    For larger graphs, the arcs are salted on hot keys, partitioned, sorted and cached, so that each
    step shuffles only its own rows.
    """
    n_partitions = get_partition_count(arcs.sparkSession, n_arcs)
    if is_small_graph(arcs.sparkSession, n_arcs):
        broadcast_arcs = broadcast(arcs)
        n_tasks = min(n_partitions, 2 + n_arcs // MIN_ARCS_PER_TASK)
        if grouped_by_peer:
            yield lambda df: df.join(broadcast_arcs, "node").repartition(
                n_tasks, "peer"
            )
        else:
            yield lambda df: df.join(broadcast_arcs, "node")
        return

    hubs = Hubs.find(arcs.groupBy("node").count(), n_arcs)
    key, salted_arcs = (["node", SHARD], hubs.deal(arcs)) if hubs else (["node"], arcs)
    cached_arcs = (
        salted_arcs.repartition(n_partitions, *key).sortWithinPartitions(*key).persist()
    )
    try:
        yield lambda df: (hubs.copy(df) if hubs else df).join(
            cached_arcs.hint("merge"), key
        ).drop(SHARD)
    finally:
        cached_arcs.unpersist()


def repeat(state: DataFrame, step: Step, n_iterations: int) -> DataFrame:
    """Apply ``step`` a fixed number of times, checkpointing the state every few steps."""
    checkpoint = None
    for n_done in range(0, n_iterations, STEPS_PER_CUT):
        state = materialize(
            stride(state, step, min(STEPS_PER_CUT, n_iterations - n_done))
        )
        if checkpoint is not None:
            discard(checkpoint)
        checkpoint = state
    return state


class IterationState(NamedTuple):
    """A checkpoint of the ``rows`` that were active in the last ``n_steps`` of ``n_done`` steps."""

    rows: DataFrame
    n_steps: int
    n_done: int
    is_large: bool = False
    resting: DataFrame | None = None


def iterate_until_converged(
    state: DataFrame, step: Step, join_arcs: Step | None = None
) -> DataFrame:
    """Apply ``step`` until it marks no row as ``changed``. It must be a no-op on a converged state.

    If ``step`` only propagates updates through ``join_arcs``, a large state switches to incremental
    processing once few of its rows change. Later steps then process only the nodes that updates reach.
    """
    *_, last = _iterate_states(state, step, join_arcs)
    if last.resting is None:
        return last.rows.drop("changed")
    return materialize(
        last.rows.unionByName(last.resting.join(last.rows, "node", "left_anti")).drop(
            "changed"
        )
    )


def report_until_converged(
    state: DataFrame,
    step: Step,
    join_arcs: Step,
    report: Callable[[IterationState], DataFrame],
) -> list[DataFrame]:
    """Run like ``iterate_until_converged``, but return only the result of ``report`` for each checkpoint."""
    checkpoints = _iterate_states(state, step, join_arcs)
    return [
        materialize(report(checkpoint)) if checkpoint.is_large else report(checkpoint)
        for checkpoint in checkpoints
    ]


def _iterate_states(
    state: DataFrame, step: Step, join_arcs: Step | None
) -> Iterator[IterationState]:
    """Yield each checkpoint. A large one is deleted once the next is written, unless it holds the inactive rows."""
    inactive = None
    is_large = False
    n_done = 0
    n_changed = None
    counts = array(count(lit(1)), count_if("changed"))
    while n_changed != 0:
        active, n_steps = (
            (state, STEPS_PER_CUT)
            if inactive is None
            else (_with_reactivated_nodes(state, inactive, join_arcs), 1)
        )
        checkpoint, (n_rows, n_changed) = materialize_measured(
            stride(active, step, n_steps), counts
        )
        if is_large:
            discard(state)
        state = checkpoint
        is_large = not is_small_graph(checkpoint.sparkSession, n_rows)
        n_done = n_done + n_steps
        yield IterationState(state, n_steps, n_done, is_large, inactive)
        if (
            join_arcs
            and inactive is None
            and is_large
            and 0 < n_changed < SPARSE_SHARE * n_rows
        ):
            # A node may have several rows, which must all be active or all be inactive.
            changed_nodes = broadcast_if_small(state.filter("changed").select("node"))
            inactive = state
            state = state.join(changed_nodes, "node", "left_semi")


def _with_reactivated_nodes(
    active: DataFrame, inactive: DataFrame, join_arcs: Step
) -> DataFrame:
    """Return the active rows plus the rows of inactive nodes that receive an update in the next step."""
    reached = (
        join_arcs(active.filter("changed")).select(col("peer").alias("node")).distinct()
    )
    reactivated = broadcast_if_small(reached.join(active, "node", "left_anti"))
    return active.unionByName(inactive.join(reactivated, "node", "left_semi"))


def stride(state: DataFrame, step: Step, n_steps: int = STEPS_PER_CUT) -> DataFrame:
    """Chain steps into one query plan. ``step`` must read its input only once, or the plan grows exponentially."""
    for _ in range(n_steps):
        state = step(state)
    return state


def expand_frontier(
    start: DataFrame,
    step: Callable[[DataFrame, DataFrame], DataFrame],
    look_back: int | None = None,
) -> list[DataFrame]:
    """Expand the frontier from ``start`` until it is empty, and return all layers in order.

    ``step`` receives the current frontier and the union of the last ``look_back`` layers (all layers by
    default). Each layer is written only once.
    """
    frontier, n_rows = materialize_counted(start)
    layers = [frontier]
    while n_rows:
        recent_layers = layers[-look_back:] if look_back else layers
        frontier, n_rows = materialize_counted(
            step(frontier, read_together(recent_layers))
        )
        layers.append(frontier)
    return layers


def drop_visited(
    frontier: DataFrame,
    visited: DataFrame,
    key: Sequence[str],
    drop_condition: str = "true",
) -> DataFrame:
    """Anti-join ``frontier`` against the materialized ``visited`` table on ``key`` and ``drop_condition``.

    The condition refers to the columns of ``visited`` as ``old_*``. When the frontier is small, as in
    the long tail of a search, its keys are broadcast to filter a large ``visited`` without shuffling it.
    """
    if not is_small_input(visited):
        frontier, n_rows = materialize_counted(frontier)
        if is_small_graph(frontier.sparkSession, n_rows):
            visited = visited.join(
                broadcast(frontier.select(*key)), list(key), "left_semi"
            )
    prefixed_visited = visited.toDF(*(f"old_{name}" for name in visited.columns))
    key_conditions = [col(name) == col(f"old_{name}") for name in key]
    return frontier.join(
        prefixed_visited, [*key_conditions, expr(drop_condition)], "left_anti"
    )
