"""Block program for multi-source BFS that tracks each node's reachable landmarks in a bitset."""

from __future__ import annotations

import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from giftgraph.functions.parcels import (
    Arrays,
    Messages,
    BlockProgram,
    locate_list_entries,
    count_list_entries,
)

WORD_BITS = 64

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_distance_count_program(n_words: int, by: tuple[str, ...]) -> BlockProgram:
    """Build a program that propagates each node's landmark ``bit`` (-1 if none) and counts new bits per ``distance``.

    Counts are summed for each graph identified by the ``by`` columns and keyed by one of its nodes.
    ``n_by_leaves`` is the same count weighted by each node's ``n_leaves``.
    """
    schema = "node bigint, distance bigint, n_new bigint, n_by_leaves bigint"
    return BlockProgram(
        partial(_init_state, n_words, by),
        _merge_messages,
        _build_messages,
        _build_result,
        schema,
    )


def _init_state(
    n_words: int, by: tuple[str, ...], n_nodes: int, rows: pa.Table
) -> Arrays:
    rows = rows.sort_by("node")
    nodes, n_leaves, bits = (
        rows[name].to_numpy() for name in ("node", "n_leaves", "bit")
    )
    # Each graph's nodes are contiguous in sort order.
    first_nodes = np.sort(
        rows.group_by(["block", *by])
        .aggregate([("node", "min")])["node_min"]
        .to_numpy()
    )
    seen, (words, shifts) = np.zeros((n_nodes, n_words), np.uint64), np.divmod(
        bits[bits >= 0], WORD_BITS
    )
    seen[bits >= 0, words] = np.uint64(1) << shifts.astype(np.uint64)
    return (
        np.diff(nodes, prepend=0),
        n_leaves,
        first_nodes,
        seen,
        np.zeros((0, 2, len(first_nodes)), np.int64),
    )


def _merge_messages(kept: Arrays, offers: Messages) -> tuple[Arrays, Arrays]:
    node_deltas, n_leaves, first_nodes, seen, counts = kept
    nodes, reached = node_deltas.cumsum(), seen.copy()
    for (sizes, words, bits), (slots, targets, _) in offers:
        arc_indices, entry_indices = locate_list_entries(sizes, slots)
        np.bitwise_or.at(
            reached,
            (nodes.searchsorted(targets[arc_indices]), words[entry_indices]),
            bits[entry_indices],
        )
    new_bits = reached ^ seen if len(counts) else seen
    n_new = np.bitwise_count(new_bits).sum(axis=1, dtype=np.int64)
    graph_totals = np.add.reduceat(
        [n_new, n_new * n_leaves], nodes.searchsorted(first_nodes), axis=1
    )
    counts = np.concatenate([counts, [graph_totals]])
    return (node_deltas, n_leaves, first_nodes, reached, counts), (
        nodes[n_new > 0],
        new_bits[n_new > 0],
        first_nodes,
        counts,
    )


def _build_messages(current: Arrays, arcs: Arrays) -> Arrays:
    (nodes, new_bits, *_), (sources, slots, _) = current, arcs
    has_update = nodes.searchsorted(sources) < nodes.searchsorted(sources, "right")
    if not has_update.any():
        return ()
    updated_slots, inverse = np.unique(slots[has_update], return_inverse=True)
    merged = np.zeros((len(updated_slots), new_bits.shape[1]), np.uint64)
    np.bitwise_or.at(merged, inverse, new_bits[nodes.searchsorted(sources[has_update])])
    rows, words = merged.nonzero()
    return (
        count_list_entries(updated_slots[rows], slots.max() + 1),
        words.astype(np.int16),
        merged[rows, words],
    )


def _build_result(current: Arrays) -> dict:
    *_, first_nodes, counts = current
    distances, graph_indices = counts[:, 0].nonzero()
    n_new, n_by_leaves = counts[distances, :, graph_indices].T
    return {
        "node": first_nodes[graph_indices],
        "distance": distances,
        "n_new": n_new,
        "n_by_leaves": n_by_leaves,
    }
