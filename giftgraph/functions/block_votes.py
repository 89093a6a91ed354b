"""Block program for label propagation by weighted voting."""

from __future__ import annotations

import sys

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

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_label_propagation_program() -> BlockProgram:
    """Build a program that assigns each ``node`` its top-voted label per superstep and outputs its last two labels.

    A node's ``n_leaves`` leaves vote for its previous label. In the first round their labels are all
    distinct, so ``least_leaf`` is the only leaf that can win.
    """
    return BlockProgram(
        _init_state,
        _merge_messages,
        _build_messages,
        _build_result,
        "node bigint, current bigint, previous bigint",
    )


def _init_state(_: int, rows: pa.Table) -> Arrays:
    rows = rows.sort_by("node")
    nodes, n_leaves, min_leaves = (
        rows[name].to_numpy() for name in ("node", "n_leaves", "least_leaf")
    )
    return nodes, nodes, min_leaves, n_leaves, np.array(0)


def _merge_messages(kept: Arrays, offers: Messages) -> tuple[Arrays, Arrays]:
    nodes, current, previous, n_leaves, superstep = kept
    if superstep:
        vote_batches = [
            (
                np.arange(len(nodes)),
                previous,
                n_leaves if superstep > 1 else np.minimum(n_leaves, 1),
            )
        ]
        for (sizes, labels, votes), (slots, targets, weights) in offers:
            arc_indices, entry_indices = locate_list_entries(sizes, slots)
            vote_batches.append(
                (
                    nodes.searchsorted(targets)[arc_indices],
                    labels[entry_indices],
                    votes[entry_indices] * weights[arc_indices],
                )
            )
        current, previous = (
            _select_top_labels(*_sum_votes(*map(np.concatenate, zip(*vote_batches)))),
            current,
        )
    kept = nodes, current, previous, n_leaves, superstep + 1
    return kept, kept


def _build_messages(current: Arrays, arcs: Arrays) -> Arrays:
    (nodes, labels, *_), (sources, slots, weights) = current, arcs
    targets, labels, votes = _sum_votes(
        slots, labels[nodes.searchsorted(sources)], weights
    )
    return count_list_entries(targets, 0), labels, votes


def _build_result(current: Arrays) -> dict:
    return dict(zip(("node", "current", "previous"), current))


def _sum_votes(targets: np.ndarray, labels: np.ndarray, votes: np.ndarray) -> Arrays:
    """Sum votes per (target, label) pair, sorted by target and then label."""
    unique_labels, codes = np.unique(labels, return_inverse=True)
    keys, inverse = np.unique(targets * len(unique_labels) + codes, return_inverse=True)
    return (
        keys // len(unique_labels),
        unique_labels[keys % len(unique_labels)],
        np.bincount(inverse, votes).astype(np.int64),
    )


def _select_top_labels(
    targets: np.ndarray, labels: np.ndarray, votes: np.ndarray
) -> np.ndarray:
    """Return each target's top-voted label from the sorted vote totals, breaking ties by smallest label."""
    is_top = (
        votes
        == np.maximum.reduceat(votes, np.flatnonzero(np.diff(targets, prepend=-1)))[
            targets
        ]
    )
    return labels[is_top][np.diff(targets[is_top], prepend=-1) > 0]
