"""Connected components computed locally on the bounded subset of arcs held by one task."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

MEMBERS_SCHEMA = "node bigint, root bigint"
ARCS_PER_CHUNK = 2_000_000
TRIM_RATIO_THRESHOLD = 0.99

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def weak_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each endpoint to the node with the lowest priority (``*_draw``) in its weak component, per chunk."""
    chunk, n_arcs = [], 0
    for batch in batches:
        chunk.append(batch)
        n_arcs += batch.num_rows
        if n_arcs >= ARCS_PER_CHUNK:
            yield _find_chunk_weak_roots(pa.Table.from_batches(chunk))
            chunk, n_arcs = [], 0
    if n_arcs:
        yield _find_chunk_weak_roots(pa.Table.from_batches(chunk))


def strong_roots(arcs: pa.Table) -> pa.Table:
    """Map each endpoint to a representative node of its strongly connected component.

    Arcs that leave a source or enter a sink are trimmed in bulk until a pass removes too few. Kosaraju's
    algorithm then runs on the remaining arcs only.
    """
    nodes, inverse = np.unique(
        [arcs["src"].to_numpy(), arcs["dst"].to_numpy()], return_inverse=True
    )
    pairs, prev_size = inverse.reshape(2, -1), np.inf
    while pairs.size < TRIM_RATIO_THRESHOLD * prev_size:
        has_outgoing, has_incoming = (
            np.bincount(endpoints, minlength=len(nodes)) > 0 for endpoints in pairs
        )
        pairs, prev_size = (
            pairs[:, has_incoming[pairs[0]] & has_outgoing[pairs[1]]],
            pairs.size,
        )

    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in pairs.T.tolist():
        successors[src].append(dst)
        predecessors[dst].append(src)
    visited = set()
    finish_order = [
        node
        for start in list(successors)
        for node in _postorder(start, successors, visited)
    ]
    roots, visited = nodes.copy(), set()
    for root in reversed(finish_order):
        roots[list(_postorder(root, predecessors, visited))] = nodes[root]
    return pa.table({"node": nodes, "root": roots})


def _find_chunk_weak_roots(arcs: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([arcs["src"].to_numpy(), arcs["dst"].to_numpy()])
    priorities = np.concatenate(
        [arcs["src_draw"].to_numpy(), arcs["dst_draw"].to_numpy()]
    )
    nodes, inverse = np.unique(endpoints, return_inverse=True)
    node_priorities = np.empty_like(nodes)
    node_priorities[inverse] = priorities
    priority_order = np.argsort(node_priorities)
    nodes = nodes[priority_order]
    pairs = np.argsort(priority_order)[inverse].reshape(2, -1)
    parent = np.arange(len(nodes))
    while pairs.size:
        np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        pairs = parent[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})


def _postorder(
    start: int, neighbors: dict[int, list[int]], visited: set[int]
) -> Iterator[int]:
    if start in visited:
        return
    visited.add(start)
    stack = [(start, iter(neighbors[start]))]
    while stack:
        next_node = next((node for node in stack[-1][1] if node not in visited), None)
        if next_node is None:
            yield stack.pop()[0]
        else:
            visited.add(next_node)
            stack.append((next_node, iter(neighbors[next_node])))
