"""Block program that propagates amounts between vertices, tracked by origin.

Amounts use a CSR-like layout of three arrays: origin counts per vertex, flattened origin codes and flattened amounts.
"""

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

# Up to this many cells per entry, aggregating into a dense array is faster than sorting.
CELLS_PER_ENTRY = 8

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_amount_propagation_program() -> BlockProgram:
    """Build a program that sums each vertex's initial ``valor`` and its shares of its donors' amounts, by ``code``."""
    return BlockProgram(
        _init_state,
        _merge_messages,
        _build_messages,
        _build_result,
        "place int, code array<int>, valor array<double>",
    )


def _init_state(n_vertices: int, rows: pa.Table) -> Arrays:
    vertex_indices, codes, amounts = (
        column.to_numpy()
        for column in rows.select(["place", "code", "valor"]).sort_by("place")
    )
    return count_list_entries(vertex_indices, n_vertices), codes, amounts


def _merge_messages(direct: Arrays, offers: Messages) -> tuple[Arrays, Arrays]:
    indices = np.arange(len(direct[0]))
    return direct, _sum_messages(
        len(indices), [(direct, (indices, indices, np.ones(len(indices)))), *offers]
    )


def _build_messages(received: Arrays, arcs: Arrays) -> Arrays:
    return _sum_messages(int(arcs[1].max()) + 1, [(received, arcs)])


def _build_result(received: Arrays) -> dict:
    sizes, codes, amounts = received
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return {
        "place": np.arange(len(sizes), dtype=np.int32),
        "code": pa.ListArray.from_arrays(offsets, codes),
        "valor": pa.ListArray.from_arrays(offsets, amounts),
    }


def _sum_messages(n_targets: int, offers: Messages) -> Arrays:
    contributions = []
    for (sizes, codes, amounts), (sources, targets, shares) in offers:
        arc_indices, entry_indices = locate_list_entries(sizes, sources)
        contributions.append(
            (
                targets[arc_indices],
                codes[entry_indices],
                amounts[entry_indices] * shares[arc_indices],
            )
        )
    targets, codes, amounts = map(np.concatenate, zip(*contributions))
    n_codes = int(codes.max(initial=0)) + 1
    cells = targets.astype(np.int64) * n_codes + codes
    if n_targets * n_codes <= CELLS_PER_ENTRY * len(cells):
        unique_cells = np.flatnonzero(np.bincount(cells))
        totals = np.bincount(cells, amounts)[unique_cells]
    else:
        unique_cells, inverse = np.unique(cells, return_inverse=True)
        totals = np.bincount(inverse, amounts).astype(np.float64)
    return (
        count_list_entries(unique_cells // n_codes, n_targets),
        (unique_cells % n_codes).astype(np.int32),
        totals,
    )
