"""Block programs that maintain a HyperLogLog sketch per vertex (Flajolet et al., 2007).

Each element is encoded as a *coupon*: a 26-bit address taken from its hash, followed by 6 bits for the rank
of the remaining bits. A sparse sketch lists its coupons, so its count is exact. A dense one uses a byte per register.
Sketches are stored as four arrays: coupon list sizes, flattened coupons, each sketch's row index in a register
pool, and the pool itself. Identical sketches share a pool row, and sparse sketches use the all-zero row 0.
"""

from __future__ import annotations

import sys
from functools import partial
from itertools import chain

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

ADDRESS_BITS, RANK_BITS = 26, 6
REGISTERS_PER_COUPON = 8
SKETCH_BATCH_SIZE = 256
# Once a hop reaches no new vertices, later hops cannot either. The second hop allows for coupon collisions.
MAX_IDLE_HOPS = 2

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def get_max_coupons(n_registers: int) -> int:
    """Return the maximum number of coupons in a sparse sketch."""
    return n_registers // REGISTERS_PER_COUPON


def make_pair_count_program(n_registers: int) -> BlockProgram:
    """Build a program that merges sketches hop by hop and counts the vertex pairs at each distance (``hops``)."""
    return BlockProgram(
        partial(_init_state, n_registers),
        _merge_messages,
        _build_messages,
        _build_pair_count_result,
        "hops bigint, n_pairs bigint",
    )


def make_closeness_program(n_registers: int) -> BlockProgram:
    """Build a program that merges sketches hop by hop and computes harmonic closeness (sum of 1 / distance)."""
    return BlockProgram(
        partial(_init_state, n_registers),
        _merge_messages,
        _build_messages,
        _build_closeness_result,
        "place int, closeness double",
    )


def _init_state(n_registers: int, n_vertices: int, rows: pa.Table) -> Arrays:
    vertex_indices = rows["place"].to_numpy().astype(np.int64)
    coupons = rows["coupon"].to_numpy()
    n_reached = np.zeros(n_vertices, np.int64)
    n_reached[vertex_indices] = rows["n_donors"].to_numpy()
    pool = np.zeros((1, n_registers), np.uint8)
    is_dense = n_reached >= get_max_coupons(n_registers)
    sketches = _add_coupons(
        vertex_indices << 32 | coupons, is_dense, np.zeros(n_vertices, np.int64), pool
    )
    return (
        *sketches,
        np.zeros(n_vertices, np.int8),
        n_reached,
        n_reached.astype(np.float64),
        np.zeros(0, np.int64),
    )


def _merge_messages(kept: Arrays, offers: Messages) -> tuple[Arrays, Arrays]:
    """Merge incoming sketches. Sparse sketches forward only new coupons and are cleared once they converge."""
    *sketches, n_idle, n_reached, closeness, totals = kept
    updates = sketches
    changed = np.ones(len(n_reached), bool)
    # The initial state already covers the first hop.
    if len(totals):
        is_active = n_idle < MAX_IDLE_HOPS
        prev_levels = _compute_fill_levels(sketches)
        prev_coupons = _encode_coupons(sketches)
        self_message = (sketches, (np.arange(len(n_reached)),) * 2)
        active_messages = (
            (payload, [column[is_active[arcs[1]]] for column in arcs])
            for payload, arcs in chain([self_message], offers)
        )
        sketches = _merge_sketches(
            len(n_reached), sketches[-1].shape[1], active_messages
        )
        sizes, _, rows, pool = sketches
        changed = _compute_fill_levels(sketches) != prev_levels
        n_new = np.maximum(
            sizes + _estimate_cardinalities(pool)[rows] - 1 - n_reached, 0
        )
        n_reached = n_reached + n_new
        closeness = closeness + n_new / (len(totals) + 1)
        n_idle = np.where(changed | (rows > 0), 0, n_idle + is_active)
        updates = _filter_coupons(
            sketches,
            np.isin(
                _encode_coupons(sketches), prev_coupons, assume_unique=True, invert=True
            ),
        )
        sketches = _filter_coupons(sketches, np.repeat(n_idle < MAX_IDLE_HOPS, sizes))
    totals = np.append(totals, n_reached.sum())
    return (*sketches, n_idle, n_reached, closeness, totals), (
        *updates,
        closeness,
        totals,
        changed,
    )


def _build_messages(current: Arrays, arcs: Arrays) -> Arrays:
    sketches, changed, (sources, slots, _) = current[:4], current[-1], arcs
    has_update = changed[sources]
    if not has_update.any():
        return ()
    return _merge_sketches(
        slots.max() + 1,
        sketches[-1].shape[1],
        [(sketches, (sources[has_update], slots[has_update]))],
    )


def _build_pair_count_result(current: Arrays) -> dict:
    *_, totals, _ = current
    return {
        "hops": np.arange(1, len(totals) + 1),
        "n_pairs": np.diff(totals, prepend=0),
    }


def _build_closeness_result(current: Arrays) -> dict:
    *_, closeness, _, _ = current
    return {"place": np.arange(len(closeness), dtype=np.int32), "closeness": closeness}


def _compute_fill_levels(sketches: Arrays) -> np.ndarray:
    """Return a value per sketch that changes whenever the sketch grows."""
    sizes, _, rows, pool = sketches
    return pool.sum(axis=1, dtype=np.int64)[rows] - sizes


def _encode_coupons(sketches: Arrays) -> np.ndarray:
    """Return the coupons of all sparse sketches, each with its sketch index packed into the upper 32 bits."""
    sizes, coupons, *_ = sketches
    return np.repeat(np.arange(len(sizes)), sizes) << 32 | coupons


def _filter_coupons(sketches: Arrays, mask: np.ndarray) -> Arrays:
    sizes, coupons, rows, pool = sketches
    return (
        count_list_entries(np.repeat(np.arange(len(sizes)), sizes)[mask], len(sizes)),
        coupons[mask],
        rows,
        pool,
    )


def _merge_sketches(n_targets: int, n_registers: int, offers: Messages) -> Arrays:
    pool_index = {bytes(n_registers): 0}
    encoded_coupons = []
    incoming_rows = []
    for (sizes, coupons, rows, pool), (sources, targets, *_) in offers:
        arc_indices, entry_indices = locate_list_entries(sizes, sources)
        target_prefixes = targets.astype(np.int64) << 32
        encoded_coupons.append(target_prefixes[arc_indices] | coupons[entry_indices])
        incoming_rows.append(
            (target_prefixes | _intern_registers(pool, pool_index)[rows[sources]])[
                rows[sources] > 0
            ]
        )
    targets, incoming_rows = np.divmod(
        _dedupe_sorted(np.concatenate(incoming_rows)), 2**32
    )
    pool = _build_register_pool(pool_index)
    rows = np.zeros(n_targets, np.int64)
    rows[targets] = incoming_rows
    # Cache unions so that targets receiving the same pool rows share one result.
    n_incoming, union_cache = np.bincount(targets), {}
    merge_targets = np.flatnonzero(n_incoming > 1)
    for target, end, n_rows in zip(
        merge_targets.tolist(),
        n_incoming.cumsum()[merge_targets].tolist(),
        n_incoming[merge_targets].tolist(),
    ):
        rows_to_merge = incoming_rows[end - n_rows : end]
        if (key := rows_to_merge.tobytes()) not in union_cache:
            union_cache[key] = pool_index.setdefault(
                pool[rows_to_merge].max(axis=0).tobytes(), len(pool_index)
            )
        rows[target] = union_cache[key]
    return _add_coupons(
        np.concatenate(encoded_coupons),
        rows > 0,
        rows,
        _build_register_pool(pool_index),
    )


def _add_coupons(
    encoded_coupons: np.ndarray,
    is_dense: np.ndarray,
    rows: np.ndarray,
    pool: np.ndarray,
) -> Arrays:
    """Add ``encoded_coupons`` (sketch index in the upper 32 bits) to the sparse lists or dense registers."""
    encoded_coupons = _dedupe_sorted(encoded_coupons)
    n_sketches = len(rows)
    n_registers = pool.shape[1]
    sketch_indices = encoded_coupons >> 32
    coupons = encoded_coupons.astype(np.uint32)
    dense_mask = (
        is_dense
        | (
            count_list_entries(sketch_indices, n_sketches)
            > get_max_coupons(n_registers)
        )
    )[sketch_indices]
    addresses = (coupons >> RANK_BITS) % n_registers
    ranks = (coupons % 2**RANK_BITS).astype(np.uint8)
    update_mask = dense_mask & (ranks > pool[rows[sketch_indices], addresses])
    updated_sketches, inverse = np.unique(
        sketch_indices[update_mask], return_inverse=True
    )
    registers = pool[rows[updated_sketches]]
    np.maximum.at(registers, (inverse, addresses[update_mask]), ranks[update_mask])

    rows[updated_sketches] = 0
    pool_index, (used_rows, inverse) = {bytes(n_registers): 0}, np.unique(
        rows, return_inverse=True
    )
    rows = _intern_registers(pool[used_rows], pool_index)[inverse]
    rows[updated_sketches] = _intern_registers(registers, pool_index)
    return (
        count_list_entries(sketch_indices[~dense_mask], n_sketches),
        coupons[~dense_mask],
        rows,
        _build_register_pool(pool_index),
    )


def _intern_registers(
    registers: np.ndarray, pool_index: dict[bytes, int]
) -> np.ndarray:
    """Return each sketch's pool row, adding unseen sketches to ``pool_index`` in place."""
    return np.array(
        [
            pool_index.setdefault(sketch.tobytes(), len(pool_index))
            for sketch in registers
        ],
        np.int32,
    )


def _build_register_pool(pool_index: dict[bytes, int]) -> np.ndarray:
    return np.frombuffer(b"".join(pool_index), np.uint8).reshape(len(pool_index), -1)


def _dedupe_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _estimate_cardinalities(registers: np.ndarray) -> np.ndarray:
    """Estimate the cardinality of dense sketches, correcting for bias when many registers are empty (Ertl, 2017)."""
    n_sketches, n_registers = registers.shape
    powers = 0.5 ** np.arange(2**RANK_BITS)
    sums = np.zeros(n_sketches)
    empty_fraction = np.zeros(n_sketches)
    for start in range(0, n_sketches, SKETCH_BATCH_SIZE):
        batch = slice(start, start + SKETCH_BATCH_SIZE)
        sums[batch], empty_fraction[batch] = powers.take(registers[batch]).sum(
            axis=1
        ), (registers[batch] == 0).mean(axis=1)
    for exponent in range(ADDRESS_BITS):
        empty_fraction = empty_fraction * empty_fraction
        sums += n_registers * 2.0**exponent * empty_fraction
    return np.rint(n_registers**2 / (2 * np.log(2) * sums)).astype(np.int64)
