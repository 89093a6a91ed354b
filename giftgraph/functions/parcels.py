"""Executor-side message passing between blocks of vertices.

The arcs from one block to another form a *route*, and all data sent over a route in one superstep is batched
into one compressed *message*. A message has one *slot* per vector, and many arcs can share a slot.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Sequence
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

MESSAGE_SCHEMA = "block int, sender int, payload binary"
ROUTE_SCHEMA = "block int, other int, is_outward boolean, payload binary"
# Sentinel sender id for the state that a block carries over to its next superstep.
STATE_SENDER = -1

Arrays = Sequence[np.ndarray]
# Each item pairs vectors with the sources, targets and weights of their outgoing arcs.
Messages = Iterable[tuple[Arrays, Arrays]]

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BlockProgram(NamedTuple):
    """Callbacks that define a Pregel-style computation over a block of vertices.

    Attributes:
        start: Builds the initial state from the block's vertex count and input rows.
        absorb: Merges incoming messages into the state; returns the new state and the current values.
        send: Builds the message for one route from the current values; returns an empty result if nothing changed.
        report: Converts the current values to result columns.
        schema: DDL schema of the result columns.
    """

    start: Callable[[int, pa.Table], Arrays]
    absorb: Callable[[Arrays, Messages], tuple[Arrays, Arrays]]
    send: Callable[[Arrays, Arrays], Arrays]
    report: Callable[[Arrays], dict]
    schema: str


def lane_ends(key: tuple, arcs: pa.Table) -> pa.Table:
    """Split a route's arcs into outbound (source to slot) and inbound (slot to target) routing tables."""
    sources, targets, weights, is_pooled = (
        arcs[name].to_numpy()
        for name in ("src_place", "dst_place", "weight", "is_pooled")
    )
    _, first_indices, slots = np.unique(
        np.where(is_pooled, ~targets, sources), return_index=True, return_inverse=True
    )
    is_first = np.bincount(first_indices, minlength=len(slots)) > 0
    outbound = [
        column[is_pooled | is_first]
        for column in (sources, slots, np.where(is_pooled, weights, 1))
    ]
    inbound = [
        column[~is_pooled | is_first]
        for column in (slots, targets, np.where(is_pooled, 1, weights))
    ]
    blocks = np.array([block.as_py() for block in key], np.int32)
    payloads = [_serialize_arrays(outbound), _serialize_arrays(inbound)]
    return pa.table(
        {
            "block": blocks,
            "other": blocks[::-1],
            "is_outward": [True, False],
            "payload": payloads,
        }
    )


def make_init_function(program: BlockProgram) -> Callable:
    """Return a function that builds a block's initial state message from its input rows and vertex count."""

    def init_block(key: tuple, rows: pa.Table, block_size: pa.Table) -> pa.Table:
        return _build_message_table(
            [
                (
                    key[0].as_py(),
                    STATE_SENDER,
                    _serialize_arrays(
                        program.start(block_size["count"][0].as_py(), rows)
                    ),
                )
            ]
        )

    return init_block


def make_superstep_function(program: BlockProgram, is_last: bool = False) -> Callable:
    """Return a function that runs one superstep on a block and emits its messages, or its result if ``is_last``."""

    def run_superstep(key: tuple, messages: pa.Table, routes: pa.Table) -> pa.Table:
        block = key[0].as_py()
        payloads = dict(zip(messages["sender"].to_pylist(), messages["payload"]))
        routing_tables = dict(
            zip(
                zip(routes["other"].to_pylist(), routes["is_outward"].to_pylist()),
                routes["payload"],
            )
        )
        state = _deserialize_arrays(payloads.pop(STATE_SENDER))
        incoming = (
            (
                _deserialize_arrays(payloads[sender]),
                _deserialize_arrays(routing_tables[sender, False]),
            )
            for sender in sorted(payloads)
        )
        state, current = program.absorb(state, incoming)
        if is_last:
            result = pa.table(program.report(current))
            return result.add_column(
                0, "block", pa.array(np.full(len(result), block, np.int32))
            )
        outgoing = [(block, STATE_SENDER, _serialize_arrays(state))]
        for (other_block, is_outbound), arcs in routing_tables.items():
            if is_outbound and (
                message := program.send(current, _deserialize_arrays(arcs))
            ):
                outgoing.append((other_block, block, _serialize_arrays(message)))
        return _build_message_table(outgoing)

    return run_superstep


def locate_list_entries(
    sizes: np.ndarray, selected_lists: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each entry of the selected lists, return its index in ``selected_lists`` and its flattened array offset."""
    lengths = sizes[selected_lists]
    list_indices = np.repeat(np.arange(len(selected_lists)), lengths)
    return (
        list_indices,
        np.arange(len(list_indices))
        + (np.cumsum(sizes)[selected_lists] - np.cumsum(lengths))[list_indices],
    )


def count_list_entries(list_indices: np.ndarray, n_lists: int) -> np.ndarray:
    """Count the entries in each list, given the list index of every entry."""
    return np.bincount(list_indices, minlength=n_lists).astype(np.int32)


def _build_message_table(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    blocks, senders, payloads = zip(*rows)
    return pa.table(
        {
            "block": np.int32(blocks),
            "sender": np.int32(senders),
            "payload": list(payloads),
        }
    )


def _serialize_arrays(arrays: Arrays) -> bytes:
    buffer = BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return buffer.tell().to_bytes(8, "little") + pa.compress(
        buffer.getbuffer(), "zstd", asbytes=True
    )


def _deserialize_arrays(payload: pa.Scalar) -> Arrays:
    compressed = payload.as_buffer()
    n_bytes = int.from_bytes(compressed[:8].to_pybytes(), "little")
    buffer = BytesIO(pa.decompress(compressed[8:], n_bytes, "zstd", asbytes=True))
    arrays = []
    while buffer.tell() < n_bytes:
        arrays.append(np.load(buffer))
    return arrays
