"""Test tracing funds to their origins, propagating all origins of a vertex together."""

from decimal import Decimal

import numpy as np
import pytest

from giftgraph.operators.flows import trace_origins
from tests.helpers import measuring_stored_tables, collect_tuples

PEOPLE = "id int, partido string"
GIFTS = "src int, dst int, valor decimal(18,2)"


def test_traces_origins_through_cycles_without_materializing_recipient_origin_pairs(
    spark,
):
    hub = 70
    parties = [None, *(f"P{index}" for index in range(69))]
    ring = list(range(71, 171))
    edges = [(donor, hub, 100 + donor) for donor in range(hub)] + [
        (hub, member, 10) for member in ring
    ]
    edges += [
        (member, ring[index - offset], offset)
        for index, member in enumerate(ring)
        for offset in (1, 7)
    ]
    edges += [(member, hub, 1) for member in ring] + [
        (member, 171, 1) for member in ring
    ]
    amounts = np.zeros((172, 172))
    for src, dst, valor in edges:
        amounts[dst, src] = valor
    shares = amounts / np.maximum(amounts.sum(axis=0), amounts.sum(axis=1))
    own_funds, flows = np.diag(amounts.sum(axis=0))[:, :hub], 0
    for _ in range(20):
        flows = shares @ (own_funds + flows)

    donations = spark.createDataFrame(
        [(src, dst, Decimal(valor)) for src, dst, valor in edges], GIFTS
    )
    with measuring_stored_tables(len) as row_counts:
        rows = trace_origins(
            spark.createDataFrame(list(enumerate(parties)), PEOPLE), donations
        ).collect()
    expected = {
        (vertex, parties[origin]): flows[vertex, origin]
        for vertex, origin in np.argwhere(flows).tolist()
    }
    assert {row[:2]: row.valor for row in rows} == pytest.approx(expected, rel=1e-12)
    assert len(rows) == len(expected) > 5 * max(row_counts)


@pytest.mark.parametrize(("valor", "expected"), [(5, [(2, None, 5.0)]), (0, [])])
def test_traces_origins_without_intermediaries(spark, valor, expected):
    donations = spark.createDataFrame([(1, 2, Decimal(valor))], GIFTS)
    assert (
        collect_tuples(
            trace_origins(spark.createDataFrame([], PEOPLE), donations, max_hops=2)
        )
        == expected
    )
