"""Tests that every query with a SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from giftgraph.queries import (
    QUERIES,
    building_sql,
    groups_sql,
    money_sql,
    reach_sql,
    reports_sql,
    structure_sql,
)
from giftgraph.sources.tables import SCHEMAS
from tests.helpers import assert_matches_sql, assert_scalable, checking_stored_plans

DEFINITIONS = {
    name: getattr(module, name.upper())
    for module in (
        building_sql,
        structure_sql,
        reach_sql,
        groups_sql,
        money_sql,
        reports_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}
EARLY = datetime(2016, 10, 2, 23, 59, tzinfo=timezone.utc)
LATE = datetime(2016, 10, 3, tzinfo=timezone.utc)
MAX_AMOUNT = Decimal("9999999999999999.99")
EMPTY_INPUT_RESULTS = {
    "approx_average_clustering": [(0, None, 0)],
    "approx_distinct_donors": [("all", "all", 0, 0)],
    "approx_reach_by_hops": [(hops, 0) for hops in range(1, 13)],
}


def make_candidate(
    seq, candidate_id, nome, partido, cidade="CURITIBA", cod_cidade=10000
):
    return dict(
        seq=seq,
        id=candidate_id,
        nome=nome,
        partido=partido,
        cidade=cidade,
        cod_cidade=cod_cidade,
    )


def make_donation(src, dst, valor, data, filed_at=EARLY):
    return dict(src=src, dst=dst, valor=valor, data=data, filed_at=filed_at)


# Synthetic rows with malformed names, ids and dates that the sample tables do not cover.
EDGE_CASE_ROWS = {
    "candidates": [
        make_candidate(-3, "", None, None),
        make_candidate(-2, "", "LATER NAME", "P1"),
        make_candidate(-1, 'a"b\\', 'LINE\r\nBREAK "Q" \\', "P1"),
        make_candidate(-4, "\U0001f600", "ASTRAL", "P1", cod_cidade=None),
        make_candidate(-5, "\uffee", "HIGH", "P1", cidade="curitiba", cod_cidade=7),
        make_candidate(-6, "alone", "ALONE", "P2", cidade="NOWHERE", cod_cidade=8),
        make_candidate(-7, None, "NOBODY", "P3", cod_cidade=9),
    ],
    "donations": [
        make_donation("", 'a"b\\', None, "29/02/2016"),
        make_donation("", 'a"b\\', None, "29/02/2015", LATE),
        make_donation('a"b\\', "\U0001f600", MAX_AMOUNT, "01/01/0001"),
        make_donation('a"b\\', "\U0001f600", MAX_AMOUNT, "01/03/2016"),
        make_donation("\U0001f600", "", Decimal("-0.50"), "01/03/2016"),
        make_donation("\U0001f600", "", Decimal("0.50"), "1/3/2016", LATE),
        make_donation("\U0001f600", "\uffee", Decimal("0.00"), "01/01/0000"),
        make_donation("\uffee", "\U0001f600", None, "05/10/1582"),
        make_donation("\uffee", "\U0001f600", Decimal("0.00"), "01/03/2016\n", LATE),
        make_donation("alone", "alone", Decimal("1.00"), "31/12/9999"),
        make_donation(None, None, None, None),
    ],
    "watchlist": [
        dict(id=person_id) for person_id in ("", "", "alone", "stranger", None)
    ],
}


@pytest.fixture(scope="module")
def odd_tables(samples, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("odd")
    for name in SCHEMAS:
        table = pq.read_table(samples / "sf0.001" / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(EDGE_CASE_ROWS.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


@pytest.fixture(scope="module")
def empty_tables(samples, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        schema = pq.read_schema(samples / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tables_dir / f"{name}.parquet")
    return str(tables_dir)


@pytest.fixture(scope="module")
def run_side_by_side(request):
    """Return a function that runs a check concurrently for all selected queries, which saves minutes."""
    tests = [item for item in request.session.items if item.module is request.module]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in tests)

    def run_checks(check):
        with ThreadPoolExecutor(4) as pool:
            return {name: pool.submit(check, name) for name in query_names}

    return run_checks


@pytest.fixture(scope="module")
def comparisons(spark, odd_tables, run_side_by_side):
    def compare_with_sql(name):
        definition = DEFINITIONS.get(name)
        if definition:
            assert_matches_sql(QUERIES[name](spark, odd_tables), odd_tables, definition)

    return run_side_by_side(compare_with_sql)


@pytest.fixture(scope="module")
def empty_runs(spark, empty_tables, run_side_by_side):
    def check_empty_input(name):
        result = QUERIES[name](spark, empty_tables)
        assert_scalable(result)
        if name in DEFINITIONS:
            assert_matches_sql(result, empty_tables, DEFINITIONS[name])
        else:
            assert sorted(result.collect()) == EMPTY_INPUT_RESULTS.get(name, [])

    with checking_stored_plans():
        return run_side_by_side(check_empty_input)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_query_has_scalable_plans_and_handles_empty_tables(empty_runs, name):
    empty_runs[name].result()
