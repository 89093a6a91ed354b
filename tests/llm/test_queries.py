"""Test table-level queries for SQL equivalence, plan scalability, and handling of malformed or empty tables."""

import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.serializers import CloudPickleSerializer

from giftgraph.llm import queries, queries_sql
from giftgraph.support.scratch import materialize
from tests.helpers import checking_stored_plans, collect_tuples

EXACT_QUERIES = [
    "url_verdicts",
    "exact_duplicates",
    "benchmark_overlap",
    "common_line_counts",
    "near_duplicates",
]
ML_QUERIES = [
    "personal_data_spans",
    "license_labels",
    "secret_spans",
    "quality_scores",
    "mixing_rates",
]
ARROW_QUERIES = {
    "quality_scores",
    "benchmark_overlap",
    "common_line_counts",
    "near_duplicates",
}
# Synthetic rows with nulls and empty text.
EDGE_CASE_ROWS = {
    "documents": [
        dict(doc_id=-1),
        dict(doc_id=-2, text=""),
        dict(doc_id=-3, text="\n \n", lang="xx"),
    ],
    "labels": [dict(doc_id=-1, quality=1), dict(doc_id=-2), dict(doc_id=-9, quality=0)],
    "benchmark": [dict(item_id=-1), dict(item_id=-2, text="Of the")],
    "pages": [dict(page_id=-1), dict(page_id=-2, url="HTTP://A.EXAMPLE.ORG/es/?x")],
}


@pytest.fixture(scope="module")
def odd_tables(samples, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(samples / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            data_dir / f"{name}.parquet",
        )
    return data_dir


@pytest.fixture
def bare_executors(monkeypatch):
    """Check that all task code serialized during a test can be unpickled without this package installed."""
    dumps, payloads = CloudPickleSerializer.dumps, []
    monkeypatch.setattr(
        CloudPickleSerializer,
        "dumps",
        lambda *args: payloads.append(dumps(*args)) or payloads[-1],
    )
    yield
    script = (
        "import pickle, sys; sys.modules['giftgraph'] = None"
        + "; pickle.load(sys.stdin.buffer)" * len(payloads)
    )
    subprocess.run([sys.executable, "-c", script], input=b"".join(payloads), check=True)


@pytest.mark.parametrize("name", EXACT_QUERIES + ML_QUERIES)
def test_query_returns_expected_rows_with_scalable_plan(
    spark, odd_tables, bare_executors, name
):
    with checking_stored_plans() as plans:
        result_df = materialize(getattr(queries, name)(spark, str(odd_tables)))
    conn = duckdb.connect()
    for table in EDGE_CASE_ROWS:
        conn.execute(f"CREATE VIEW {table} AS FROM '{odd_tables}/{table}.parquet'")
    if name in EXACT_QUERIES:
        expected = conn.sql(getattr(queries_sql, name.upper()))
        assert result_df.columns == expected.columns
    else:
        expected = conn.sql("SELECT doc_id FROM documents")
    assert collect_tuples(result_df.select(expected.columns)) == sorted(
        expected.fetchall(), key=repr
    )
    uses_python = any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "ExistingRDD")
        for plan in plans
    )
    assert uses_python == (name in ARROW_QUERIES)


def test_empty_tables_return_empty_results(spark, odd_tables, tmp_path):
    for name in EDGE_CASE_ROWS:
        pq.write_table(
            pq.read_schema(odd_tables / f"{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda name: getattr(queries, name)(spark, str(tmp_path)).collect(),
            EXACT_QUERIES + ML_QUERIES,
        )
        assert not any(results)
