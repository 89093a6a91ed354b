"""Test queries against pure-Python reference implementations, using large-graph execution plans."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from giftgraph.queries import QUERIES
from giftgraph.sources.tables import SCHEMAS
from tests import direct_election
from tests.helpers import (
    LARGE_GRAPH_SETTINGS,
    assert_same_rows,
    assert_scalable,
    checking_stored_plans,
    session_settings,
)

REFERENCE_QUERIES = [name for name in QUERIES if hasattr(direct_election, name)]
ML_QUERIES = ["predict_party", "predict_new_links"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("election")
    for name, rows in direct_election.tables().items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(2).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


@pytest.fixture(scope="module")
def large_runs(spark, folder, request):
    """Run all selected queries concurrently and return their futures, keyed by query name."""

    def run_query(name):
        result_df = QUERIES[name](spark, folder)
        assert_scalable(result_df)
        return result_df.collect()

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    settings = {
        **LARGE_GRAPH_SETTINGS,
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.files.minPartitionNum": "2",
    }
    with session_settings(spark, settings), checking_stored_plans(), ThreadPoolExecutor(
        6
    ) as pool:
        return {name: pool.submit(run_query, name) for name in reversed(names)}


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_query_matches_reference(large_runs, name):
    expected = list(getattr(direct_election, name)())
    assert expected
    assert_same_rows(large_runs[name].result(), expected)


@pytest.mark.parametrize("name", ML_QUERIES)
def test_predictions_are_unchanged_with_salted_hubs(spark, folder, large_runs, name):
    assert_same_rows(large_runs[name].result(), QUERIES[name](spark, folder).collect())
