"""Shared pytest fixtures for the Spark session and sample tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Event

import pytest

from giftgraph.support.session import build_session
from tests.helpers import LARGE_GRAPH_SETTINGS, session_settings


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    """Force the large-graph code paths on small data: no broadcasts, salted hot keys and many partitions."""
    with session_settings(spark, LARGE_GRAPH_SETTINGS):
        yield


@pytest.fixture
def executor_losses(spark):
    """Simulate executor loss up to three times by dropping all shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def simulate_executor_losses():
        for _ in range(3):
            if stop_event.wait(2):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(simulate_executor_losses)
        yield
        stop_event.set()
        future.result()
