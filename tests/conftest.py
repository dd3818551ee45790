from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from halfspace import settings
from halfspace.session import build_session
from tests.odd_tables import write_edge_case_tables

HAND_MADE = "hand-made"

# Thresholds low enough that a few hundred rows trigger every large-data execution plan.
LOW_LIMITS = {
    settings.BROADCAST_BYTES: 0,
    settings.TASK_ENTRIES: 160,
    settings.CHUNK_LINES: 7,
    settings.SPREAD_BYTES: 0,
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        action="append",
        help=f"run the query tests on this folder below TEST_DATA_DIR, or on '{HAND_MADE}'",
    )
    parser.addoption(
        "--low-limits", action="store_true", help="force the large-data plans"
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "tables" in metafunc.fixturenames:
        default_datasets = getattr(metafunc.module, "TABLES", [HAND_MADE, "sf0.001"])
        datasets = metafunc.config.getoption("tables", None) or default_datasets
        metafunc.parametrize("tables", datasets, indirect=True)


@pytest.fixture(scope="session")
def spark(pytestconfig: pytest.Config) -> SparkSession:
    conf = {"spark.master": "local[*]", "spark.sql.shuffle.partitions": "8"}
    if pytestconfig.getoption("low_limits", False):
        conf.update(LOW_LIMITS)
    session = build_session("halfspace-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("tables"))


@pytest.fixture
def tables(request: pytest.FixtureRequest, odd_tables: str) -> str:
    """Return the directory containing the input tables."""
    if request.param == HAND_MADE:
        return odd_tables
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def lose_executors(spark: SparkSession) -> Callable[..., None]:
    """Return a callback that simulates executor loss by dropping all shuffle and cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()

    def simulate_executor_loss(*_: object) -> None:
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(java_context.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    return simulate_executor_loss


@pytest.fixture
def low_limits(spark: SparkSession) -> Iterator[None]:
    with settings.override_conf(spark, LOW_LIMITS):
        yield
