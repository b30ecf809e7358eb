"""Shared fixtures for the Spark session, test datasets and job results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from doorgrid import build_session
from doorgrid.plans.catalog import all_jobs
from doorgrid.sources.tables import SCHEMAS
from tests.odd_tables import write_edge_case_tables
from tests.support import rows, write_table

DATA_SETS = ("sample", "odd", "empty")


def pytest_configure(config: pytest.Config) -> None:
    config.addinivalue_line(
        "markers", "job(name): the job whose rows the result fixture gives"
    )


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run job result tests last, so the jobs execute in the background during the other tests."""
    items.sort(key=lambda item: item.get_closest_marker("job") is not None)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.default.parallelism": "2",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset exposes day or week logic that depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Callable[[dict[str, str]], SparkSession]:
    """Return a factory for sessions with SQL config overrides, leaving the shared one unchanged."""

    def create_session(settings: dict[str, str]) -> SparkSession:
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return session

    return create_session


@pytest.fixture
def cluster_like(configure: Callable) -> SparkSession:
    """Return a session that mimics large-scale execution: no auto-broadcast or partition coalescing."""
    return configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
        }
    )


@pytest.fixture(scope="session")
def folders(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir)
    for table_name in SCHEMAS:
        write_table(empty_dir, table_name, [])
    data_root = os.environ["TEST_DATA_DIR"]
    sample_dirs = {"tiny": f"{data_root}/sf0.001", "sample": f"{data_root}/sf0.01"}
    return {**sample_dirs, "odd": str(edge_case_dir), "empty": str(empty_dir)}


@pytest.fixture(params=DATA_SETS)
def data_dir(request: pytest.FixtureRequest, folders: dict[str, str]) -> str:
    return folders[request.param]


@pytest.fixture(scope="session", autouse=True)
def job_runs(
    request: pytest.FixtureRequest, spark: SparkSession, folders: dict[str, str]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' jobs concurrently, since one job on small data leaves most cores idle."""
    jobs, futures = all_jobs(), {}
    pool = ThreadPoolExecutor(max_workers=3)
    for item in request.session.items:
        if marker := item.get_closest_marker("job"):
            job_name = marker.args[0]
            folder = folders[item.callspec.params["data_dir"]]
            if (job_name, folder) not in futures:
                futures[job_name, folder] = pool.submit(
                    lambda job, path: rows(job(spark, path)), jobs[job_name], folder
                )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request: pytest.FixtureRequest, job_runs: dict, data_dir: str) -> list[dict]:
    """Return the output rows of the job named in the test's marker, for the current dataset."""
    return job_runs[request.node.get_closest_marker("job").args[0], data_dir].result()
