"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reviewlake.cli import Job
from reviewlake.session import build_session
from reviewlake.sources.lake import Lake
from tests.made_up import EdgeCaseExportGenerator, Rows, write_exports
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, settings

# The test datasets and their Spark settings. The edge-case dataset ("odd") exercises the large-table code paths.
EXPORT_KINDS = {"sample": {}, "odd": LARGE_DATA_SETTINGS, "empty": {}}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            # Allow a failed task to be retried, as on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.codegen.cache.maxEntries": "4000",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The directory containing the sample exports at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark: SparkSession) -> Lake:
    return Lake.scratch(spark)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths on small tables: no broadcast joins, split hot keys, and tiled searches."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, Rows]:
    return EdgeCaseExportGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def odd_dir(
    spark: SparkSession,
    odd_tables: dict[str, Rows],
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """A directory of synthetic exports with nulls, duplicates, ties and hot keys."""
    return write_exports(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of empty exports."""
    return write_exports(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_dir(samples: Path) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(params=EXPORT_KINDS)
def data_dir(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """The export directory of each test dataset, with its Spark settings applied."""
    with settings(spark, EXPORT_KINDS[request.param]):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module", params=EXPORT_KINDS)
def sql_comparisons(
    request: pytest.FixtureRequest, spark: SparkSession
) -> dict[Job, Future]:
    """The result of comparing each selected job with its reference SQL in the module's `EXACT`, on each dataset.

    A single small job leaves most cores idle, so several run concurrently.
    """
    export_dir = request.getfixturevalue(f"{request.param}_dir")
    sql_by_job = request.module.EXACT
    selected = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    jobs = [
        job
        for job in sql_by_job
        if {request.fixturename: request.param, "job": job} in selected
    ]

    def compare(job: Job) -> None:
        assert_matches_sql(job(spark, export_dir), export_dir, sql_by_job[job])

    with settings(spark, EXPORT_KINDS[request.param]), ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(compare, job) for job in jobs}
