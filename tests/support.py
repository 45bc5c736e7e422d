"""Test helpers for comparing results and overriding Spark session settings."""

import math
import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from reviewlake.plans.sql import select_valid_vectors
from reviewlake.sources.exports import SCHEMAS
from reviewlake.sources.lake import Lake

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.reviewlake.skew.minSliceRows": "1",
    "spark.reviewlake.search.blockRows": "16",
    "spark.reviewlake.gold.blockBytes": "8000",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    """Run a query in DuckDB, with the exports in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(query))


def records(rows: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as plain dictionaries."""
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def collect_sorted_tuples(rows: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted so that their order is independent of the query plan."""
    return sorted((tuple(row.values()) for row in records(rows)), key=repr)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that two lists of rows are equal, ignoring order and comparing floats within a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"\n     got {str(actual_row)[:1500]}\nexpected {str(expected_row)[:1500]}"


def assert_matches_sql(rows: DataFrame, data_dir: Path | str, query: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the result of a DuckDB query."""
    expected = run_sql(data_dir, query)
    assert (
        rows.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_same_rows(records(rows), records(expected))


def physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan, including scan details."""
    with redirect_stdout(StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def shuffled_columns(rows: DataFrame) -> set[str]:
    """Return the input column names of all shuffle exchanges in the physical plan for `rows`."""
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", physical_plan(rows))
    return set(re.findall(r"(\w+)#", " ".join(exchanges)))


def track_shuffle_bytes(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track shuffle write bytes per stage within a `with` block. The yielded list is populated on exit."""
    return _track_stage_metric(spark, "shuffleWriteBytes")


def track_scanned_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track source rows read per stage within a `with` block. The yielded list is populated on exit."""
    return _track_stage_metric(spark, "inputRecords")


@contextmanager
def _track_stage_metric(spark: SparkSession, counter: str) -> Iterator[list[int]]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metric_values = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metric_values
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    metric_values += [
        getattr(status_store.lastStageAttempt(stage_id), counter)()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def get_table_metadata(lake: Lake, name: str) -> dict[str, str]:
    """Return a table's comment and properties from the catalog."""
    table = f"{lake.namespace}.{name}"
    properties = dict(lake.spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
    return properties | {"comment": lake.spark.catalog.getTable(table).description}


def read_unit_vectors(data_dir: Path | str, name: str) -> dict[str, np.ndarray]:
    """Return an export's valid embeddings, L2-normalised and keyed by id."""
    rows = records(run_sql(data_dir, select_valid_vectors(name, "embedding")))
    return {
        row["id"]: np.divide(row["vector"], np.linalg.norm(row["vector"]))
        for row in rows
    }


def _sort_key(row: dict) -> tuple[str, str]:
    non_float_values = [value for value in row.values() if not isinstance(value, float)]
    return repr(non_float_values), repr(
        [f"{value:.6f}" for value in row.values() if isinstance(value, float)]
    )


def _is_close(left: Any, right: Any) -> bool:
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _is_close(left[name], right[name]) for name in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return False
