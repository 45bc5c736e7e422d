"""Spark session setup and helpers for storing intermediate results in a shared directory."""

import gc
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from reviewlake.gateway import FileSystem, release_jvm_memory

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For tables of text and hashes, which are much larger with Spark's default codec.
COMPRESSION = "zstd"


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("reviewlake")
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`, which every executor can reach.

    Without the setting it is a folder in the warehouse, which executors share as well.
    """
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        path.rstrip("/")
        if path
        else f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory. It is safe to delete once this Spark application ends."""
    return f"{get_shared_dir(spark)}/reviewlake/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and read them back, so that they are computed only once.

    The result survives executor loss and gives later plans accurate size statistics and column pruning.
    It is stored in its own scratch directory, which is removed when the application ends.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path, mode="errorifexists")
    FileSystem(spark, path).remove_at_exit(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like `materialize`, but bucketed by `key`, so that later joins and windows on `key` avoid a shuffle.

    `rows` should already be partitioned by `key`, so that each bucket is written as one file.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    table_name = f"reviewlake_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *key
    )
    writer.saveAsTable(
        table_name,
        "parquet",
        path=FileSystem(spark, path).qualified(path),
        compression=COMPRESSION,
    )
    FileSystem(spark, path).remove_at_exit(path)
    try:
        return spark.table(table_name)
    finally:
        # Bucketing requires a catalog table. This one is external, so dropping it leaves the files in place.
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def release_memory(spark: SparkSession) -> None:
    """Release driver memory left over from earlier jobs, so that the next job does not start at their peak usage."""
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    release_jvm_memory(spark)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Return a small DataFrame embedded in the plan as a literal, so that reading it starts no Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, values, strict=True)) for values in rows]
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(row_type)))
    )


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps in threads, so that their jobs share the cluster, and wait for all results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
