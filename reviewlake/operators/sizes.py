"""Size-based execution heuristics. They affect how a result is computed, never the result itself."""

import math

from pyspark.sql import DataFrame, SparkSession

from reviewlake.gateway import (
    get_broadcast_threshold,
    get_input_bytes,
    estimate_size_bytes,
)
from reviewlake.session import materialize

# Per-task input size range for `ensure_parallelism`. Above the maximum, the scan already has enough tasks.
_MIN_REPARTITION_BYTES = 2**20
_MAX_REPARTITION_BYTES = 32 * 2**20


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the input files of `df` fit within the broadcast threshold, and so in a single task."""
    return get_input_bytes(df) <= max(0, get_broadcast_threshold(df.sparkSession))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's broadcast join threshold."""
    return estimate_size_bytes(df) <= max(0, get_broadcast_threshold(df.sparkSession))


def has_more_rows_than(df: DataFrame, count: int) -> bool:
    """Return whether `df` has more than `count` rows, scanning only as many partitions as needed."""
    return not df.select().offset(count).isEmpty()


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize an expensive result for reuse, unless its inputs are small enough to recompute it."""
    return df if is_small(df) else materialize(df)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input that has too few files to use all cores. Call this before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = get_input_bytes(df)
    if input_bytes > num_cores * _MAX_REPARTITION_BYTES:
        return df
    num_partitions = min(num_cores, math.ceil(input_bytes / _MIN_REPARTITION_BYTES))
    return (
        df.repartition(num_partitions)
        if num_partitions > max(1, len(df.inputFiles()))
        else df
    )
