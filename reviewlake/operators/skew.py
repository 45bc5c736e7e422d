"""Skew-resistant joins using key salting.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. It
does not when one side was just aggregated by the join key, nor in a stateful streaming join, and
those are the joins this library needs most. Hot keys are therefore detected from a sample and salted
explicitly. Sampling only affects how rows are distributed across tasks, never the join result.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from reviewlake.gateway import UNKNOWN_SIZE, get_input_bytes, get_observed_metrics
from reviewlake.operators.sizes import (
    is_broadcastable,
    is_small,
    get_shuffle_parallelism,
)
from reviewlake.session import create_literal_df

# Maps the hash of each hot key to the number of slices (salt values) it needs.
HotKeys = Mapping[int, int]

# Minimum number of rows per slice when splitting a hot key.
MIN_SLICE_ROWS_CONF = "spark.reviewlake.skew.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = "10000"

# Slices are assigned to tasks at random, so they must be several times smaller than the average partition.
_SLICES_PER_TASK = 8
_SAMPLED_BYTES_PER_SLICE = 32 * 2**10

_KEY_HASH = "_key_hash"
_SLICES = "_slices"


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> HotKeys:
    """Find the keys that need more than one slice. Null is treated like any other key.

    There cannot be more hot keys than slices, so the result size is bounded by parallelism, not data volume.
    """
    if is_small(df):
        return {}
    spark = df.sparkSession
    input_bytes = get_input_bytes(df)
    num_slices = _SLICES_PER_TASK * get_shuffle_parallelism(spark)
    sample_bytes = num_slices * _SAMPLED_BYTES_PER_SLICE
    fraction = (
        sample_bytes / input_bytes if sample_bytes < input_bytes < UNKNOWN_SIZE else 1.0
    )

    key_counts = (
        df.sample(fraction, seed=1)
        .groupBy(xxhash64(*key_cols).alias(_KEY_HASH))
        .count()
    )
    min_sampled_rows = fraction * int(
        spark.conf.get(MIN_SLICE_ROWS_CONF, _DEFAULT_MIN_SLICE_ROWS)
    )
    rows_per_slice = key_counts.select(
        greatest(F.sum("count") / num_slices, lit(min_sampled_rows))
    ).scalar()
    slice_counts = key_counts.select(
        _KEY_HASH, ceil(col("count") / rows_per_slice).alias(_SLICES)
    )
    return dict(slice_counts.filter(col(_SLICES) > 1).collect())


def find_oversized_keys(df: DataFrame, key_cols: Sequence[str]) -> HotKeys:
    """Find the hot keys larger than an average partition. Only these justify extra passes over the data."""
    return {
        key_hash: slices
        for key_hash, slices in find_hot_keys(df, key_cols).items()
        if slices > _SLICES_PER_TASK
    }


def observe_hot_keys(
    key_counts: DataFrame, count_col: str
) -> tuple[DataFrame, Callable[[], bool]]:
    """Detect possible skew without sampling, from per-key row counts (`count_col`) that a job already computes.

    Return `key_counts` with an observation attached for that job to read, and a function to call
    afterwards that reports whether any key may be hot.
    """
    spark = key_counts.sparkSession
    observation = Observation()

    def may_have_hot_keys() -> bool:
        metrics = get_observed_metrics(observation)
        max_rows = metrics.get("most") or 0
        total_rows = metrics.get("total") or 0
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_CONF, _DEFAULT_MIN_SLICE_ROWS)
        )
        return not metrics or max_rows > max(
            total_rows / (_SLICES_PER_TASK * get_shuffle_parallelism(spark)),
            min_slice_rows,
        )

    return (
        key_counts.observe(
            observation, F.max(count_col).alias("most"), F.sum(count_col).alias("total")
        ),
        may_have_hot_keys,
    )


def is_hot(key_cols: Sequence[str], hot_keys: HotKeys) -> Column:
    """Return whether the row's key is in `hot_keys`."""
    return xxhash64(*key_cols).isin(list(hot_keys))


def salt_for_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key_cols: Sequence[str],
    hot_keys: HotKeys,
    salt_col: str,
    min_slices: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Assign each `skewed_df` row one salt value, and replicate each `other_df` row for every salt value of its key.

    Both sides gain `salt_col`, which must be added to the join key. Any salt assignment gives the same result.
    The salt hash includes the input partition id, so duplicate rows are spread too, and it is stable across task retries.
    """
    if [skewed_df.schema[column].dataType for column in key_cols] != [
        other_df.schema[column].dataType for column in key_cols
    ]:
        raise TypeError(
            f"The join columns {list(key_cols)} need the same types on both sides."
        )
    row_salt = pmod(
        xxhash64(spark_partition_id(), *skewed_df.columns), col(_SLICES)
    ).cast("int")
    all_salts = explode(sequence(lit(0), col(_SLICES) - 1))
    return (
        _with_slice_count(skewed_df, key_cols, hot_keys, min_slices)
        .withColumn(salt_col, row_salt)
        .drop(_SLICES),
        _with_slice_count(other_df, key_cols, hot_keys, min_slices)
        .withColumn(salt_col, all_salts)
        .drop(_SLICES),
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join like `left.join(right, on, how)`, spreading the hot keys of `left` across tasks.

    `right` should have few rows per key; otherwise use `many_to_many_skew_join`. A small `right` is
    left to Spark's size-based automatic broadcast. For a larger one, only the hot keys are salted.
    Salting reads every column of `left`, so select only the required columns first.

    If `left` is expensive to compute, pass its stored source table as `origin` to detect hot keys
    there instead.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"A {how} join cannot be salted: copies of a partner would come back unmatched."
        )
    key_cols = [on] if isinstance(on, str) else list(on)
    origin = left if origin is None else origin
    hot_keys = (
        {}
        if is_small(origin) or is_broadcastable(right)
        else find_hot_keys(origin, key_cols)
    )
    if not hot_keys:
        return left.join(right, key_cols, how)
    left, right = salt_for_join(left, right, key_cols, hot_keys, "_salt")
    return left.join(right, [*key_cols, "_salt"], how).drop("_salt")


def many_to_many_skew_join(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames that may both be skewed, salting each side's hot keys independently."""
    if is_broadcastable(right) or is_broadcastable(left):
        return left.join(right, list(key_cols))
    left_hot_keys = find_hot_keys(left, key_cols)
    right_hot_keys = find_hot_keys(right, key_cols)
    salt_cols = []
    if left_hot_keys:
        left, right = salt_for_join(left, right, key_cols, left_hot_keys, "_left_salt")
        salt_cols.append("_left_salt")
    if right_hot_keys:
        right, left = salt_for_join(
            right, left, key_cols, right_hot_keys, "_right_salt"
        )
        salt_cols.append("_right_salt")
    return left.join(right, [*key_cols, *salt_cols]).drop(*salt_cols)


def _with_slice_count(
    df: DataFrame, key_cols: Sequence[str], hot_keys: HotKeys, min_slices: int
) -> DataFrame:
    if not hot_keys:
        return df.withColumn(_SLICES, lit(min_slices))
    # Safe to broadcast: `find_hot_keys` bounds this table to a few rows per task.
    slice_counts = broadcast(
        create_literal_df(
            df.sparkSession, hot_keys.items(), f"{_KEY_HASH} bigint, {_SLICES} int"
        )
    )
    joined = df.join(slice_counts, xxhash64(*key_cols) == col(_KEY_HASH), "left").drop(
        _KEY_HASH
    )
    return joined.withColumn(_SLICES, greatest(_SLICES, lit(min_slices)))
