"""Skew-aware operators over the ordered rows of each key. They avoid sending a hot key to a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from reviewlake.operators.sizes import get_shuffle_parallelism
from reviewlake.operators.skew import HotKeys, is_hot, find_oversized_keys
from reviewlake.session import materialize

BLOCK = "_block"
_IS_ROW = "_is_row"

SortOrder = Sequence[Column | str]
RunningAggregate = tuple[Callable[[str], Column], Column]


def top_n_per_key(
    df: DataFrame,
    key: SortOrder,
    order_by: SortOrder,
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first `n` rows per key, with their 1-based rank in `rank_col` if given.

    Spark plans this pattern as a window group limit on both sides of the shuffle, so each input
    partition emits at most `n` rows per key.
    """
    row_number_col = rank_col or "_position"
    ranked = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked.filter(col(row_number_col) <= n).drop("_position")


def latest_per_key(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by `version_cols`."""
    # Spark's sort prefix is a key's first eight bytes, which all CRM ids share. A leading hash avoids prefix ties.
    return top_n_per_key(
        df, [xxhash64(*key), *key], [desc(name) for name in version_cols], 1
    )


def assign_range_blocks(
    df: DataFrame, key: Sequence[str], order_by: SortOrder, hot_keys: HotKeys
) -> DataFrame:
    """Range-partition hot keys into task-sized blocks, adding a `_block` id that increases with `order_by` per key.

    Range boundaries are nondeterministic, so materialize the result before reusing it.
    """
    num_blocks = min(sum(hot_keys.values()), get_shuffle_parallelism(df.sparkSession))
    return df.repartitionByRange(num_blocks, *key, *order_by).withColumn(
        BLOCK, spark_partition_id()
    )


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order_by: SortOrder,
    aggs: Mapping[str, RunningAggregate],
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add a column for each `name: (agg_fn, value)` entry in `aggs`, aggregated over the key's preceding rows.

    `agg_fn` is `F.sum`, `F.max` or `F.min`; the first row of each key gets null. To emulate `lag`, take the
    maximum of a struct that starts with the ordering columns. Hot keys are split into blocks processed in parallel,
    each starting from a seed row that aggregates the preceding blocks. See `skew_join` for `origin`.
    """

    def build_window_exprs(
        partition_cols: Sequence[str], sort_cols: SortOrder
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}

    inputs = df.withColumns({name: value for name, (_, value) in aggs.items()})
    hot_keys = find_oversized_keys(df if origin is None else origin, key)
    if not hot_keys:
        return inputs.withColumns(build_window_exprs(key, order_by))

    blocks = materialize(
        assign_range_blocks(
            inputs.filter(is_hot(key, hot_keys)), key, order_by, hot_keys
        )
    )
    block_aggs = blocks.groupBy(*key, BLOCK).agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items())
    )
    seeds = block_aggs.withColumns(build_window_exprs(key, [BLOCK])).withColumn(
        _IS_ROW, lit(False)
    )
    seeded = blocks.withColumn(_IS_ROW, lit(True)).unionByName(
        seeds, allowMissingColumns=True
    )
    hot_result = (
        seeded.withColumns(build_window_exprs([*key, BLOCK], [_IS_ROW, *order_by]))
        .filter(_IS_ROW)
        .drop(_IS_ROW, BLOCK)
    )
    return (
        inputs.filter(~is_hot(key, hot_keys))
        .withColumns(build_window_exprs(key, order_by))
        .unionByName(hot_result)
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    *,
    at: str,
    since: str,
    precedence: Sequence[str],
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add a `version` struct holding the key's highest-`precedence` version with `since <= at`.

    The struct is null if no version matches. A null `since` means no lower bound, and null keys never match.
    Both inputs are unioned into one timeline and scanned once, which avoids joining each row to every
    version of its key. See `skew_join` for `origin`, which here represents both inputs.
    """
    value_cols = [name for name in versions.columns if name not in (*key, *precedence)]
    events = versions.dropna(subset=list(key)).select(
        *key,
        col(since).alias("_time"),
        struct(*precedence, *value_cols).alias("version"),
    )
    # Versions have a null `_tie`, so they sort first. The tiebreaker also lets rows with equal timestamps span blocks.
    probes = df.withColumns({"_time": col(at), "_tie": xxhash64(*df.columns)})
    timeline = probes.unionByName(events, allowMissingColumns=True)
    filled = with_running_aggregates(
        timeline, key, ["_time", "_tie"], {"version": (F.max, col("version"))}, origin
    )
    return filled.filter(col("_tie").isNotNull()).drop("_time", "_tie")
