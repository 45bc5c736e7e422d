"""Single-pass profiling of the exports, using mergeable sketches with fixed-size state per group."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    length,
    lit,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from reviewlake.functions.numbers import seconds_between
from reviewlake.plans import crm

# HyperLogLog precision: 2**13 registers give a standard error of about 1%.
DISTINCT_PRECISION = 13

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _approx_distinct_count(col_name: str) -> Column:
    # Hash the values first because the HLL sketch ignores empty strings.
    hashed = when(isnotnull(col_name), xxhash64(col_name))
    return hll_sketch_estimate(hll_sketch_agg(hashed, DISTINCT_PRECISION))


def review_volumes(reviews: DataFrame) -> DataFrame:
    """Count review rows per car name, and estimate distinct texts, distinct accounts and p95 text length."""
    named_reviews = crm.review_versions(reviews).filter("car_name IS NOT NULL")
    return named_reviews.groupBy("car_name").agg(
        count("*").alias("review_rows"),
        _approx_distinct_count("car_review").alias("distinct_texts"),
        _approx_distinct_count("account_id").alias("distinct_accounts"),
        percentile_approx(length("car_review"), 0.95, QUANTILE_ACCURACY).alias(
            "p95_chars"
        ),
    )


def arrival_lags(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate ingestion lag quantiles (seconds from source modification to load) per export and load month."""
    month = trunc(col("loaded_at").cast("date"), "month")
    lag_seconds = floor(seconds_between(col("systemmodstamp"), col("loaded_at"))).cast(
        "long"
    )
    lag_dfs = (
        df.select(
            lit(name).alias("source_table"),
            month.alias("load_month"),
            lag_seconds.alias("lag"),
        )
        for name, df in exports.items()
    )
    quantiles = percentile_approx("lag", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        reduce(DataFrame.unionByName, lag_dfs)
        .groupBy("source_table", "load_month")
        .agg(
            count("*").alias("row_count"),
            quantiles[0].alias("p50_lag"),
            quantiles[1].alias("p95_lag"),
            quantiles[2].alias("p99_lag"),
            F.max("lag").alias("max_lag"),
        )
    )
