"""Streaming jobs that join each micro-batch against only the stored rows in a bounded load-time range.

They keep no streaming state, so they need no watermark that could drop a late file. Rows outside a
batch's time range cannot match it, and Parquet statistics let the scan skip their files.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence, unix_date

from reviewlake.operators.skew import many_to_many_skew_join
from reviewlake.plans import crm
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import AppendOnlyTable, TableSpec
from reviewlake.streaming.deliveries import process_new_batches
from reviewlake.streaming.medallion import ingest_crm

UNIQUE_REVIEWS = TableSpec(
    "car_review_unique",
    "Each version of each review once.",
    "bronze",
    ("id", "systemmodstamp"),
)
RECENT_SILVER = TableSpec(
    "car_360_recent",
    "Catalogue rows paired with the reviews loaded near them.",
    "silver",
)


def refresh_unique_reviews(review_stream: DataFrame, lake: Lake) -> AppendOnlyTable:
    """Append deduplicated review versions to `car_review_unique`. Assumes duplicates have the same `loaded_at`."""
    table = AppendOnlyTable(lake, UNIQUE_REVIEWS)

    def append_new_versions(batch_df: DataFrame, batch_number: int) -> None:
        existing = table.before(batch_number, like=batch_df).filter(
            build_load_time_filter(batch_df)
        )
        table.append(
            batch_df.distinct()
            .join(existing, table.key, "anti")
            .select(batch_df.columns),
            batch_number,
        )

    process_new_batches(review_stream, append_new_versions, table)
    return table


def refresh_recent_silver(
    car_stream: DataFrame,
    review_stream: DataFrame,
    lake: Lake,
    lookback: timedelta = timedelta(days=7),
    lookahead: timedelta = timedelta(days=30),
) -> AppendOnlyTable:
    """Join each catalogue row to the reviews loaded from `lookback` before it to `lookahead` after it."""
    table = AppendOnlyTable(lake, RECENT_SILVER)
    cars, reviews = map(table.backlog, ingest_crm(car_stream, review_stream, lake))
    if cars or reviews:
        cars_in_range = cars.all_rows().filter(
            build_load_time_filter(reviews.new_rows(), lookahead, lookback)
        )
        reviews_in_range = reviews.old_rows().filter(
            build_load_time_filter(cars.new_rows(), lookback, lookahead)
        )
        new_review_matches = _join_within_interval(
            cars_in_range, reviews.new_rows(), lookback, lookahead
        )
        new_car_matches = _join_within_interval(
            cars.new_rows(), reviews_in_range, lookback, lookahead
        )
        table.append(
            new_review_matches.unionByName(new_car_matches), covers=[cars, reviews]
        )
    table.register()
    return table


def build_load_time_filter(
    df: DataFrame, lookback: timedelta = timedelta(), lookahead: timedelta = timedelta()
) -> Column:
    """Build a `loaded_at` filter for the padded time range of `df`, in a form that allows predicate pushdown."""
    # Collect the bounds as strings to avoid time zone conversion.
    bounds = df.agg(
        F.min("loaded_at").cast("string"), F.max("loaded_at").cast("string")
    ).first()
    start, end = (lit(bound).cast("timestamp_ntz") for bound in bounds)
    return col("loaded_at").between(start - lit(lookback), end + lit(lookahead))


def _join_within_interval(
    cars: DataFrame, reviews: DataFrame, lookback: timedelta, lookahead: timedelta
) -> DataFrame:
    """Range join on car name and time bucket, so each car row is compared with at most two buckets of reviews."""

    def to_time_bucket(timestamp: Column) -> Column:
        return floor(
            unix_date(timestamp.cast("date")) / ((lookback + lookahead).days + 1)
        )

    start = col("car_loaded_at") - lit(lookback)
    end = col("car_loaded_at") + lit(lookahead)
    buckets = explode(sequence(to_time_bucket(start), to_time_bucket(end))).alias(
        "period"
    )
    cars = crm.car_versions(cars).select(
        "car_id", "car_name", "car_msrp", "car_loaded_at", buckets
    )
    reviews = crm.valid_review_versions(reviews).select(
        "id", "car_name", "car_rating", "car_review", "loaded_at"
    )
    joined = many_to_many_skew_join(
        reviews.withColumn("period", to_time_bucket(col("loaded_at"))),
        cars,
        ["car_name", "period"],
    )
    columns = ["id", "car_id", "car_name", "car_msrp", "car_rating", "car_review"]
    matches = joined.filter(col("loaded_at").between(start, end))
    return matches.select(
        *columns, col("loaded_at").alias("review_loaded_at"), "car_loaded_at"
    )
