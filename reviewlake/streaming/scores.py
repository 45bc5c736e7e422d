"""Scores maintained incrementally by adding each micro-batch to stored totals instead of rereading all reviews."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, try_divide, when

from reviewlake.functions.numbers import (
    RATING_SUM_TYPE,
    mean_rating_from_totals,
    seconds_between,
)
from reviewlake.operators.changes import IS_DELETE
from reviewlake.operators.quality import constraint_predicate
from reviewlake.plans import crm
from reviewlake.sources.keyed import KeyedTable
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import AppendOnlyTable, TableSpec
from reviewlake.streaming.deliveries import (
    append_new_keys,
    process_new_batches,
    upsert_latest,
    compute_updated_totals,
    read_matching_rows,
)

_FIRST_VERSION_KEY = ("id", "createddate")

LIVE_SCORES = TableSpec(
    "car_scores_live",
    "Each car name's score, with one vote per review.",
    "gold",
    ("car_name",),
)
DAILY_RATINGS = TableSpec(
    "car_ratings_daily",
    "Ratings by day of writing.",
    "gold",
    ("review_date", "car_name"),
)
LATE_REVIEWS = TableSpec(
    "car_ratings_late",
    "Reviews loaded too late for their day.",
    "silver",
    _FIRST_VERSION_KEY,
)

_LATEST_RATINGS = TableSpec(
    "car_scores_votes", "Each review's newest vote.", key=("id",), internal=True
)
_ON_TIME_REVIEWS = TableSpec(
    "car_ratings_counted",
    "Reviews in the daily figures.",
    key=_FIRST_VERSION_KEY,
    internal=True,
)

MAX_DELAY = timedelta(hours=48)


def refresh_live_scores(review_stream: DataFrame, lake: Lake) -> KeyedTable:
    """Update `car_scores_live`. A newer version of a review retracts the previous rating and adds its own.

    The table also includes unlisted car names, so a car that is listed later starts with all of its ratings.
    """
    ratings = KeyedTable(lake, _LATEST_RATINGS)
    scores = KeyedTable(lake, LIVE_SCORES)

    def update_scores(batch_df: DataFrame, batch_number: int) -> None:
        upserted = upsert_latest(ratings, batch_df, crm.REVIEW_VERSION, batch_number)
        additions = upserted.dropna().select("car_name", *_rating_increments())
        retractions = (
            read_matching_rows(ratings, upserted, batch_number)
            .dropna()
            .select("car_name", *_rating_increments(sign=-1))
        )
        totals = compute_updated_totals(
            scores, additions.unionByName(retractions), batch_number
        )
        score = mean_rating_from_totals(col("rating_sum"), col("reviews"))
        scores.upsert(
            totals.withColumns(
                {"average_review_score": score, IS_DELETE: col("reviews") == 0}
            ),
            batch_number,
        )

    valid_rating = when(
        constraint_predicate(crm.REVIEW_CONSTRAINTS), col("car_rating")
    ).alias("car_rating")
    process_new_batches(
        crm.review_versions(review_stream).select(
            "id", *crm.REVIEW_VERSION, "car_name", valid_rating
        ),
        update_scores,
        scores,
    )
    return scores


def refresh_daily_ratings(
    review_stream: DataFrame, lake: Lake, max_delay: timedelta = MAX_DELAY
) -> KeyedTable:
    """Aggregate the first version of each review into `car_ratings_daily` by creation date.

    Lateness is based on a row's own timestamps rather than a watermark, so no day's output is delayed
    and no row is dropped. Late rows are written to `car_ratings_late`.
    """
    on_time = AppendOnlyTable(lake, _ON_TIME_REVIEWS)
    late = AppendOnlyTable(lake, LATE_REVIEWS)
    daily = KeyedTable(lake, DAILY_RATINGS)
    is_late = seconds_between(
        col("createddate"), col("loaded_at")
    ) > max_delay // timedelta(seconds=1)
    key_columns = [col("createddate").cast("date").alias("review_date"), "car_name"]

    def update_daily_totals(batch_df: DataFrame, batch_number: int) -> None:
        on_time_increments = append_new_keys(
            on_time, batch_df.filter(~is_late), batch_number
        ).select(*key_columns, *_rating_increments())
        late_increments = append_new_keys(
            late, batch_df.filter(is_late), batch_number
        ).select(*key_columns, expr("1L AS late_reviews"))
        totals = compute_updated_totals(
            daily,
            on_time_increments.unionByName(late_increments, allowMissingColumns=True),
            batch_number,
        )
        mean = try_divide(col("rating_sum").cast("double"), "reviews")
        daily.upsert(totals.withColumn("mean_rating", mean), batch_number)

    first_versions = crm.valid_review_versions(review_stream).filter(
        "systemmodstamp = createddate AND car_name IS NOT NULL"
    )
    process_new_batches(
        first_versions.select(
            "id", "car_name", "car_rating", "createddate", "loaded_at"
        ),
        update_daily_totals,
        daily,
        late,
    )
    return daily


def _rating_increments(sign: int = 1) -> list[Column]:
    """Return a row's increments to the review count and rating sum. A negative `sign` retracts them."""
    return [
        expr(f"{sign}L AS reviews"),
        expr(f"CAST({sign} * car_rating AS {RATING_SUM_TYPE}) AS rating_sum"),
    ]
