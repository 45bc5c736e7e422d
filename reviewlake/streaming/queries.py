"""Incremental jobs that run on a directory of exports. Pass the same lake again to resume a job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reviewlake.models.inference import Embedder, Model
from reviewlake.models.standins import ADVISER, SILENT, word_counts
from reviewlake.plans import crm
from reviewlake.plans.medallion.silver import SILVER_COLUMNS
from reviewlake.plans.retrieval import recommend
from reviewlake.plans.retrieval.vectors import join_vectors_to_features
from reviewlake.sources.exports import read_export, read_exports, stream_export
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import SnapshotTable
from reviewlake.streaming import (
    application,
    buyers,
    current,
    gold_totals,
    intake,
    medallion,
    recent,
    scores,
)

FIRST_SNAPSHOT_BEFORE = date(2025, 1, 1)


def _read_crm_streams(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [stream_export(spark, data_dir, name) for name in ("cars", "car_reviews")]


def bronze_cars_ingest(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Append new rows of the catalogue export to `cars_raw`, exactly once."""
    cars = stream_export(spark, data_dir, "cars")
    return medallion.ingest(
        cars, medallion.BRONZE_CARS, lake or Lake.scratch(spark)
    ).read()


def bronze_reviews_ingest(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Append new rows of the review export to `car_review_raw`, exactly once."""
    reviews = stream_export(spark, data_dir, "car_reviews")
    return medallion.ingest(
        reviews, medallion.BRONZE_REVIEWS, lake or Lake.scratch(spark)
    ).read()


def silver_car_360(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Join the car and review streams by name into `car_360`, dropping reviews without text or rating."""
    silver = medallion.refresh_silver(
        *_read_crm_streams(spark, data_dir), lake or Lake.scratch(spark)
    )
    return silver.read().select(SILVER_COLUMNS)


def medallion_update(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    page_chars: int | None = None,
) -> DataFrame:
    """Refresh bronze, silver and gold in one run, and return statistics for each table.

    Set `page_chars` to paginate the gold table, which allows more than 2 GB of reviews per car.
    """
    return medallion.refresh(
        *_read_crm_streams(spark, data_dir), lake or Lake.scratch(spark), page_chars
    )


def recommend_from_sources(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    describer: Model = SILENT,
    embedder: Embedder = word_counts,
    adviser: Model = ADVISER,
) -> DataFrame:
    """Run end to end from the raw exports: silver, feature table, index, and recommendations for each known buyer.

    The default describer generates no text, so retrieval uses only specifications and reviews.
    """
    lake = lake or Lake.scratch(spark)
    buyer_inputs = read_exports(spark, data_dir, "buyer_requests", "accounts")
    index = application.refresh_index(
        *_read_crm_streams(spark, data_dir), lake, describer, embedder
    )
    answers = recommend.recommend_for_known_buyers(
        *buyer_inputs, index.rows(), embedder, adviser, lake
    )
    return SnapshotTable(lake, recommend.KNOWN_BUYER_ANSWERS).replace(answers)


def recommend_from_new_reviews(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    describer: Model = SILENT,
    embedder: Embedder = word_counts,
    adviser: Model = ADVISER,
    wish: str = "",
    firstname: str = "",
    lastname: str = "",
) -> DataFrame:
    """Refresh the index from new exports, and recommend cars to walk-in buyers using the newly ingested reviews.

    If `wish` or a buyer's name is given, answer only that request, using the same index.
    """
    lake = lake or Lake.scratch(spark)
    request = recommend.create_single_request(spark, wish, firstname, lastname)
    index = application.refresh_index(
        *_read_crm_streams(spark, data_dir), lake, describer, embedder
    )
    if wish:
        return recommend.recommend_for_walk_ins(
            request, index.rows(), embedder, adviser, lake
        )
    if lastname:
        accounts = read_export(spark, data_dir, "accounts")
        return recommend.recommend_for_known_buyers(
            request, accounts, index.rows(), embedder, adviser, lake
        )
    return application.refresh_walk_in_answers(
        read_export(spark, data_dir, "buyer_requests"), index, adviser, lake
    )


def cars_current_upsert(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the latest version of each car record into `cars_current`."""
    cars = stream_export(spark, data_dir, "cars")
    return current.refresh_newest(
        cars, current.CURRENT_CARS, ["systemmodstamp"], lake or Lake.scratch(spark)
    ).read()


def silver_current_upsert(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Maintain a silver table with one row per review, updated when the review or its car changes."""
    return current.refresh_current_silver(
        *_read_crm_streams(spark, data_dir), lake or Lake.scratch(spark)
    ).read()


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Update the gold metrics of the affected cars once per load quarter, and return the change log."""
    return gold_totals.refresh_by_quarter(
        *_read_crm_streams(spark, data_dir), lake or Lake.scratch(spark)
    )


def stream_silver_time_bounded(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Join each catalogue row to the reviews loaded from 7 days before to 30 days after it, with bounded state."""
    return recent.refresh_recent_silver(
        *_read_crm_streams(spark, data_dir), lake or Lake.scratch(spark)
    ).read()


def stream_silver_static_cars(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    snapshot_before: date = FIRST_SNAPSHOT_BEFORE,
) -> DataFrame:
    """Enrich reviews with cars loaded before `snapshot_before`, then retry unmatched ones on the full catalogue."""
    cars = read_export(spark, data_dir, "cars")
    reviews = stream_export(spark, data_dir, "car_reviews")
    enrichment = intake.SnapshotEnrichment(lake or Lake.scratch(spark))
    enrichment.refresh(reviews, cars.filter(col("loaded_at") < lit(snapshot_before)))
    enrichment.retry(cars)
    return enrichment.outcomes()


def stream_review_dedup(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest and deduplicate reviews, keeping edited versions."""
    reviews = stream_export(spark, data_dir, "car_reviews")
    return recent.refresh_unique_reviews(reviews, lake or Lake.scratch(spark)).read()


def stream_quality_metrics(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Validate the review stream, and count the rows that fail each check per day."""
    reviews = stream_export(spark, data_dir, "car_reviews")
    cars = read_export(spark, data_dir, "cars")
    return intake.refresh_quality_metrics(
        reviews, cars, lake or Lake.scratch(spark)
    ).read()


def stream_gold_scores(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Maintain a live score per listed car. Editing a review replaces its rating instead of adding another."""
    reviews = stream_export(spark, data_dir, "car_reviews")
    cars = read_export(spark, data_dir, "cars")
    live_scores = scores.refresh_live_scores(
        reviews, lake or Lake.scratch(spark)
    ).read()
    return live_scores.join(crm.listed_car_names(cars), "car_name", "semi").select(
        "car_name", "reviews", "average_review_score"
    )


def stream_daily_ratings(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Aggregate ratings by car and review date; reviews loaded over 48 hours late are counted separately."""
    daily = scores.refresh_daily_ratings(
        stream_export(spark, data_dir, "car_reviews"), lake or Lake.scratch(spark)
    )
    return daily.read().select(
        "review_date", "car_name", "reviews", "mean_rating", "late_reviews"
    )


def stream_recommendations(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Generate two suggestions per incoming request, using its query vector or falling back to its account's vector."""
    requests = stream_export(spark, data_dir, "buyer_requests")
    accounts, preferences = read_exports(
        spark, data_dir, "accounts", "preference_vectors"
    )
    index = join_vectors_to_features(
        *read_exports(spark, data_dir, "feature_vectors", "car_features")
    )
    return buyers.refresh_suggestions(
        requests, accounts, preferences, index, lake or Lake.scratch(spark)
    ).read()


def stream_chat_memory(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Maintain the last five exchanges of each chat session, handling out-of-order messages."""
    return buyers.refresh_chat_memory(
        stream_export(spark, data_dir, "chat_turns"), lake or Lake.scratch(spark)
    ).read()
