"""Entry points that run the silver and gold jobs and their audits on an export directory."""

from pyspark.sql import DataFrame, SparkSession

from reviewlake.plans import crm
from reviewlake.plans.medallion import audits, gold, silver
from reviewlake.sources.exports import read_export, read_exports
from reviewlake.sources.keyed import KeyedTable
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import SnapshotTable

PAGE_CHARS = 8000


def car_review_batch_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every review row to every catalogue row for its car, without applying constraints."""
    return silver.join_reviews_to_cars(
        *read_exports(spark, data_dir, "cars", "car_reviews")
    )


def silver_as_of_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid review with its car's price and inventory as of the review's creation time."""
    return silver.join_car_as_of_review(
        *read_exports(spark, data_dir, "cars", "car_reviews")
    )


def car_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each car record's name, price and inventory were unchanged."""
    return silver.build_validity_periods(read_export(spark, data_dir, "cars"))


def gold_car_reviews(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild `agg_cars` with each car's average rating and concatenated reviews, using rows that qualify for silver."""
    cars, reviews = read_exports(spark, data_dir, "cars", "car_reviews")
    summaries = gold.car_summaries(
        crm.valid_review_versions(reviews), crm.listed_car_names(cars)
    )
    return KeyedTable(lake or Lake.scratch(spark), gold.GOLD).publish(summaries)


def gold_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold view without the silver constraints, including reviews with a null text or rating."""
    cars, reviews = read_exports(spark, data_dir, "cars", "car_reviews")
    return gold.car_summaries(crm.review_versions(reviews), crm.listed_car_names(cars))


def gold_review_pages(
    spark: SparkSession, data_dir: str, page_chars: int = PAGE_CHARS
) -> DataFrame:
    """Split the gold view's concatenated reviews into prompt-sized pages, supporting cars that exceed the row size limit."""
    cars, reviews = read_exports(spark, data_dir, "cars", "car_reviews")
    return gold.review_pages(
        crm.valid_review_versions(reviews),
        crm.listed_car_names(cars),
        page_chars=page_chars,
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the joined rows that pass and fail each silver constraint."""
    return audits.constraint_counts(
        *read_exports(spark, data_dir, "cars", "car_reviews")
    )


def silver_quarantine(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine the review rows excluded from silver, with all rejection reasons, so they can be fixed."""
    rejected = audits.rejected_reviews(
        *read_exports(spark, data_dir, "cars", "car_reviews")
    )
    return SnapshotTable(lake or Lake.scratch(spark), audits.QUARANTINE).replace(
        rejected
    )


def feature_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review IDs that violate key uniqueness in silver, with the causes of the duplicates."""
    return audits.find_duplicate_review_ids(
        *read_exports(spark, data_dir, "cars", "car_reviews")
    )


def orphan_review_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reviewed car names that have no catalogue match, with suggested spelling corrections."""
    return audits.find_unmatched_car_names(
        *read_exports(spark, data_dir, "cars", "car_reviews")
    )


def unreviewed_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find in-stock cars that are not searchable because they have no reviews in silver."""
    return audits.stocked_without_reviews(
        *read_exports(spark, data_dir, "cars", "car_reviews")
    )


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each car's gold score caused by duplicate and superseded reviews."""
    return audits.score_drift(*read_exports(spark, data_dir, "cars", "car_reviews"))
