"""Map the CRM exports to the pipeline's schema, and define current cars and valid reviews.

Both exports are append-only: they contain every saved version of a record, including some duplicates.
Car names are matched exactly, and null names never match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from reviewlake.functions.numbers import average_rating
from reviewlake.operators.ordered import latest_per_key
from reviewlake.operators.quality import (
    Constraint,
    enforce_constraints,
    constraint_predicate,
)
from reviewlake.operators.skew import skew_join

# Maps source column names to the names used in the silver table and downstream.
CAR_ATTRIBUTES = {
    "name__c": "car_name",
    "msrp_c__c": "car_msrp",
    "current_inventory_c__c": "car_current_inventory",
    "car_type_c__c": "car_type",
    "primary_competitor_c__c": "car_primary_competitor",
    "color_c__c": "car_color",
    "seats_c__c": "car_seats",
    "fuel_type_c__c": "car_fuel_type",
    "mpg_c__c": "car_mpg",
    "drive_train_type_c__c": "car_drive_train_type",
    "towing_capacity_c__c": "car_towing_capacity",
}
REVIEW_ATTRIBUTES = {
    "car_name__c": "car_name",
    "rating__c": "car_rating",
    "review__c": "car_review",
    "account__c": "account_id",
}
ACCOUNT_ATTRIBUTES = {
    "id": "account_id",
    "preferences__c": "buyer_preference",
    "previous_buyer__c": "previous_buyer",
}

# Two records may share a name and a modification timestamp; the higher id breaks the tie.
CAR_VERSION = ("car_version_at", "car_id")
REVIEW_VERSION = ("systemmodstamp",)

REVIEW_CONSTRAINTS = (
    Constraint("valid_review", "car_review IS NOT NULL"),
    Constraint("valid_rating", "car_rating IS NOT NULL"),
)

RATING_SCALE = (1.0, 5.0)


def is_on_rating_scale(rating: Column) -> Column:
    """Return whether a rating is non-null and between one and five stars."""
    return rating.between(*RATING_SCALE).eqNullSafe(True)


def clamp_rating(estimate: Column) -> Column:
    """Clamp an estimate to the bounds of the rating scale."""
    return least(greatest(estimate, lit(RATING_SCALE[0])), lit(RATING_SCALE[1]))


def car_versions(cars: DataFrame) -> DataFrame:
    """Return all catalogue rows with a non-null `car_name`, using the pipeline's column names."""
    metadata_renames = {
        "id": "car_id",
        "systemmodstamp": "car_version_at",
        "loaded_at": "car_loaded_at",
    }
    return cars.withColumnsRenamed(CAR_ATTRIBUTES | metadata_renames).filter(
        "car_name IS NOT NULL"
    )


def current_cars(cars: DataFrame) -> DataFrame:
    """Return the latest catalogue row for each car name."""
    return latest_per_key(car_versions(cars), ["car_name"], CAR_VERSION)


def listed_car_names(cars: DataFrame) -> DataFrame:
    """Return the distinct `car_name` values in the catalogue."""
    return car_versions(cars).select("car_name").distinct()


def count_rows_per_car_name(cars: DataFrame) -> DataFrame:
    """Count catalogue rows per car name as `car_rows`, the join fan-out for each review of that car."""
    return car_versions(cars).groupBy("car_name").agg(count("*").alias("car_rows"))


def review_versions(reviews: DataFrame) -> DataFrame:
    """Return all review versions, using the pipeline's column names."""
    return reviews.withColumnsRenamed(REVIEW_ATTRIBUTES)


def valid_review_versions(reviews: DataFrame) -> DataFrame:
    """Return all review versions with non-null text and rating."""
    return enforce_constraints(review_versions(reviews), REVIEW_CONSTRAINTS)


def current_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest version of each review."""
    return latest_per_key(review_versions(reviews), ["id"], REVIEW_VERSION)


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest version of each review, if that version has non-null text and rating."""
    # Validating before deduplicating keeps the text out of the shuffle for callers that do not use it.
    flagged = review_versions(reviews).withColumn(
        "is_valid", constraint_predicate(REVIEW_CONSTRAINTS)
    )
    return (
        latest_per_key(flagged, ["id"], REVIEW_VERSION)
        .filter("is_valid")
        .drop("is_valid")
    )


def review_scores(reviews: DataFrame) -> DataFrame:
    """Return `reviews`, `rating_sum` and `average_review_score` per car name, counting each valid review once."""
    return (
        valid_reviews(reviews)
        .groupBy("car_name")
        .agg(
            count("*").alias("reviews"),
            F.sum("car_rating").alias("rating_sum"),
            average_rating("car_rating").alias("average_review_score"),
        )
    )


def buyer_profile_columns() -> list[Column]:
    """Return column expressions for an account's `account_id`, `buyer_preference` and `previous_buyer`."""
    return [
        col(source_col).alias(target_col)
        for source_col, target_col in ACCOUNT_ATTRIBUTES.items()
    ]


def with_is_listed(df: DataFrame, cars: DataFrame) -> DataFrame:
    """Add `is_listed`: whether the row's `car_name` exists in the catalogue."""
    listed_names = listed_car_names(cars).withColumn("is_listed", lit(True))
    return skew_join(df, listed_names, "car_name", "left").fillna({"is_listed": False})
