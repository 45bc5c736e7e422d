"""Silver batch transformations: joins between reviews and cars, and catalogue change history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from reviewlake.operators.ordered import as_of_join, with_running_aggregates
from reviewlake.operators.skew import skew_join, many_to_many_skew_join
from reviewlake.plans import crm

_CAR_COLUMNS = list(crm.CAR_ATTRIBUTES.values())
_REVIEW_COLUMNS = ["car_name", "car_rating", "car_review"]

JOINED_COLUMNS = [*_CAR_COLUMNS, "car_rating", "car_review"]
SILVER_COLUMNS = ["id", *JOINED_COLUMNS]

# Source versions of a silver row. For a given review, the row that sorts highest on these columns is the latest.
LINEAGE_COLUMNS = [*crm.REVIEW_VERSION, *crm.CAR_VERSION]


def join_reviews_to_cars(cars: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join every review row to every catalogue row with the same car name."""
    review_versions = crm.review_versions(reviews).select(_REVIEW_COLUMNS)
    car_versions = crm.car_versions(cars).select(_CAR_COLUMNS)
    return many_to_many_skew_join(review_versions, car_versions, ["car_name"]).select(
        JOINED_COLUMNS
    )


def build_silver_rows(cars: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the joined review and car rows that satisfy the `valid_review` and `valid_rating` constraints.

    Both constraints depend only on review columns, so they are applied before the join.
    """
    car_versions = crm.car_versions(cars).select(*_CAR_COLUMNS, *crm.CAR_VERSION)
    return many_to_many_skew_join(
        _select_valid_reviews(reviews), car_versions, ["car_name"]
    ).select(*SILVER_COLUMNS, *LINEAGE_COLUMNS)


def build_current_car_silver_rows(cars: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the silver rows for each car name's current record. These include every review's latest silver row."""
    joined = skew_join(
        _select_valid_reviews(reviews), crm.current_cars(cars), "car_name"
    )
    return joined.select(*SILVER_COLUMNS, *LINEAGE_COLUMNS)


def _select_valid_reviews(reviews: DataFrame) -> DataFrame:
    return crm.valid_review_versions(reviews).select(
        "id", *crm.REVIEW_VERSION, *_REVIEW_COLUMNS
    )


def join_car_as_of_review(cars: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join each valid review to its car's latest catalogue row as of the review's creation time."""
    car_columns = ["car_id", "car_version_at", "car_msrp", "car_current_inventory"]
    valid_reviews = crm.valid_reviews(reviews).select(
        "id", "createddate", "car_name", "car_rating"
    )
    car_versions = crm.car_versions(cars).select("car_name", *car_columns)
    joined = as_of_join(
        valid_reviews,
        car_versions.distinct(),
        ["car_name"],
        at="createddate",
        since="car_version_at",
        precedence=crm.CAR_VERSION,
        origin=crm.review_versions(reviews)
        .select("car_name")
        .union(car_versions.select("car_name")),
    )
    return joined.select(
        *valid_reviews.columns, *(f"version.{name}" for name in car_columns)
    )


def build_validity_periods(cars: DataFrame) -> DataFrame:
    """Collapse each record's consecutive versions with the same name, price and inventory into SCD Type 2 periods."""
    modified_at = col("systemmodstamp")
    state = struct("car_name", "car_msrp", "car_current_inventory")
    versions = (
        cars.withColumnsRenamed(crm.CAR_ATTRIBUTES)
        .select("id", modified_at, state.alias("state"))
        .distinct()
    )

    with_previous = with_running_aggregates(
        versions,
        ["id"],
        [modified_at],
        {"previous": (F.max, struct(modified_at, "state"))},
        cars,
    )
    period_start = when(~col("state").eqNullSafe(col("previous.state")), modified_at)
    # All versions in a period share the same `valid_to` (the next period's start), so it serves as the grouping key.
    with_valid_to = with_running_aggregates(
        with_previous,
        ["id"],
        [modified_at.desc()],
        {"valid_to": (F.min, period_start)},
        cars,
    )
    return (
        with_valid_to.groupBy("id", "valid_to", "state")
        .agg(F.min(modified_at).alias("valid_from"), count("*").alias("versions"))
        .select("id", "valid_from", "valid_to", "state.*", "versions")
    )
