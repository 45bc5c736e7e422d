"""Data quality audits of the car name join and the constraints: dropped rows, join fan-out and score drift.

No audit computes the full join. Each side is pre-aggregated by car name, and the counts are multiplied.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    struct,
    when,
)

from reviewlake.functions.numbers import average_rating
from reviewlake.functions.text import normalize_text
from reviewlake.operators.quality import (
    Constraint,
    violated_constraints,
    constraint_report,
    constraint_predicate,
)
from reviewlake.operators.sizes import materialize_if_large
from reviewlake.operators.skew import skew_join
from reviewlake.plans import crm
from reviewlake.session import materialize
from reviewlake.sources.tables import TableSpec

QUARANTINE = TableSpec(
    "car_review_quarantine",
    "Review rows that never reach silver, with the reasons.",
    "silver",
)

ADMISSION_CONSTRAINTS = (Constraint("no_car", "is_listed"), *crm.REVIEW_CONSTRAINTS)


def constraint_counts(cars: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count the joined rows that pass and fail each silver constraint."""
    pass_flags = [
        (~constraint.fails()).alias(constraint.name)
        for constraint in crm.REVIEW_CONSTRAINTS
    ]
    review_counts = (
        crm.review_versions(reviews).groupBy("car_name", *pass_flags).count()
    )
    joined = review_counts.join(crm.count_rows_per_car_name(cars), "car_name")
    flag_constraints = [
        Constraint(constraint.name, constraint.name)
        for constraint in crm.REVIEW_CONSTRAINTS
    ]
    return constraint_report(
        joined, flag_constraints, weight=col("count") * col("car_rows")
    )


def rejected_reviews(cars: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the review rows excluded from silver with their rejection `reasons`, using the export's column names."""
    versions = crm.review_versions(reviews).select(
        "id", "systemmodstamp", "car_name", "car_rating", "car_review"
    )
    # There are usually far fewer unlisted names than listed ones. If Spark can broadcast them, no text is shuffled.
    unlisted = materialize_if_large(
        versions.select("car_name")
        .distinct()
        .join(crm.listed_car_names(cars), "car_name", "anti")
    )
    joined = skew_join(
        versions, unlisted.withColumn("is_listed", lit(False)), "car_name", "left"
    )
    flagged = joined.withColumn(
        "is_listed", coalesce("is_listed", isnotnull("car_name"))
    )
    reasons = violated_constraints(ADMISSION_CONSTRAINTS).alias("reasons")
    rejected = flagged.filter(~constraint_predicate(ADMISSION_CONSTRAINTS)).select(
        *versions.columns, reasons
    )
    return rejected.withColumnsRenamed(
        {alias: source_col for source_col, alias in crm.REVIEW_ATTRIBUTES.items()}
    )


def find_duplicate_review_ids(cars: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the review ids with multiple silver rows, with counts of review versions, car versions and duplicates."""
    record_counts = (
        crm.car_versions(cars)
        .groupBy("car_name", "car_id")
        .agg(
            count("*").alias("car_rows"),
            count_distinct("car_version_at").alias("car_versions"),
        )
    )
    name_counts = record_counts.groupBy("car_name").agg(
        F.sum("car_rows").alias("car_rows"),
        F.sum("car_versions").alias("car_versions"),
        count("*").alias("records"),
    )
    valid_reviews = crm.valid_review_versions(reviews)
    review_car_counts = valid_reviews.groupBy("id", "car_name").agg(
        count("*").alias("review_rows"),
        count_distinct("systemmodstamp").alias("review_versions"),
    )
    review_car_counts = materialize(
        skew_join(review_car_counts, name_counts, "car_name", origin=valid_reviews)
    )
    totals = review_car_counts.groupBy("id").agg(
        F.sum(col("review_rows") * col("car_rows")).alias("silver_rows"),
        F.sum("review_versions").alias("review_versions"),
        F.sum("car_versions").alias("car_versions"),
        F.sum(col("review_versions") * col("car_versions")).alias("distinct_rows"),
        F.max("records").alias("records"),
    )
    duplicates = totals.filter("silver_rows > 1").join(
        _count_additional_car_records(review_car_counts, record_counts), "id", "left"
    )
    return duplicates.select(
        "id",
        "silver_rows",
        "review_versions",
        (col("records") + coalesce("further_records", lit(0))).alias("car_records"),
        "car_versions",
        (col("silver_rows") - col("distinct_rows")).alias("repeat_rows"),
    )


def _count_additional_car_records(
    review_car_counts: DataFrame, car_records: DataFrame
) -> DataFrame:
    """For reviews with multiple car names, count the car records not covered by the name with the most records.

    A renamed record appears under several names, so summing per-name counts would double-count it. Excluding
    the name with the most records avoids fanning out all of those records for each of its reviews.
    """
    car_records = car_records.select("car_name", "car_id")
    multi_name_ids = review_car_counts.groupBy("id").count().filter("count > 1")
    names = materialize_if_large(
        skew_join(
            review_car_counts.select("id", "car_name", "records"),
            multi_name_ids,
            "id",
            "semi",
        )
    )
    main_names = names.groupBy("id").agg(
        F.max(struct("records", "car_name"))["car_name"].alias("main_name")
    )
    other_names = skew_join(names, main_names, "id").filter("car_name != main_name")
    matched = skew_join(other_names, car_records, "car_name").selectExpr(
        "id", "main_name AS car_name", "car_id"
    )
    additional_records = skew_join(matched, car_records, ["car_name", "car_id"], "anti")
    return additional_records.groupBy("id").agg(
        count_distinct("car_id").alias("further_records")
    )


def find_unmatched_car_names(cars: DataFrame, reviews: DataFrame) -> DataFrame:
    """List unmatched car names in reviews, suggesting a listed name that differs only in case or punctuation."""
    listed_names = crm.listed_car_names(cars)
    named_reviews = crm.review_versions(reviews).filter("car_name IS NOT NULL")
    review_counts = named_reviews.groupBy("car_name").agg(
        count_distinct("id").alias("reviews")
    )
    unmatched = materialize_if_large(
        review_counts.join(listed_names, "car_name", "anti").withColumn(
            "plain_name", normalize_text("car_name")
        )
    )
    suggestions = (
        listed_names.withColumn("plain_name", normalize_text("car_name"))
        .filter("plain_name != ''")
        .groupBy("plain_name")
        .agg(count("*").alias("candidates"), F.min("car_name").alias("suggested_name"))
    )
    joined = skew_join(unmatched, suggestions, "plain_name", "left").fillna(
        {"candidates": 0}
    )
    return joined.select(
        col("car_name").alias("car_name__c"), "reviews", "candidates", "suggested_name"
    )


def stocked_without_reviews(cars: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the in-stock cars that have no silver row, with their number of dropped reviews."""
    is_valid = constraint_predicate(crm.REVIEW_CONSTRAINTS)
    dropped_id = when(~is_valid, col("id"))
    review_stats = (
        crm.review_versions(reviews)
        .groupBy("car_name")
        .agg(
            bool_or(is_valid).alias("in_silver"),
            count_distinct(dropped_id).alias("dropped_reviews"),
        )
    )
    stocked = (
        crm.current_cars(cars)
        .filter("car_current_inventory > 0")
        .join(review_stats, "car_name", "left")
    )
    unreviewed = stocked.filter("in_silver IS NOT TRUE").fillna({"dropped_reviews": 0})
    return unreviewed.select(
        "car_name", "car_id", "car_current_inventory", "car_msrp", "dropped_reviews"
    )


def score_drift(cars: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each car's gold score with its score when each valid review is counted only once."""
    gold_scores = (
        crm.valid_review_versions(reviews)
        .groupBy("car_name")
        .agg(
            count("*").alias("review_rows"),
            average_rating("car_rating").alias("gold_score"),
        )
    )
    joined = gold_scores.join(crm.count_rows_per_car_name(cars), "car_name").join(
        crm.review_scores(reviews), "car_name", "left"
    )
    return joined.select(
        "car_name",
        (col("review_rows") * col("car_rows")).alias("silver_rows"),
        "gold_score",
        coalesce("reviews", lit(0)).alias("valid_reviews"),
        col("average_review_score").alias("valid_score"),
        (col("gold_score") - col("average_review_score")).alias("drift"),
    )
