"""Generate searchable descriptions from silver rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, desc, to_json

from reviewlake.functions.lists import collect_ordered_list
from reviewlake.functions.templates import render_template
from reviewlake.models.inference import Model, has_retryable_errors, infer_or_raise
from reviewlake.operators.ordered import top_n_per_key
from reviewlake.operators.sieve import candidates
from reviewlake.operators.sizes import is_small
from reviewlake.operators.skew import skew_join
from reviewlake.plans import crm, prompts
from reviewlake.plans.medallion.gold import REVIEW_SEPARATOR
from reviewlake.plans.medallion.silver import LINEAGE_COLUMNS
from reviewlake.session import materialize, materialize_bucketed
from reviewlake.sources.keyed import KeyedTable
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import AppendOnlyTable, TableSpec

FEATURES = TableSpec("product_ft", "Car features", key=("id",))
CAR_FEATURES = TableSpec(
    "car_ft", "Score, specifications and newest reviews of each car.", key=("car_name",)
)

SPECIFICATIONS = [
    "car_msrp",
    "car_type",
    "car_color",
    "car_seats",
    "car_fuel_type",
    "car_mpg",
    "car_drive_train_type",
    "car_towing_capacity",
]


def describe_reviews(silver: DataFrame, model: Model, lake: Lake) -> DataFrame:
    """Return one feature row per review, with a description generated by `model` from its latest silver row.

    An inference failure on any review fails the job. If `model.may_fail` is set, the description is null instead.
    """
    latest = top_n_per_key(silver, ["id"], [desc(name) for name in LINEAGE_COLUMNS], 1)
    latest = latest.select("id", "car_name", *SPECIFICATIONS, "car_review")
    # Bucket by id so the text is not shuffled again: replies and a published table's fingerprints are shuffled to match.
    inputs = (
        materialize(latest)
        if is_small(silver)
        else materialize_bucketed(latest, ["id"])
    )
    features = infer_or_raise(
        inputs, to_json(prompts.description_request(inputs)), model, lake, key="id"
    ).select(
        *inputs.columns,
        render_template(prompts.SPECS_TEMPLATE, inputs).alias("specs"),
        prompts.searchable_description(inputs, "reply").alias("automated_description"),
    )
    # Cast to double after rendering so the text keeps the price's two decimal places.
    return features.withColumn("car_msrp", col("car_msrp").cast("double"))


def refresh_features(silver: AppendOnlyTable, model: Model, lake: Lake) -> KeyedTable:
    """Incrementally refresh `product_ft`, processing only reviews with new silver rows or a missing description."""
    features = KeyedTable(lake, FEATURES)
    backlog = features.backlog(silver)
    if not features.exists():
        features.publish(
            describe_reviews(backlog.all_rows(), model, lake), covers=[backlog]
        )
        return features

    retry_ids = features.read().filter("automated_description IS NULL").select("id")
    if model.may_fail and not has_retryable_errors(model, lake):
        retry_ids = retry_ids.limit(0)
    if backlog or not retry_ids.isEmpty():
        affected_ids = backlog.new_rows().select("id").union(retry_ids).distinct()
        processed_rows = backlog.old_rows()
        prior_versions = skew_join(
            candidates(processed_rows, affected_ids, ["id"]),
            affected_ids,
            "id",
            "semi",
            origin=processed_rows,
        )
        affected_rows = backlog.new_rows().unionByName(prior_versions)
        features.upsert(
            describe_reviews(affected_rows, model, lake),
            covers=[backlog],
            validate=True,
        )
    features.register()
    return features


def read_published_changes(features: KeyedTable, starting_version: int) -> DataFrame:
    """Read a feature table's change feed from `starting_version` (inclusive). Requires no source data or model."""
    return features.changes_after(starting_version - 1).drop("specs")


def build_batch_requests(
    silver: DataFrame, template: str = prompts.DESCRIPTION_TEMPLATE
) -> DataFrame:
    """Return the review `id` and chat request fields for each silver row."""
    return silver.select(
        "id", prompts.description_request(silver, template).alias("body")
    ).select("id", "body.*")


def build_car_profiles(
    cars: DataFrame, reviews: DataFrame, max_quoted_reviews: int = 10
) -> DataFrame:
    """Return one row per reviewed car: its average score over all valid reviews, and text quoting the latest ones."""
    review_texts = (
        crm.valid_reviews(reviews)
        .groupBy("car_name", "car_review")
        .agg(F.max("createddate").alias("written_at"))
    )
    latest_reviews = top_n_per_key(
        review_texts,
        ["car_name"],
        [desc("written_at"), "car_review"],
        max_quoted_reviews,
        "age",
    )
    combined_text = array_join(
        collect_ordered_list("car_review", "age"), REVIEW_SEPARATOR
    )
    text_per_car = latest_reviews.groupBy("car_name").agg(
        combined_text.alias("car_review")
    )
    profiles = (
        crm.review_scores(reviews)
        .join(text_per_car, "car_name")
        .join(crm.current_cars(cars), "car_name")
    )
    specs = render_template(prompts.SPECS_TEMPLATE, profiles)
    return profiles.select(
        "car_name", "reviews", "average_review_score", specs.alias("specs")
    )
