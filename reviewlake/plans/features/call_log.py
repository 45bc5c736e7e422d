"""Parse and aggregate the description model's raw call log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
)

from reviewlake.functions.replies import (
    get_json_integer,
    parse_json_body,
    get_json_string,
)
from reviewlake.operators.ordered import latest_per_key
from reviewlake.operators.skew import skew_join
from reviewlake.plans import crm, prompts

CALL_ORDER = ("called_at", "call_id")


def parse_call_log(call_log: DataFrame) -> DataFrame:
    """Add each logged call's `reply` text, `finish_reason` and token counts.

    `reply` is null unless the call returned HTTP 200, its body is valid JSON and the first choice has non-empty text.
    """
    parsed = call_log.withColumn(
        "body", parse_json_body(when(col("http_status") == 200, col("reply_json")))
    )
    fields = {
        "reply": nullif(
            get_json_string("body", "$.choices[0].message.content"), lit("")
        ),
        "finish_reason": get_json_string("body", "$.choices[0].finish_reason"),
        "prompt_tokens": get_json_integer("body", "$.usage.prompt_tokens"),
        "completion_tokens": get_json_integer("body", "$.usage.completion_tokens"),
    }
    return parsed.withColumns(fields).drop("body", "reply_json")


def build_descriptions_from_log(
    call_log: DataFrame, cars: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build a description for each valid review of a listed car from its latest successful reply."""
    calls = parse_call_log(call_log).withColumn("is_good", isnotnull("reply"))
    # Rank successful replies first instead of pre-filtering, which would parse every body twice.
    latest_replies = latest_per_key(
        calls, ["review_id"], ["is_good", *CALL_ORDER]
    ).filter("is_good")
    # Join first so that only reviews with a reply need to be sorted by version.
    versions = skew_join(
        reviews, latest_replies.selectExpr("review_id AS id", "call_id", "reply"), "id"
    )
    reviews_with_reply = crm.valid_reviews(versions).select(
        "id", "car_name", "car_review", "call_id", "reply"
    )
    enriched = skew_join(
        reviews_with_reply,
        crm.current_cars(cars),
        "car_name",
        origin=crm.review_versions(reviews),
    )
    description = prompts.searchable_description(enriched, "reply")
    return enriched.select(
        "id", "car_name", "call_id", description.alias("automated_description")
    )


def find_undescribed_reviews(
    call_log: DataFrame, cars: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the valid reviews of listed cars that have no successful reply, with their attempt count and last call."""
    calls = parse_call_log(call_log).select(
        "review_id", *CALL_ORDER, "http_status", isnotnull("reply").alias("is_good")
    )
    call_stats = (
        calls.distinct()
        .groupBy(col("review_id").alias("id"))
        .agg(
            count("*").alias("attempts"),
            bool_or("is_good").alias("described"),
            F.max(struct(*CALL_ORDER, "http_status")).alias("last"),
        )
    )
    valid_reviews = crm.valid_reviews(reviews).select("id", "car_name")
    eligible_reviews = skew_join(
        valid_reviews,
        crm.listed_car_names(cars),
        "car_name",
        "semi",
        origin=crm.review_versions(reviews),
    )
    pending_reviews = eligible_reviews.join(call_stats, "id", "left").filter(
        "described IS NOT TRUE"
    )
    return pending_reviews.select(
        "id",
        coalesce("attempts", lit(0)).alias("attempts"),
        col("last.called_at").alias("last_called_at"),
        col("last.http_status").alias("last_http_status"),
    )


def daily_usage(call_log: DataFrame) -> DataFrame:
    """Count calls, failures, successful and truncated replies, and tokens per day."""
    calls = parse_call_log(call_log).select(
        "call_id",
        col("called_at").cast("date").alias("call_date"),
        expr("http_status IS DISTINCT FROM 200").alias("failed"),
        isnotnull("reply").alias("is_good"),
        (col("finish_reason") == "length").alias("cut_off"),
        "prompt_tokens",
        "completion_tokens",
    )
    return (
        calls.distinct()
        .groupBy("call_date")
        .agg(
            count("*").alias("calls"),
            count_if("failed").alias("failed_calls"),
            count_if("is_good").alias("good_replies"),
            count_if(col("is_good") & col("cut_off")).alias("cut_off_replies"),
            coalesce(F.sum("prompt_tokens"), lit(0)).alias("prompt_tokens"),
            coalesce(F.sum("completion_tokens"), lit(0)).alias("completion_tokens"),
        )
    )
