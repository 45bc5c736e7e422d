"""Parse and aggregate the tool results recorded in the chat log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    max_by,
    size,
    struct,
    when,
)

from reviewlake.functions.lists import collect_ordered_list
from reviewlake.functions.replies import parse_search_hits
from reviewlake.operators.sizes import materialize_if_large
from reviewlake.operators.skew import skew_join
from reviewlake.plans import crm


def latest_account_id() -> Column:
    """Return an aggregate expression for a session's latest non-null `account_id`."""
    return max_by("account_id", when(isnotnull("account_id"), col("turn")))


def parse_search_results(turns: DataFrame) -> DataFrame:
    """Deduplicate tool messages and parse each into an array of `hits`."""
    tool_messages = (
        turns.filter("role = 'tool'").select("session_id", "turn", "content").distinct()
    )
    return tool_messages.select(
        "session_id", "turn", parse_search_hits("content").alias("hits")
    )


def extract_result_keys(turns: DataFrame) -> DataFrame:
    """Return the feature `ids` and the `best_score` of each tool message."""
    return parse_search_results(turns).selectExpr(
        "session_id", "turn", "hits.id AS ids", "get(hits.score, 0) AS best_score"
    )


def build_session_context(
    turns: DataFrame, accounts: DataFrame, features: DataFrame
) -> DataFrame:
    """Return each session's stored buyer preferences and the cars from its latest non-empty search."""
    parsed = turns.withColumn(
        "hits", when(col("role") == "tool", parse_search_hits("content"))
    )
    non_empty_search = when(size("hits") > 0, struct("turn", "hits"))
    aggregated = parsed.groupBy("session_id").agg(
        latest_account_id().alias("account_id"), F.max(non_empty_search).alias("search")
    )
    sessions = materialize_if_large(
        aggregated.selectExpr(
            "session_id", "account_id", "search.turn AS search_turn", "search.hits"
        )
    )

    session_cols = ["session_id", "account_id", "search_turn"]
    hits = sessions.selectExpr(
        *session_cols, "posexplode_outer(hits.id) AS (place, id)"
    )
    cars = skew_join(hits, features.select("id", "car_name", "car_msrp"), "id", "left")
    car_struct = when(isnotnull("id"), struct("id", "car_name", "car_msrp"))
    retrieved = cars.groupBy(session_cols).agg(
        array_compact(collect_ordered_list(car_struct, "place")).alias("retrieved")
    )

    context = skew_join(
        retrieved,
        accounts.select(crm.buyer_profile_columns()),
        "account_id",
        "left",
        origin=sessions,
    )
    return context.select(
        "session_id",
        "account_id",
        "buyer_preference",
        "previous_buyer",
        "search_turn",
        "retrieved",
    )


def compute_car_exposure(
    turns: DataFrame, features: DataFrame, cars: DataFrame
) -> DataFrame:
    """Count search hits and distinct sessions for every car in the feature table."""
    # Use an outer explode: Spark filters out empty arrays before a plain one, which would parse every reply twice.
    hits = materialize_if_large(
        parse_search_results(turns)
        .selectExpr("session_id", "posexplode_outer(hits.id) AS (place, id)")
        .dropna()
    )
    hit_counts = (
        skew_join(hits, features.select("id", "car_name"), "id")
        .groupBy("car_name")
        .agg(
            count("*").alias("hits"),
            count_if(col("place") == 0).alias("first_hits"),
            count_distinct("session_id").alias("sessions"),
        )
    )
    inventory = crm.current_cars(cars).selectExpr(
        "car_name", "car_current_inventory AS current_inventory"
    )
    exposure = (
        features.select("car_name")
        .distinct()
        .join(hit_counts, "car_name", "left")
        .fillna(0)
    )
    return exposure.join(inventory, "car_name", "left")
