"""Last-touch attribution of sales to preceding chat searches.

Searches and sales are merged into timelines and scanned once, which avoids a many-to-many join
between a fleet account's sales and its searches.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode, when

from reviewlake.functions.replies import parse_search_hits
from reviewlake.operators.ordered import as_of_join, with_running_aggregates
from reviewlake.operators.skew import skew_join
from reviewlake.plans.chat.tool_log import latest_account_id
from reviewlake.session import materialize

_MESSAGE_ORDER_COLUMNS = ["sent_at", "session_id", "turn"]


def attribute_sales(
    sales: DataFrame, turns: DataFrame, features: DataFrame, lookback: timedelta
) -> DataFrame:
    """Count the buyer's searches with hits in each sale's `lookback` window, and find the last that showed its car."""
    searches = materialize(_searches_with_hits(turns))
    sales = sales.select(
        "purchase_id", "account_id", "car_name", "price", "purchased_at"
    ).distinct()
    sales = materialize(
        sales.withColumn("opens_at", col("purchased_at") - lit(lookback))
    )

    hits = searches.select(
        "account_id", *_MESSAGE_ORDER_COLUMNS, posexplode("ids").alias("place", "id")
    )
    impressions = skew_join(hits, features.select("id", "car_name"), "id").groupBy(
        "account_id", "car_name", *_MESSAGE_ORDER_COLUMNS
    )
    impressions = materialize(impressions.agg((F.min("place") + 1).alias("hit_rank")))
    join_keys = ["account_id", "car_name"]
    joined = as_of_join(
        sales,
        impressions,
        join_keys,
        at="purchased_at",
        since="sent_at",
        precedence=_MESSAGE_ORDER_COLUMNS,
    )

    attributed_search = when(col("version.sent_at") >= col("opens_at"), col("version"))
    attribution_cols = (
        attributed_search[name].alias(name)
        for name in ("session_id", "turn", "hit_rank")
    )
    with_counts = joined.join(
        _count_searches_in_window(sales, searches), "purchase_id", "left"
    ).fillna(0, "searches")
    return with_counts.select(
        "purchase_id", "car_name", "price", "searches", *attribution_cols
    )


def _searches_with_hits(turns: DataFrame) -> DataFrame:
    accounts = (
        turns.groupBy("session_id")
        .agg(latest_account_id().alias("account_id"))
        .dropna()
    )
    tool_replies = turns.filter("role = 'tool'").select(
        *_MESSAGE_ORDER_COLUMNS, parse_search_hits("content")["id"].alias("ids")
    )
    return skew_join(
        tool_replies.filter("size(ids) > 0").distinct(),
        accounts,
        "session_id",
        origin=turns,
    )


def _count_searches_in_window(sales: DataFrame, searches: DataFrame) -> DataFrame:
    """Count searches per sale as the difference in the account's running count between window end and start.

    On timestamp ties, window starts (side -1) sort before searches (0) and ends (1) after, so bounds are inclusive.
    """
    bounds_sql = "stack(2, opens_at, -1, purchased_at, 1) AS (time, side)"
    window_bounds = sales.dropna(subset="account_id").selectExpr(
        "account_id", "purchase_id", bounds_sql
    )
    search_events = searches.selectExpr(
        "account_id", "session_id", "turn", "sent_at AS time", "0 AS side"
    )
    timeline = window_bounds.unionByName(search_events, allowMissingColumns=True)
    order = ["time", "side", "purchase_id", "session_id", "turn"]
    is_search = (col("side") == 0).cast("long")
    running_counts = with_running_aggregates(
        timeline, ["account_id"], order, {"so_far": (F.sum, is_search)}
    )
    return (
        running_counts.filter("side != 0")
        .groupBy("purchase_id")
        .agg(expr("sum(side * so_far) AS searches"))
    )
