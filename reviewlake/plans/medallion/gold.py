"""Gold aggregations: the average rating and all distinct reviews for each car.

The input is a DataFrame of (car_name, car_rating, car_review), optionally filtered to the cars in `names`.
It can be silver, or just the reviews whose car name is in the catalogue. The silver join duplicates every
review of a car the same number of times, so it affects neither the average nor the distinct texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    expr,
    length,
    octet_length,
    sort_array,
    spark_partition_id,
    when,
)

from reviewlake.functions.lists import collect_ordered_list
from reviewlake.functions.numbers import average_rating, mean_rating_from_totals
from reviewlake.operators.ordered import BLOCK, with_running_aggregates
from reviewlake.operators.sizes import materialize_if_large
from reviewlake.operators.skew import skew_join
from reviewlake.session import materialize
from reviewlake.sources.tables import TableSpec

GOLD = TableSpec(
    "agg_cars",
    "Each car's mean rating and its distinct reviews in one text.",
    "gold",
    ("car_name",),
)
GOLD_PAGES = TableSpec(
    "agg_cars_pages",
    "Each car's mean rating and reviews, by page.",
    "gold",
    ("car_name", "page"),
)

REVIEW_SEPARATOR = ", "

# Spark limits a row to 2 GiB.
MAX_TEXT_BYTES = 2 * 10**9

# Cars whose reviews exceed this many bytes are aggregated across multiple tasks and checked against the size limit.
BLOCK_BYTES_CONF = "spark.reviewlake.gold.blockBytes"
_DEFAULT_BLOCK_BYTES = str(32 * 2**20)

_CAR_KEY = ["car_name"]


class TextTooLongError(ValueError):
    """Raised when a car's concatenated reviews exceed the size limit for a single value."""


def car_summaries(rows: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Return `average_review_score` and `concat_reviews` per car, concatenating reviews in code point order.

    Each car's concatenated reviews must fit in a single value. Use `review_pages` to avoid that limit.
    """
    block_bytes = min(
        int(rows.sparkSession.conf.get(BLOCK_BYTES_CONF, _DEFAULT_BLOCK_BYTES)),
        MAX_TEXT_BYTES,
    )

    def filter_by_names(df: DataFrame) -> DataFrame:
        # Joining after the aggregation needs no extra shuffle. If `names` can be broadcast, Spark pushes the join down to the scan.
        return df if names is None else df.join(names, _CAR_KEY, "semi")

    def aggregate_directly(df: DataFrame) -> DataFrame:
        agg_exprs = average_rating("car_rating").alias(
            "average_review_score"
        ), _concat_distinct_reviews().alias("concat_reviews")
        return filter_by_names(df.groupBy(_CAR_KEY).agg(*agg_exprs))

    rows = rows.select(*_CAR_KEY, "car_rating", "car_review")
    large_cars = materialize_if_large(
        filter_by_names(rows.groupBy(_CAR_KEY).agg(_text_bytes())).filter(
            col("size") > block_bytes
        )
    )
    large_bytes = large_cars.agg(F.sum("size")).first()[0]
    if not large_bytes:
        return aggregate_directly(rows)
    regular_rows, skewed_rows = (
        skew_join(rows, large_cars, _CAR_KEY, how) for how in ("anti", "semi")
    )
    return aggregate_directly(regular_rows).unionByName(
        _aggregate_in_blocks(skewed_rows, large_bytes // block_bytes + 1)
    )


def review_pages(
    rows: DataFrame, names: DataFrame | None = None, *, page_chars: int
) -> DataFrame:
    """Return the gold view with each car's `concat_reviews` paginated at review boundaries.

    A review's zero-based `page` is its start offset divided by `page_chars`, rounded down, so very long reviews
    leave gaps in the page numbers. Concatenating a car's pages with the separator reproduces the full text.
    """
    scores = rows.groupBy(_CAR_KEY).agg(
        average_rating("car_rating").alias("average_review_score")
    )
    if names is not None:
        scores = scores.join(names, _CAR_KEY, "semi")
    distinct_reviews = skew_join(
        rows.select(*_CAR_KEY, "car_review").dropna(), scores, _CAR_KEY
    ).distinct()

    review_chars = length("car_review").cast("long") + len(REVIEW_SEPARATOR)
    with_offsets = with_running_aggregates(
        distinct_reviews,
        _CAR_KEY,
        ["car_review"],
        {"start": (F.sum, review_chars)},
        origin=rows,
    )
    page = expr(f"coalesce(start, 0) div {page_chars:d}").alias("page")
    return with_offsets.groupBy(*_CAR_KEY, page, "average_review_score").agg(
        _concat_distinct_reviews().alias("concat_reviews")
    )


def _aggregate_in_blocks(rows: DataFrame, num_blocks: int) -> DataFrame:
    """Deduplicate, size-check, sort and concatenate each car's reviews in parallel, then combine the blocks in order."""
    rating_totals = F.sum("car_rating").alias("sum"), count("car_rating").alias("votes")
    distinct_reviews = materialize(
        rows.groupBy(*_CAR_KEY, "car_review").agg(*rating_totals)
    )

    sizes = distinct_reviews.groupBy(_CAR_KEY).agg(_text_bytes())
    if car := sizes.filter(col("size") > MAX_TEXT_BYTES).first():
        raise TextTooLongError(
            f"The reviews of {car.car_name!r} take {car.size} bytes; store the gold view in pages."
        )

    block_text = when(count("car_review") > 0, _concat_distinct_reviews())
    return (
        distinct_reviews.repartitionByRange(num_blocks, *_CAR_KEY, "car_review")
        .withColumn(BLOCK, spark_partition_id())
        .groupBy(*_CAR_KEY, BLOCK)
        .agg(
            F.sum("sum").alias("sum"),
            F.sum("votes").alias("votes"),
            block_text.alias("text"),
        )
        .groupBy(_CAR_KEY)
        .agg(
            mean_rating_from_totals(F.sum("sum"), F.sum("votes")).alias(
                "average_review_score"
            ),
            array_join(collect_ordered_list("text", BLOCK), REVIEW_SEPARATOR).alias(
                "concat_reviews"
            ),
        )
    )


def _text_bytes() -> Column:
    return F.sum(octet_length("car_review") + len(REVIEW_SEPARATOR)).alias("size")


def _concat_distinct_reviews() -> Column:
    return array_join(sort_array(collect_set("car_review")), REVIEW_SEPARATOR)
