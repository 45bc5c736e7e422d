"""Hierarchical summarisation of any number of reviews per car: summarise groups of reviews, then their summaries."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, expr, lit

from reviewlake.functions.lists import collect_ordered_list
from reviewlake.models.inference import Model, infer_or_raise
from reviewlake.operators.ordered import with_running_aggregates
from reviewlake.operators.skew import skew_join
from reviewlake.plans import crm
from reviewlake.plans.medallion.gold import REVIEW_SEPARATOR
from reviewlake.session import materialize
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import TableSpec

SUMMARIES = TableSpec(
    "car_summaries", "A model's summary of each car's reviews.", "gold", ("car_name",)
)


def summarise_reviews(
    cars: DataFrame, reviews: DataFrame, model: Model, group_size: int, lake: Lake
) -> DataFrame:
    """Return a `summary` per listed car, with counts of its distinct `reviews` and the `rounds` and `prompts` used.

    Each row holds at most `group_size` texts. Replies are cached, so unchanged groups incur no further inference cost.
    """
    if group_size < 2:
        raise ValueError("A group must hold at least two texts.")
    valid_reviews = crm.valid_review_versions(reviews).select("car_name", "car_review")
    distinct_reviews = materialize(
        skew_join(
            valid_reviews, crm.listed_car_names(cars), "car_name", "semi"
        ).distinct()
    )
    counts = materialize(
        distinct_reviews.groupBy("car_name").agg(count("*").alias("reviews"))
    )
    max_reviews = counts.agg(F.max("reviews")).first()[0] or 0

    with_counts = skew_join(distinct_reviews, counts, "car_name")
    index_agg = {"place": (F.sum, lit(1).cast("long"))}
    texts = with_running_aggregates(
        with_counts, ["car_name"], ["car_review"], index_agg, origin=distinct_reviews
    )
    texts = texts.fillna(0, "place").withColumnRenamed("car_review", "reply")

    results = []
    reviews_per_summary = 1
    prompt_count = lit(0)
    while not results or reviews_per_summary < max_reviews:
        groups = texts.groupBy(
            "car_name", "reviews", expr(f"place div {group_size:d}").alias("place")
        )
        groups = materialize(
            groups.agg(
                array_join(
                    collect_ordered_list("reply", "place"), REVIEW_SEPARATOR
                ).alias("text")
            )
        )
        texts = infer_or_raise(
            groups, col("text"), model, lake, keep=["car_name", "reviews", "place"]
        )
        reviews_per_summary *= group_size
        prompt_count += expr(
            f"(reviews + {reviews_per_summary - 1}) div {reviews_per_summary}"
        )
        usage_cols = lit(len(results) + 1).alias("rounds"), prompt_count.alias(
            "prompts"
        )
        is_done = col("reviews") <= reviews_per_summary
        results.append(
            texts.filter(is_done).select(
                "car_name", "reviews", *usage_cols, col("reply").alias("summary")
            )
        )
        texts = texts.filter(~is_done)
    return reduce(DataFrame.unionByName, results)
