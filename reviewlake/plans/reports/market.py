"""Competitor and market segment reports, with each valid review counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    grouping,
    lit,
    when,
)

from reviewlake.functions.numbers import mean_rating_from_totals
from reviewlake.operators.graph import connected_components
from reviewlake.operators.ordered import top_n_per_key
from reviewlake.operators.skew import skew_join
from reviewlake.plans import crm
from reviewlake.session import materialize


def _scored_cars(cars: DataFrame, reviews: DataFrame) -> DataFrame:
    return crm.current_cars(cars).join(crm.review_scores(reviews), "car_name", "left")


def compare_with_competitor(cars: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each car's review score and price with those of its primary competitor."""
    scored = _scored_cars(cars, reviews).selectExpr(
        "car_name",
        "car_primary_competitor AS competitor",
        "average_review_score AS car_score",
        "car_msrp",
    )
    scored = materialize(scored)
    competitors = scored.selectExpr(
        "car_name AS competitor", "struct(car_score, car_msrp) AS rival"
    )
    return skew_join(scored, competitors, "competitor", "left").selectExpr(
        "car_name",
        "competitor",
        "rival IS NOT NULL AS competitor_listed",
        "car_score",
        "rival.car_score AS competitor_score",
        "car_score - rival.car_score AS score_gap",
        "car_msrp - rival.car_msrp AS price_gap",
    )


def find_competitor_groups(cars: DataFrame) -> DataFrame:
    """Find the connected components of the primary competitor graph, labelling each with its minimum car name."""
    members = connected_components(
        crm.current_cars(cars).selectExpr(
            "car_name AS node", "car_primary_competitor AS target"
        )
    )
    groups = members.groupBy("root").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    return skew_join(members, groups, "root").selectExpr(
        "node AS car_name", "group_name", "group_size"
    )


def rollup_segments(cars: DataFrame, reviews: DataFrame) -> DataFrame:
    """Roll up cars, inventory and reviews by type and fuel, by type, and overall. `grain` identifies the level."""
    scored = _scored_cars(cars, reviews).withColumnRenamed("car_fuel_type", "fuel_type")
    grain = (
        when(grouping("car_type") == 1, "all")
        .when(grouping("fuel_type") == 1, "type")
        .otherwise("type_fuel")
    )
    totals = scored.rollup("car_type", "fuel_type").agg(
        grain.alias("grain"),
        count("*").alias("car_count"),
        F.sum(greatest("car_current_inventory", lit(0))).alias("units_in_stock"),
        coalesce(F.sum("reviews"), lit(0)).alias("reviews"),
        mean_rating_from_totals(F.sum("rating_sum"), F.sum("reviews")).alias(
            "average_review_score"
        ),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def rank_in_stock_cars(
    cars: DataFrame, reviews: DataFrame, top_n: int = 5, min_reviews: int = 5
) -> DataFrame:
    """Return the `top_n` in-stock cars per type by score, requiring `min_reviews` reviews for a meaningful score."""
    in_stock = _scored_cars(cars, reviews).filter(
        "car_current_inventory > 0 AND car_type IS NOT NULL"
    )
    order_by = [desc("average_review_score"), desc("reviews"), "car_name"]
    top_cars = top_n_per_key(
        in_stock.filter(col("reviews") >= min_reviews),
        ["car_type"],
        order_by,
        top_n,
        "car_rank",
    )
    return top_cars.select(
        "car_type", "car_rank", "car_name", "reviews", "average_review_score"
    )
