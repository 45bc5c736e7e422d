"""Entry points that run the reports on an export directory."""

from pyspark.sql import DataFrame, SparkSession

from reviewlake.plans.reports import market, profiles
from reviewlake.sources.exports import read_export, read_exports


def competitor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and price differences between each car and its primary competitor."""
    return market.compare_with_competitor(
        *read_exports(spark, data_dir, "cars", "car_reviews")
    )


def competitor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalogue cars that compete directly or transitively."""
    return market.find_competitor_groups(read_export(spark, data_dir, "cars"))


def segment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate car counts, inventory and review scores by car type and fuel type, with subtotals."""
    return market.rollup_segments(*read_exports(spark, data_dir, "cars", "car_reviews"))


def top_cars_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five highest-rated in-stock cars per type, for buyers with no stated preference."""
    return market.rank_in_stock_cars(
        *read_exports(spark, data_dir, "cars", "car_reviews")
    )


def review_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate review text volume per car to identify gold rows at risk of exceeding the size limit."""
    return profiles.review_volumes(read_export(spark, data_dir, "car_reviews"))


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion lag for the car and review exports, to tune how long streaming jobs wait for late data."""
    return profiles.arrival_lags(
        {name: read_export(spark, data_dir, name) for name in ("cars", "car_reviews")}
    )
