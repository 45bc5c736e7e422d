"""Sales jobs that read from a directory of exports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from reviewlake.plans.sales import accessories, attribution
from reviewlake.sources.exports import read_export, read_exports


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "purchases").filter("is_cancelled IS NOT TRUE")


def chat_sales_attribution(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Attribute each sale to the buyer's latest chat search that showed the purchased car in the preceding `days`."""
    turns, features = read_exports(spark, data_dir, "chat_turns", "car_features")
    return attribution.attribute_sales(
        _read_sales(spark, data_dir), turns, features, timedelta(days=days)
    )


def accessory_suggestions(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Suggest accessories for each car based on the purchase history of that car and its car type."""
    return accessories.suggest_accessories(
        _read_sales(spark, data_dir), read_export(spark, data_dir, "cars"), count
    )
