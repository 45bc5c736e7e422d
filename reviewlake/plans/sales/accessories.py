"""Accessory recommendations for each car."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode

from reviewlake.operators.ordered import top_n_per_key
from reviewlake.operators.sizes import materialize_if_large
from reviewlake.operators.skew import skew_join
from reviewlake.plans import crm


def suggest_accessories(sales: DataFrame, cars: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` accessories per current car, ranked by sales with that car, then with all cars of its type.

    Only accessories sold with a car or in its type's `top_k` can qualify, so the rest are pruned before the join.
    """
    car_types = materialize_if_large(
        crm.current_cars(cars).select("car_name", "car_type")
    )
    sold_accessories = sales.select(
        "purchase_id", "car_name", explode("accessories").alias("accessory")
    ).filter("accessory != ''")
    sales_by_car = (
        sold_accessories.distinct()
        .groupBy("car_name", "accessory")
        .agg(count("*").alias("car_sales"))
    )
    sales_by_car = materialize_if_large(
        skew_join(sales_by_car, car_types, "car_name", origin=sales)
    )
    sales_by_type = sales_by_car.groupBy("car_type", "accessory").agg(
        F.sum("car_sales").alias("type_sales")
    )

    order = [desc("type_sales"), "accessory"]
    car_candidates = skew_join(
        sales_by_car, sales_by_type, ["car_type", "accessory"], "left"
    )
    type_candidates = skew_join(
        car_types, top_n_per_key(sales_by_type, ["car_type"], order, top_k), "car_type"
    )
    candidates = (
        car_candidates.unionByName(type_candidates, allowMissingColumns=True)
        .fillna(0)
        .groupBy("car_name", "accessory")
    )
    candidates = candidates.agg(
        F.max("car_sales").alias("car_sales"), F.max("type_sales").alias("type_sales")
    )
    ranked = top_n_per_key(
        candidates, ["car_name"], [desc("car_sales"), *order], top_k, "accessory_rank"
    )
    return ranked.select(
        "car_name", "accessory_rank", "accessory", "car_sales", "type_sales"
    )
