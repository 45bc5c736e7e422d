"""Keyed tables that hold only the latest version of each record, even when versions arrive out of order."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from reviewlake.operators.changes import IS_DELETE
from reviewlake.operators.quality import constraint_predicate
from reviewlake.operators.skew import skew_join
from reviewlake.plans import crm
from reviewlake.plans.medallion.silver import SILVER_COLUMNS
from reviewlake.session import run_concurrently
from reviewlake.sources.keyed import KeyedTable
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import Backlog, TableSpec
from reviewlake.streaming.deliveries import process_new_batches, upsert_latest

CURRENT_CARS = TableSpec(
    "cars_current", "The newest version of each car record.", "silver", ("id",)
)
CURRENT_SILVER = TableSpec(
    "car_360_current",
    "Each valid review once, beside its car as it is now.",
    "silver",
    ("id",),
)

_CARS_BY_NAME = TableSpec(
    "car_360_current_cars",
    "The newest row of each name.",
    key=("car_name",),
    internal=True,
)
_REVIEWS_BY_ID = TableSpec(
    "car_360_current_reviews",
    "The newest version of each review.",
    key=("id",),
    internal=True,
)

_REVIEW_COLUMNS = ["id", *crm.REVIEW_VERSION, "car_name", "car_rating", "car_review"]


def refresh_newest(
    stream: DataFrame, spec: TableSpec, version_columns: Sequence[str], lake: Lake
) -> KeyedTable:
    """Upsert new rows from `stream` into a table that keeps the latest row per key, ordered by `version_columns`."""
    table = KeyedTable(lake, spec)
    process_new_batches(
        stream,
        lambda batch_df, batch_id: upsert_latest(
            table, batch_df, version_columns, batch_id
        ),
        table,
    )
    return table


def refresh_current_silver(
    car_stream: DataFrame, review_stream: DataFrame, lake: Lake
) -> KeyedTable:
    """Update `car_360_current` for the reviews that changed, and for the reviews of cars that changed."""
    car_versions = crm.car_versions(car_stream)
    review_versions = crm.review_versions(review_stream).select(_REVIEW_COLUMNS)
    source_tables = run_concurrently(
        lake.spark,
        partial(refresh_newest, car_versions, _CARS_BY_NAME, crm.CAR_VERSION, lake),
        partial(
            refresh_newest, review_versions, _REVIEWS_BY_ID, crm.REVIEW_VERSION, lake
        ),
    )
    silver = KeyedTable(lake, CURRENT_SILVER)
    car_backlog, review_backlog = map(silver.backlog, source_tables)
    if car_backlog or review_backlog:
        silver.upsert(
            _build_silver_writes(car_backlog, review_backlog),
            covers=[car_backlog, review_backlog],
        )
    silver.register()
    return silver


def _build_silver_writes(car_backlog: Backlog, review_backlog: Backlog) -> DataFrame:
    changed_reviews = review_backlog.new_rows().select(_REVIEW_COLUMNS)
    existing_reviews = review_backlog.old_rows().filter(
        constraint_predicate(crm.REVIEW_CONSTRAINTS)
    )
    reviews_of_changed_cars = skew_join(
        existing_reviews, car_backlog.new_rows().select("car_name"), "car_name", "semi"
    )
    affected_reviews = changed_reviews.unionByName(
        reviews_of_changed_cars.join(changed_reviews.select("id"), "id", "anti")
    )

    joined_df = skew_join(affected_reviews, car_backlog.all_rows(), "car_name", "left")
    is_valid = isnotnull("car_id") & constraint_predicate(crm.REVIEW_CONSTRAINTS)
    return joined_df.select(*SILVER_COLUMNS, (~is_valid).alias(IS_DELETE))
