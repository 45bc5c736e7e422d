"""Incremental medallion pipeline: stream both exports into bronze, join them in silver, aggregate per car in gold."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from reviewlake.operators.changes import diff_to_writes
from reviewlake.operators.sieve import candidates
from reviewlake.operators.sizes import materialize_if_large
from reviewlake.operators.skew import skew_join
from reviewlake.plans.medallion.gold import (
    GOLD,
    GOLD_PAGES,
    car_summaries,
    review_pages,
)
from reviewlake.plans.medallion.silver import build_silver_rows
from reviewlake.session import run_concurrently
from reviewlake.sources.keyed import KeyedTable
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import AppendOnlyTable, TableSpec, VersionedTable
from reviewlake.streaming.deliveries import process_new_batches

BRONZE_CARS = TableSpec(
    "cars_raw", "Every row of the car catalogue export, unchanged.", "bronze"
)
BRONZE_REVIEWS = TableSpec(
    "car_review_raw", "Every row of the review export, unchanged.", "bronze"
)
SILVER = TableSpec(
    "car_360",
    "Each review row with text and rating, beside each catalogue row of its car.",
    "silver",
)


def ingest(stream: DataFrame, spec: TableSpec, lake: Lake) -> AppendOnlyTable:
    """Append the unprocessed rows of `stream` to a bronze table, exactly once."""
    table = AppendOnlyTable(lake, spec)
    process_new_batches(stream, table.append, table)
    return table


def ingest_crm(
    car_stream: DataFrame, review_stream: DataFrame, lake: Lake
) -> list[AppendOnlyTable]:
    """Ingest the car and review streams into their bronze tables concurrently."""
    return run_concurrently(
        lake.spark,
        partial(ingest, car_stream, BRONZE_CARS, lake),
        partial(ingest, review_stream, BRONZE_REVIEWS, lake),
    )


def refresh_silver(
    car_stream: DataFrame, review_stream: DataFrame, lake: Lake
) -> AppendOnlyTable:
    """Ingest both streams, join them incrementally, and append the new joined rows to `car_360`.

    A car and a review match however far apart they arrive, so a stream-stream join would have to keep every
    row in its state store indefinitely. Bronze already holds those rows and serves as the join state:
    the increment is the new reviews joined with all cars, plus the old reviews joined with the new cars.
    """
    silver = AppendOnlyTable(lake, SILVER)
    cars, reviews = map(silver.backlog, ingest_crm(car_stream, review_stream, lake))
    if cars or reviews:
        new_review_matches = build_silver_rows(cars.all_rows(), reviews.new_rows())
        new_names = cars.new_rows().selectExpr("name__c AS car_name__c").distinct()
        new_car_matches = build_silver_rows(
            cars.new_rows(),
            candidates(reviews.old_rows(), new_names, new_names.columns),
        )
        silver.append(
            new_review_matches.unionByName(new_car_matches), covers=[cars, reviews]
        )
    silver.register()
    return silver


def refresh_gold(silver: AppendOnlyTable, page_chars: int | None = None) -> KeyedTable:
    """Re-aggregate and write only the cars that have new silver rows.

    The target is `agg_cars`, or with `page_chars`, `agg_cars_pages`, which supports any amount of text per car.
    Silver is append-only, so cars are never deleted from `agg_cars` and its stored text is not read. Pages may
    be deleted or unchanged, so they are diffed against the stored pages.
    """
    gold = KeyedTable(silver.lake, GOLD_PAGES if page_chars else GOLD)
    aggregate = (
        partial(review_pages, page_chars=page_chars) if page_chars else car_summaries
    )
    backlog = gold.backlog(silver)
    if backlog.is_everything():
        gold.publish(aggregate(backlog.all_rows()), covers=[backlog])
    elif backlog:
        affected_cars = materialize_if_large(
            backlog.new_rows().select("car_name").distinct()
        )
        updates = aggregate(backlog.all_rows(), affected_cars)
        if page_chars:
            updates = diff_to_writes(
                skew_join(gold.read(), affected_cars, "car_name", "semi"),
                updates,
                gold.key,
            )
        gold.upsert(updates, covers=[backlog])
    gold.register()
    return gold


def refresh(
    car_stream: DataFrame,
    review_stream: DataFrame,
    lake: Lake,
    page_chars: int | None = None,
) -> DataFrame:
    """Refresh bronze, silver and gold in order, each from its stored upstream data, and return table statistics.

    A layer whose sources have not changed is skipped, so a run without new rows writes nothing.
    """
    return _summarize_tables(
        refresh_gold(refresh_silver(car_stream, review_stream, lake), page_chars)
    )


def _summarize_tables(gold: KeyedTable) -> DataFrame:
    """Return the current row count, rating sum and total text length of each of the four tables."""

    def compute_stats(
        table: VersionedTable, rating_expr: str = "NULL", text_expr: str = "NULL"
    ) -> DataFrame:
        return table.read().select(
            lit(table.spec.name).alias("table_name"),
            lit(table.spec.quality).alias("tier"),
            count("*").alias("row_count"),
            expr(f"CAST(coalesce(sum({rating_expr}), 0) AS decimal(20,2))").alias(
                "rating_sum"
            ),
            expr(f"coalesce(sum(length({text_expr})), 0)").alias("text_chars"),
        )

    table_stats = [
        compute_stats(AppendOnlyTable(gold.lake, BRONZE_CARS)),
        compute_stats(
            AppendOnlyTable(gold.lake, BRONZE_REVIEWS), "rating__c", "review__c"
        ),
        compute_stats(AppendOnlyTable(gold.lake, SILVER), "car_rating", "car_review"),
        compute_stats(gold, "average_review_score", "concat_reviews"),
    ]
    return reduce(DataFrame.unionByName, table_stats)
