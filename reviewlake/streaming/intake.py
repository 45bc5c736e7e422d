"""Validate and enrich the review stream against a catalogue snapshot, tracking constraint failures and unknown cars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from reviewlake.operators.quality import constraint_predicate
from reviewlake.operators.skew import skew_join
from reviewlake.plans import crm
from reviewlake.session import cached
from reviewlake.sources.keyed import KeyedTable
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import AppendOnlyTable, Table, TableSpec
from reviewlake.streaming.deliveries import process_new_batches, compute_updated_totals

PASSED_REVIEWS = TableSpec(
    "car_review_passed",
    "Review rows of listed cars that meet the constraints.",
    "silver",
)
QUALITY_METRICS = TableSpec(
    "car_review_quality", "Constraint failures per day of loading.", key=("load_date",)
)
ENRICHED_REVIEWS = TableSpec(
    "car_review_enriched",
    "Reviews whose car was known on arrival, with that car.",
    "silver",
)
UNMATCHED_REVIEWS = TableSpec(
    "car_review_unmatched",
    "Reviews whose car was not known when they arrived.",
    "silver",
)
PENDING_REVIEWS = TableSpec(
    "car_review_parked", "Reviews that still wait for their car.", "silver"
)
_ROUTED_REVIEWS = TableSpec(
    "car_review_routed", "Each delivery with the cars that it found.", internal=True
)
RETRIED_REVIEWS = TableSpec(
    "car_review_retried", "Parked reviews whose car has turned up since.", "silver"
)

_CAR_COLUMNS = ["car_id", "car_msrp"]


def refresh_quality_metrics(
    review_stream: DataFrame, cars: DataFrame, lake: Lake
) -> KeyedTable:
    """Append the review rows that pass validation, and count failures by reason and load date."""
    passed = AppendOnlyTable(lake, PASSED_REVIEWS)
    metrics = KeyedTable(lake, QUALITY_METRICS)
    is_listed = col("is_listed")
    conditions: dict[str, Column] = {
        "input_rows": lit(True),
        "no_car": ~is_listed,
        **{
            f"{constraint.name}_failed": is_listed & constraint.fails()
            for constraint in crm.REVIEW_CONSTRAINTS
        },
        "passed_rows": is_listed & constraint_predicate(crm.REVIEW_CONSTRAINTS),
    }

    def validate_batch(batch_df: DataFrame, batch_number: int) -> None:
        with cached(crm.with_is_listed(batch_df, cars)) as flagged:
            passed.append(
                flagged.filter(conditions["passed_rows"]).select(batch_df.columns),
                batch_number,
            )
            increments = flagged.select(
                col("loaded_at").cast("date").alias("load_date"),
                *(
                    condition.cast("long").alias(name)
                    for name, condition in conditions.items()
                ),
            )
            metrics.upsert(
                compute_updated_totals(metrics, increments, batch_number), batch_number
            )

    process_new_batches(
        crm.review_versions(review_stream), validate_batch, metrics, passed
    )
    return metrics


class SnapshotEnrichment:
    """Enriches the review stream through a stateless join with a catalogue snapshot.

    A plain inner join would drop a review that arrives before its car. Such reviews are stored in `parked`
    and retried against a newer snapshot. A retry only appends its matches: rows with the same batch number
    and car name always match together, so that single write also marks them as no longer pending.
    """

    def __init__(self, lake: Lake):
        self._routed = AppendOnlyTable(lake, _ROUTED_REVIEWS)
        self.enriched = AppendOnlyTable(lake, ENRICHED_REVIEWS)
        self.parked = AppendOnlyTable(lake, UNMATCHED_REVIEWS)
        self.retried = AppendOnlyTable(lake, RETRIED_REVIEWS)

    def refresh(self, review_stream: DataFrame, cars: DataFrame) -> None:
        """Route new review rows that have text and a rating to the enriched or unmatched table."""

        def route_batch(batch_df: DataFrame, batch_number: int) -> None:
            routed = self._routed.append(
                skew_join(batch_df, _build_car_snapshot(cars), "car_name", "left"),
                batch_number,
            )
            # Using the stored join result keeps both tables consistent, even if a replay sees a different snapshot.
            self.enriched.append(routed.filter("car_id IS NOT NULL"), batch_number)
            unmatched = routed.filter("car_id IS NULL").drop(*_CAR_COLUMNS)
            self.parked.append(
                unmatched.withColumn("parked_in", lit(batch_number).cast("long")),
                batch_number,
            )

        columns = ["id", "systemmodstamp", "car_name", "car_rating", "car_review"]
        process_new_batches(
            crm.valid_review_versions(review_stream).select(columns),
            route_batch,
            self.parked,
            self.enriched,
            self.retried,
        )
        self._list_waiting()

    def retry(self, cars: DataFrame) -> None:
        """Match the pending reviews against a newer snapshot."""
        self.retried.append(
            skew_join(
                self.waiting(),
                _build_car_snapshot(cars),
                "car_name",
                origin=self.parked.read(),
            )
        )
        self._list_waiting()

    def waiting(self) -> DataFrame:
        """Return the pending reviews: those not matched on arrival or by any retry."""
        if not self.retried.exists():
            return self.parked.read()
        matched_keys = self.retried.read().select("car_name", "parked_in").distinct()
        return skew_join(self.parked.read(), matched_keys, matched_keys.columns, "anti")

    def outcomes(self) -> DataFrame:
        """Return every review row once, with its `outcome`: `joined`, `retried` or `parked`."""
        df = self.enriched.read().withColumn("outcome", lit("joined"))
        df = df.unionByName(
            self.waiting().withColumn("outcome", lit("parked")),
            allowMissingColumns=True,
        )
        if self.retried.exists():
            df = df.unionByName(
                self.retried.read().withColumn("outcome", lit("retried"))
            )
        return df.select(
            "id", "systemmodstamp", "car_name", "car_rating", "outcome", *_CAR_COLUMNS
        )

    def _list_waiting(self) -> None:
        anti_join = (
            f" ANTI JOIN {self.retried.name} USING (car_name, parked_in)"
            if self.retried.exists()
            else ""
        )
        columns = ", ".join(self.parked.read().columns)
        Table(self.parked.lake, PENDING_REVIEWS).create_view(
            f"SELECT {columns} FROM {self.parked.name}{anti_join}"
        )


def _build_car_snapshot(cars: DataFrame) -> DataFrame:
    return crm.current_cars(cars).select("car_name", *_CAR_COLUMNS)
