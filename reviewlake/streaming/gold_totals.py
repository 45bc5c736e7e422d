"""Gold metrics per car name, updated incrementally for only the names affected by a batch.

A name's silver row count is its catalogue row count times its valid review row count, so two counters replace
the join. New bronze rows are first pre-aggregated into a narrow ledger table. Each table tracks its offset in
its upstream table, so a quarter may span any number of runs, and late rows also recompute subsequent quarters.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from reviewlake.functions.numbers import RATING_SUM_TYPE, mean_rating_from_totals
from reviewlake.operators.skew import skew_join
from reviewlake.plans import crm
from reviewlake.sources.keyed import KeyedTable
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import Backlog, AppendOnlyTable, TableSpec
from reviewlake.streaming.medallion import ingest_crm

_QUARTER = "quarter_start"

GOLD_TOTALS = TableSpec(
    "agg_cars_totals",
    "Each car's silver rows, score and distinct texts.",
    "gold",
    ("car_name",),
)
GOLD_LOG = TableSpec(
    "agg_cars_log",
    "A car's figures after each quarter with pairs.",
    "gold",
    (_QUARTER, "car_name"),
)
_LEDGER = TableSpec(
    "agg_cars_ledger", "Rows and ratings by car, quarter and text hash.", internal=True
)

_COUNTERS = {"car_rows": "long", "review_rows": "long", "rating_sum": RATING_SUM_TYPE}
_METRIC_COLUMNS = ["silver_rows", "average_review_score", "distinct_reviews"]


def refresh_by_quarter(
    car_stream: DataFrame, review_stream: DataFrame, lake: Lake
) -> DataFrame:
    """Process each load quarter as a batch; return each car's metrics as of every quarter that added silver rows."""
    ledger = AppendOnlyTable(lake, _LEDGER)
    log = KeyedTable(lake, GOLD_LOG)
    totals = KeyedTable(lake, GOLD_TOTALS)
    cars, reviews = map(ledger.backlog, ingest_crm(car_stream, review_stream, lake))
    if cars or reviews:
        ledger.append(
            _build_ledger_entries(cars.new_rows(), reviews.new_rows()),
            covers=[cars, reviews],
        )
    if ledger_backlog := log.backlog(ledger):
        log.upsert(
            _recompute_changed_history(ledger_backlog).sortWithinPartitions(_QUARTER),
            covers=[ledger_backlog],
        )
    if log_backlog := totals.backlog(log):
        _upsert_by_quarter(log_backlog, totals)
    log.register()
    totals.register()
    return log.read()


def _build_ledger_entries(cars: DataFrame, reviews: DataFrame) -> DataFrame:
    key_exprs = ["car_name", f"trunc(CAST(loaded_at AS date), 'quarter') AS {_QUARTER}"]
    review_exprs = [
        "unhex(sha2(car_review, 256)) AS text_hash",
        "1 AS review_rows",
        "car_rating AS rating_sum",
    ]
    entries = (
        crm.valid_review_versions(reviews)
        .filter("car_name IS NOT NULL")
        .selectExpr(*key_exprs, *review_exprs)
    )
    cars = crm.car_versions(cars).withColumnRenamed("car_loaded_at", "loaded_at")
    entries = entries.unionByName(
        cars.selectExpr(*key_exprs, "1 AS car_rows"), allowMissingColumns=True
    )
    sums = (F.sum(name).cast(dtype).alias(name) for name, dtype in _COUNTERS.items())
    return entries.groupBy("car_name", _QUARTER, "text_hash").agg(*sums)


def _recompute_changed_history(ledger_backlog: Backlog) -> DataFrame:
    """Return cumulative metrics for each affected car name, starting at its earliest quarter with new entries."""
    affected_cars = (
        ledger_backlog.new_rows()
        .groupBy("car_name")
        .agg(F.min(_QUARTER).alias("since"))
    )
    entries = skew_join(ledger_backlog.all_rows(), affected_cars, "car_name")
    first_seen = entries.dropna(subset="text_hash").groupBy(
        "car_name", "since", "text_hash"
    )
    first_seen = first_seen.agg(F.min(_QUARTER).alias(_QUARTER)).withColumn(
        "distinct_reviews", lit(1)
    )

    counters = _COUNTERS | {"distinct_reviews": "long"}
    by_quarter = entries.unionByName(first_seen, allowMissingColumns=True).groupBy(
        "car_name", "since", _QUARTER
    )
    window = Window.partitionBy("car_name").orderBy(_QUARTER)
    totals = {
        name: coalesce(F.sum(name).over(window), lit(0)).cast(dtype)
        for name, dtype in counters.items()
    }
    metrics = {
        "silver_rows": col("car_rows") * col("review_rows"),
        "average_review_score": mean_rating_from_totals(
            col("rating_sum"), col("review_rows")
        ),
    }
    history = (
        by_quarter.agg(*(F.sum(name).alias(name) for name in counters))
        .withColumns(totals)
        .withColumns(metrics)
    )
    return history.filter(f"silver_rows > 0 AND {_QUARTER} >= since").select(
        *GOLD_LOG.key, *_METRIC_COLUMNS
    )


def _upsert_by_quarter(log_backlog: Backlog, totals: KeyedTable) -> None:
    """Upsert one quarter at a time. Only the last write commits the offset, so an interrupted run replays them all."""
    changes = log_backlog.new_rows()
    quarters = sorted(
        quarter for (quarter,) in changes.select(_QUARTER).distinct().collect()
    ) or [None]
    for quarter in quarters:
        updates = changes.filter(col(_QUARTER) == lit(quarter)).select(
            "car_name", *_METRIC_COLUMNS
        )
        totals.upsert(updates, covers=[log_backlog] if quarter == quarters[-1] else [])
