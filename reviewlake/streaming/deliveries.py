"""Building blocks for jobs that incrementally write a stream to tables, one numbered micro-batch at a time.

Spark replays a micro-batch if its handler is interrupted. Every step here therefore reads its table as of
the version *before* the batch number and commits *with* that number. A replay recomputes the same rows
and skips the writes that already completed, so multiple tables stay consistent without a transaction.
"""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct
from pyspark.sql.types import StructField

from reviewlake.operators.ordered import latest_per_key
from reviewlake.session import create_empty_df
from reviewlake.sources.keyed import KeyedTable
from reviewlake.sources.tables import AppendOnlyTable, VersionedTable

BatchHandler = Callable[[DataFrame, int], object]

# PySpark initializes its callbacks on the first `foreachBatch` call, which is not thread-safe.
_CALLBACK_SETUP_LOCK = threading.Lock()


def process_new_batches(
    stream: DataFrame,
    handler: BatchHandler,
    target: VersionedTable,
    *other_tables: VersionedTable,
) -> None:
    """Call `handler(batch_df, batch_number)` for each unprocessed micro-batch. Batch numbers start at 1.

    `target` is the table that the handler writes last, and the job's checkpoint is named after it. If the
    stream has never produced any data, the handler is called with an empty batch 0 to create its tables.
    """
    checkpoint = target.lake.checkpoint(target.spec.name)
    if target.version() > 0 and not target.lake.files.exists(checkpoint):
        # Batch numbers would restart, and new batches would be mistaken for replays.
        raise RuntimeError(
            f"{target.name} has lost its checkpoint {checkpoint}; rebuild it in a new lake."
        )

    writer = stream.writeStream.queryName(target.name).trigger(availableNow=True)
    with _CALLBACK_SETUP_LOCK:
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: handler(batch_df, batch_id + 1)
        )
    writer.start(checkpointLocation=checkpoint).awaitTermination()
    if not target.exists():
        handler(create_empty_df(stream.sparkSession, stream.schema), 0)
    for table in (target, *other_tables):
        table.register()


def read_matching_rows(
    table: VersionedTable, df: DataFrame, batch_number: int
) -> DataFrame:
    """Read the stored rows whose key appears in `df`, as of the version before this batch.

    Spark broadcasts the keys of a small batch, in which case the table is scanned without a shuffle.
    """
    return table.before(batch_number, like=df).join(
        df.select(table.key).distinct(), table.key, "semi"
    )


def upsert_latest(
    table: KeyedTable, df: DataFrame, version_columns: Sequence[str], batch_number: int
) -> DataFrame:
    """Upsert the latest row per key, unless the stored version is equal or newer. Return the rows written."""
    version = struct(*version_columns)
    existing = read_matching_rows(table, df, batch_number).select(
        *table.key, version.alias("stored")
    )
    joined = latest_per_key(df, table.key, version_columns).join(
        existing, table.key, "left"
    )
    return table.upsert(
        joined.filter(isnull("stored") | (version > col("stored"))).select(df.columns),
        batch_number,
    )


def append_new_keys(
    table: AppendOnlyTable, df: DataFrame, batch_number: int
) -> DataFrame:
    """Append and return the rows whose key is not in the table. Rows that share a key must be exact duplicates."""
    new_rows = df.distinct().join(
        read_matching_rows(table, df, batch_number), table.key, "anti"
    )
    return table.append(new_rows.select(df.columns), batch_number)


def compute_updated_totals(
    table: KeyedTable, increments: DataFrame, batch_number: int
) -> DataFrame:
    """Return the stored totals plus `increments` (the table's key and numeric columns) for the affected keys."""

    def sum_measure(measure: StructField) -> Column:
        return (
            coalesce(F.sum(measure.name), lit(0))
            .cast(measure.dataType)
            .alias(measure.name)
        )

    combined = increments.unionByName(
        read_matching_rows(table, increments, batch_number)
    )
    return combined.groupBy(table.key).agg(
        *(
            sum_measure(field)
            for field in increments.schema
            if field.name not in table.key
        )
    )
