"""Upserts, deletes and diffs between versions of a keyed table.

A *write* is a full row plus `commit_version` and `is_delete`. Writes may be duplicated or arrive out of order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import StringType

from reviewlake.functions.lists import true_condition_names
from reviewlake.operators.ordered import latest_per_key, with_running_aggregates
from reviewlake.operators.sieve import split_by_key_bitmap
from reviewlake.operators.sizes import is_small
from reviewlake.session import create_empty_df

VERSION = "commit_version"
IS_DELETE = "is_delete"
FINGERPRINT = "_fingerprint"


def _value_columns(df: DataFrame, key: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in key]


def latest_writes_per_key(writes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the write with the highest commit version for each key."""
    return latest_per_key(writes, key, [VERSION])


def apply_writes(
    table: DataFrame, latest_writes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply the upserts and deletes returned by `latest_writes_per_key` to `table`."""
    unaffected = table.join(latest_writes.select(*key), list(key), "anti").select(
        table.columns
    )
    return unaffected.unionByName(
        latest_writes.filter(~col(IS_DELETE)).select(table.columns)
    )


def changed_columns(old: Column, new: Column, field_names: Sequence[str]) -> Column:
    """Return the sorted names of the fields that differ between two structs, using null-safe equality."""
    return true_condition_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in sorted(field_names)}
    )


def _diff_rows(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the changed keys with their `old` and `new` value structs, which are null where the row is absent."""
    values = struct(*_value_columns(new, key))
    joined = old.select(*key, values.alias("old")).join(
        new.select(*key, values.alias("new")), list(key), "full"
    )
    return joined.filter(~col("old").eqNullSafe(col("new")))


def snapshot_diff(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys inserted, updated or deleted between two snapshots, with the columns changed by each update."""
    before, after = col("old"), col("new")
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    columns = when(
        change_type == "update",
        changed_columns(before, after, _value_columns(new, key)),
    ).otherwise(array())
    return _diff_rows(old, new, key).select(
        *key, change_type.alias("change_type"), columns.alias("changed_columns")
    )


def compute_net_changes(
    table: DataFrame, writes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the `snapshot_diff` produced by applying `writes`, comparing only the affected rows."""
    latest_writes = latest_writes_per_key(writes, key)
    affected = table.join(latest_writes.select(*key), list(key), "semi")
    return snapshot_diff(
        affected, latest_writes.filter(~col(IS_DELETE)).select(table.columns), key
    )


def row_fingerprint(df: DataFrame, key: Sequence[str]) -> Column:
    """Return a compact fingerprint of the non-key columns: one SHA-256 of all strings, plus the other values."""
    string_cols = [
        name
        for name in _value_columns(df, key)
        if df.schema[name].dataType == StringType()
    ]
    other_cols = [name for name in _value_columns(df, key) if name not in string_cols]
    # Hashing the lengths makes string boundaries unambiguous and distinguishes null from the empty string.
    lengths = [coalesce(octet_length(name), lit(-1)) for name in string_cols]
    return struct(
        unhex(sha2(concat_ws(",", *lengths, *string_cols), 256)).alias("_texts"),
        *other_cols
    )


def diff_to_writes(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the minimal upserts and deletes that turn `old` into `new`, without shuffling `old`'s string values.

    `old` may provide a precomputed `row_fingerprint` in the `FINGERPRINT` column instead of its value columns.
    """
    old_fingerprint = (
        col(FINGERPRINT) if FINGERPRINT in old.columns else row_fingerprint(new, key)
    )
    joined = new.withColumn("_is_kept", lit(True)).join(
        old.select(*key, old_fingerprint.alias(FINGERPRINT)), list(key), "full"
    )
    is_delete = isnull("_is_kept")
    writes = joined.filter(
        is_delete | ~row_fingerprint(new, key).eqNullSafe(col(FINGERPRINT))
    )
    return writes.select(*new.columns, is_delete.alias(IS_DELETE))


def build_change_feed(
    table: DataFrame, writes: DataFrame, key: Sequence[str], may_repeat: bool = True
) -> DataFrame:
    """Replay `writes` on `table` and return the change data feed, omitting no-op writes.

    `change_type` is `insert`, `delete`, or the pair `update_preimage` and `update_postimage`.
    Columns present only in `writes`, such as a commit timestamp, are passed through.
    If each key has at most one write per version, set `may_repeat=False` to skip deduplication and hot key detection.
    """
    values = struct(*_value_columns(table, key))
    extra_cols = [
        name
        for name in writes.columns
        if name not in (*table.columns, VERSION, IS_DELETE)
    ]
    events = writes.select(
        *key, VERSION, *extra_cols, when(~col(IS_DELETE), values).alias("new")
    )
    snapshot = table.select(*key, values.alias("new"))
    origin = (
        writes if may_repeat else create_empty_df(writes.sparkSession, writes.schema)
    )

    def with_previous(events_df: DataFrame, base_df: DataFrame) -> DataFrame:
        combined = (events_df.distinct() if may_repeat else events_df).unionByName(
            base_df, allowMissingColumns=True
        )
        return with_running_aggregates(
            combined,
            key,
            [VERSION],
            {"previous": (F.max, struct(VERSION, "new"))},
            origin=origin,
        )

    if is_small(writes):
        history = with_previous(
            events, snapshot.join(events.select(*key).distinct(), list(key), "semi")
        )
    else:
        # A new key with a single write has no previous row, so it can skip the shuffle.
        dup_keys = (
            snapshot.select(*key)
            .union(events.select(*key))
            .groupBy(*key)
            .agg(count("*").alias("_rows"))
        )
        dup_keys = dup_keys.filter("_rows > 1")
        (matched, singletons), (base, _) = split_by_key_bitmap(
            events, dup_keys, key
        ), split_by_key_bitmap(snapshot, dup_keys, key)
        # Bitmap false positives are harmless: an existing row without a write emits no change. Null keys match no write.
        for name in key:
            base = base.filter(isnotnull(name))
        history = with_previous(matched, base).unionByName(
            singletons, allowMissingColumns=True
        )

    def build_record(change_type: str, row: Column) -> Column:
        return struct(lit(change_type).alias("change_type"), row.alias("row"))

    old, new = col("previous.new"), col("new")
    change_records = (
        when(old.isNull(), array(build_record("insert", new)))
        .when(new.isNull(), array(build_record("delete", old)))
        .otherwise(
            array(
                build_record("update_preimage", old),
                build_record("update_postimage", new),
            )
        )
    )
    effective_writes = history.filter(col(VERSION).isNotNull() & ~old.eqNullSafe(new))
    change_feed = effective_writes.select(
        *key, VERSION, *extra_cols, inline(change_records)
    )
    return change_feed.select(*key, VERSION, "change_type", *extra_cols, "row.*")
