"""Feature table maintenance and point-in-time lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnull, lit, struct, when

from reviewlake.operators.changes import (
    IS_DELETE,
    VERSION,
    build_change_feed,
    changed_columns,
    latest_writes_per_key,
)
from reviewlake.operators.ordered import as_of_join
from reviewlake.operators.skew import skew_join
from reviewlake.plans import crm
from reviewlake.plans.features.descriptions import SPECIFICATIONS
from reviewlake.sources.keyed import KeyedTable
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import SnapshotTable, TableSpec

MERGED_FEATURES = TableSpec(
    "car_features_merged",
    "Car features with the backlog of writes applied.",
    key=("id",),
)
CHANGE_FEED = TableSpec(
    "car_features_feed", "Changes to the car features, in commit order."
)


def merge_backlog(
    table: KeyedTable, initial: DataFrame, writes: DataFrame
) -> DataFrame:
    """Merge writes into a table initialised from `initial`, and return it with each row's `last_version`.

    Only writes newer than their key's last applied version (including deletes) are stored, so the merge is
    idempotent and tolerates out-of-order writes. The key is validated before the initial load or upsert is visible.
    """
    if not table.exists():
        table.publish(initial.withColumn("last_version", lit(None).cast("long")))
    applied_versions = (
        table.writes_after(0)
        .groupBy(table.key)
        .agg(F.max("last_version").alias("reached"))
    )
    new_writes = latest_writes_per_key(writes, table.key).join(
        applied_versions, table.key, "left"
    )
    new_writes = new_writes.filter(isnull("reached") | (col(VERSION) > col("reached")))
    table.upsert(
        new_writes.select(
            *initial.columns, col(VERSION).alias("last_version"), IS_DELETE
        ),
        validate=True,
    )
    return table.read()


def write_change_feed(initial: DataFrame, writes: DataFrame, lake: Lake) -> DataFrame:
    """Write and return the change feed, sorted by commit version.

    Partitioning by commit handles both very large commits and many small ones poorly; sorted files suit both.
    """
    return SnapshotTable(lake, CHANGE_FEED).replace(
        build_change_feed(initial, writes, ["id"]).orderBy(VERSION, "id")
    )


def read_change_feed(lake: Lake, starting_version: int) -> DataFrame:
    """Read the change feed from `starting_version` onwards. Parquet statistics let the scan skip earlier files."""
    return (
        SnapshotTable(lake, CHANGE_FEED).read().filter(col(VERSION) >= starting_version)
    )


def features_as_of(
    lookups: DataFrame, features: DataFrame, writes: DataFrame, columns: list[str]
) -> DataFrame:
    """Return the values of `columns` for each lookup's id as of `looked_up_at`.

    `status` identifies the source: the `initial` table or a `written` row. The values are null if the
    id is `deleted` or `unknown`.
    """
    commits = writes.select(
        "id", VERSION, "committed_at", IS_DELETE, *columns
    ).distinct()
    versions = commits.unionByName(
        features.select("id", *columns), allowMissingColumns=True
    )
    ids = lookups.select("id").union(writes.select("id"))
    joined = as_of_join(
        lookups,
        versions,
        ["id"],
        at="looked_up_at",
        since="committed_at",
        precedence=[VERSION],
        origin=ids,
    )
    version = col("version")
    status = (
        when(version.isNull(), "unknown")
        .when(version[VERSION].isNull(), "initial")
        .when(version[IS_DELETE], "deleted")
        .otherwise("written")
    )
    value_cols = (
        when(status != "deleted", version[name]).alias(name) for name in columns
    )
    return joined.select(
        "lookup_id",
        "id",
        status.alias("status"),
        version[VERSION].alias(VERSION),
        *value_cols
    )


def find_stale_features(features: DataFrame, cars: DataFrame) -> DataFrame:
    """Return the feature rows whose car is `unlisted` or `changed`, with the specification columns that differ."""
    published = features.select(
        "id", "car_name", struct(*SPECIFICATIONS).alias("stored")
    )
    current = crm.current_cars(cars).select(
        "car_name", struct(*SPECIFICATIONS).alias("listed")
    )
    joined = skew_join(published, current, "car_name", "left")
    old_specs = _round_msrp(col("stored"))
    new_specs = _round_msrp(col("listed"))
    is_unlisted = col("listed").isNull()
    return joined.filter(~old_specs.eqNullSafe(new_specs)).select(
        "id",
        "car_name",
        when(is_unlisted, "unlisted").otherwise("changed").alias("reason"),
        when(is_unlisted, array())
        .otherwise(changed_columns(old_specs, new_specs, SPECIFICATIONS))
        .alias("changed_columns"),
        col("listed.car_msrp").alias("current_msrp"),
    )


def _round_msrp(specifications: Column) -> Column:
    return specifications.withField(
        "car_msrp", F.round(specifications["car_msrp"], 2).cast("double")
    )
