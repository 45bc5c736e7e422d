"""Tests for table reads after commits, failed writes and replays, through both the Python API and the catalog."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from reviewlake.operators.keys import PrimaryKeyError
from reviewlake.session import materialize, get_shared_dir
from reviewlake.sources.keyed import KeyedTable
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import AppendOnlyTable, SnapshotTable, TableSpec
from tests.support import physical_plan, get_table_metadata, collect_sorted_tuples

NOTES = TableSpec("notes", "It's a \\ test.", "gold", ("id",))


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "id int, text string"
    ).coalesce(1)


@pytest.fixture
def writes(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "id int, text string, is_delete boolean"
    ).coalesce(1)


def assert_table_rows(table, expected):
    assert collect_sorted_tuples(table.read()) == expected
    assert (
        collect_sorted_tuples(
            table.lake.spark.table(table.name).select(table.read().columns)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("kind", "write"),
    [(SnapshotTable, "replace"), (AppendOnlyTable, "append"), (KeyedTable, "publish")],
)
def test_failed_write_preserves_previous_version(lake, notes, kind, write):
    table = kind(lake, NOTES)
    getattr(table, write)(notes((1, "a")))
    with pytest.raises(PySparkException, match="stopped"):
        getattr(table, write)(
            notes((2, "b")).withColumn("text", raise_error("stopped").cast("string"))
        )
    assert_table_rows(table, [(1, "a")])
    metadata = get_table_metadata(lake, "notes")
    assert (metadata["comment"], metadata["quality"], metadata["primary_key"]) == (
        NOTES.comment,
        "gold",
        "id",
    )


def test_replace_overwrites_snapshot_without_affecting_existing_readers(lake, notes):
    table = SnapshotTable(lake, NOTES)
    original_df = table.replace(notes((1, "a")))
    table.replace(notes((2, "b")))
    assert_table_rows(table, [(2, "b")])
    assert (
        collect_sorted_tuples(original_df)
        == collect_sorted_tuples(table.read(as_of=0))
        == [(1, "a")]
    )


def test_partitioned_table_supports_pruning_and_empty_snapshots(lake, notes):
    table = SnapshotTable(lake, TableSpec("notes", "By id.", partition_by=("id",)))
    table.replace(notes((1, "a"), (2, "b")))
    assert_table_rows(table, [(1, "a"), (2, "b")])
    assert "PartitionFilters" in physical_plan(table.read().filter("id = 2"))
    table.replace(notes())
    assert_table_rows(table, [])


def test_append_is_idempotent_per_batch(lake, notes):
    table = AppendOnlyTable(lake, NOTES)
    table.append(notes((1, "a")), 1)
    table.append(notes((2, "b")), 2)
    assert collect_sorted_tuples(table.append(notes((2, "replayed")), 2)) == [(2, "b")]
    assert_table_rows(table, [(1, "a"), (2, "b")])


def test_backlog_tracks_unprocessed_source_rows(lake, notes):
    source = AppendOnlyTable(lake, NOTES)
    target = SnapshotTable(lake, TableSpec("copy", "A copy."))
    source.append(notes((1, "a")))
    first_backlog = target.backlog(source)
    source.append(notes((2, "arrived meanwhile")))
    assert collect_sorted_tuples(first_backlog.old_rows()) == []
    assert collect_sorted_tuples(
        target.replace(first_backlog.all_rows(), covers=[first_backlog])
    ) == [(1, "a")]

    second_backlog = target.backlog(source)
    assert (
        collect_sorted_tuples(second_backlog.old_rows()),
        collect_sorted_tuples(second_backlog.new_rows()),
    ) == ([(1, "a")], [(2, "arrived meanwhile")])
    target.replace(second_backlog.all_rows(), covers=[second_backlog])
    assert not target.backlog(source)


@pytest.mark.parametrize("compact_after", [2, 32])
def test_upserts_appear_in_table_and_change_feed(lake, notes, writes, compact_after):
    table = KeyedTable(lake, NOTES, compact_after)
    table.publish(notes((1, "a"), (2, "b"), (3, "c")))
    table.upsert(writes((1, None, False), (2, None, True), (9, None, True)))
    table.upsert(writes((2, "back", False), (3, "c", False)))
    table.publish(notes((1, None), (2, "back"), (4, "d")))
    assert_table_rows(table, [(1, None), (2, "back"), (4, "d")])
    assert collect_sorted_tuples(table.changes_after(0)) == [
        (1, 1, "update_postimage", None),
        (1, 1, "update_preimage", "a"),
        (2, 1, "delete", "b"),
        (2, 2, "insert", "back"),
        (3, 3, "delete", "c"),
        (4, 3, "insert", "d"),
    ]
    assert (
        table.changes_after(-1)
        .filter("commit_version = 0 AND change_type = 'insert'")
        .count()
        == 3
    )
    assert table.changes_after(3).isEmpty()
    latest_writes_df = lake.spark.table(f"{table.name}_writes").filter(
        "commit_version = 3"
    )
    assert collect_sorted_tuples(latest_writes_df) == [
        (3, None, True, 3),
        (4, "d", False, 3),
    ]


def test_primary_key_violations_are_not_committed(lake, notes):
    table = KeyedTable(lake, NOTES)
    with pytest.raises(PrimaryKeyError):
        table.publish(notes((1, "a"), (1, "b")))
    with pytest.raises(LookupError):
        table.read()
    table.publish(notes((1, "a")))
    with pytest.raises(PrimaryKeyError):
        table.upsert(notes((None, "b")), validate=True)
    assert_table_rows(table, [(1, "a")])


def test_existing_table_can_be_registered_in_new_namespace(spark, lake, notes):
    AppendOnlyTable(lake, NOTES).append(notes((1, "a")))
    reopened_lake = Lake(spark, f"spark_catalog.{lake.namespace}_again", lake.folder)
    AppendOnlyTable(reopened_lake, NOTES).register()
    reopened_lake.use()
    try:
        assert collect_sorted_tuples(spark.sql("SELECT ID, Text FROM notes")) == [
            (1, "a")
        ]
    finally:
        spark.sql("USE default")


def test_namespace_rejects_sql_injection(spark, tmp_path):
    with pytest.raises(ValueError, match="namespace"):
        Lake(spark, "a; SELECT 1", str(tmp_path))


def test_namespace_is_bound_to_one_location(spark, notes, tmp_path):
    table = KeyedTable(Lake(spark, "taken", f"{tmp_path}/it's a lake/"), NOTES)
    table.publish(notes((1, "a")))
    assert_table_rows(table, [(1, "a")])
    with pytest.raises(ValueError, match="belongs to"):
        Lake(spark, "taken", str(tmp_path / "another"))


def test_pinned_value_is_not_overwritten(lake):
    assert (
        lake.pinned("slices", lambda: [1]) == lake.pinned("slices", lambda: [2]) == [1]
    )


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_shared_dir_defaults_to_warehouse_subdirectory():
    context_stub = SimpleNamespace(getCheckpointDir=lambda: None)
    spark_stub = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///warehouse/"},
        sparkContext=context_stub,
    )
    assert get_shared_dir(spark_stub) == "hdfs:///warehouse/scratch"
