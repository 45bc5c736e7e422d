"""A stored table with a primary key, upserts, deletes and a change feed."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, lit

from reviewlake.operators.changes import (
    FINGERPRINT,
    IS_DELETE,
    VERSION,
    apply_writes,
    build_change_feed,
    latest_writes_per_key,
    row_fingerprint,
    diff_to_writes,
)
from reviewlake.operators.keys import validate_primary_key
from reviewlake.operators.ordered import top_n_per_key
from reviewlake.operators.sieve import split_by_shared_key_bitmap
from reviewlake.operators.sizes import is_small
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import (
    BATCH,
    SNAPSHOT,
    Backlog,
    IncrementalTable,
    Commit,
    Table,
    TableSpec,
    get_source_offsets,
)

ScanFilter = Callable[[DataFrame], DataFrame]


class KeyedTable(IncrementalTable):
    """A merge-on-read table: reads combine the latest snapshot with the deltas written since.

    The cost of an upsert depends only on its own rows. After `compact_after` upserts a new snapshot is
    written, which keeps the merge small. The deltas are retained and serve as the table's change feed.
    """

    def __init__(self, lake: Lake, spec: TableSpec, compact_after: int = 32):
        super().__init__(lake, spec)
        self.compact_after = compact_after

    def publish(self, df: DataFrame, covers: Sequence[Backlog] = ()) -> DataFrame:
        """Replace the table's contents with `df`, rejecting null or duplicate keys, and return the result.

        For an existing table only the differences are written, so that they appear in its change feed.
        """
        if not self.exists():
            return self._write(
                df, 0, SNAPSHOT, get_source_offsets(covers), self._require_key
            )
        # A duplicate key never matches the stored row count, so all its rows become writes and fail validation.
        counted_df = df.withColumn(
            "_copies", count("*").over(Window.partitionBy(*self.key))
        )
        stored_count = lit(1).cast("long")
        fingerprint = row_fingerprint(counted_df, self.key)
        stored_df = self.read_narrowed(
            lambda scan: scan.withColumn("_copies", stored_count).withColumn(
                FINGERPRINT, fingerprint
            )
        )
        self.upsert(
            diff_to_writes(stored_df, counted_df, self.key).drop("_copies"),
            covers=covers,
            validate=True,
        )
        return self.read()

    def read_narrowed(self, scan_filter: ScanFilter) -> DataFrame:
        """Like `scan_filter(self.read())`, but with the filter pushed down to the scan, before any shuffle.

        `scan_filter` may add compact substitutes for wide columns, or replace the key with an encoded form.
        Intended for joins on the key: large deltas are merged in the join's shuffle and scanned only once.
        """
        snapshot, deltas = _split_snapshot_and_deltas(self._written_parts())
        if not snapshot or not deltas or is_small(self._scan(deltas)):
            return self._combine(snapshot + deltas, scan_filter)
        writes = scan_filter(self._as_writes(snapshot, deltas)).repartition(*self.key)
        # Partition the ranking by the key alone, so that the join can also reuse the sort.
        return _drop_tombstones(top_n_per_key(writes, self.key, [desc(VERSION)], 1))

    def read_covering(self, keys: DataFrame) -> DataFrame:
        """Read the rows matching `keys`, and possibly others. Merges only those keys, scanning each commit once."""
        snapshot, deltas = _split_snapshot_and_deltas(self._written_parts())
        if len(snapshot + deltas) == 1:
            return self._combine(snapshot + deltas)
        return _drop_tombstones(
            latest_writes_per_key(
                self._as_writes(snapshot, deltas).join(keys, self.key, "semi"), self.key
            )
        )

    def upsert(
        self,
        writes: DataFrame,
        version: int | None = None,
        covers: Sequence[Backlog] = (),
        validate: bool = False,
    ) -> DataFrame:
        """Apply one write per key and return the stored writes. `validate` enables the primary key check.

        A write replaces the key's entire row, or deletes it if an `is_delete` column is true.
        """
        version = self._or_next(version)
        validator = self._require_key if validate else None
        stored_df = self._write(
            _to_versioned_writes(writes, version),
            version,
            BATCH,
            self._covered() | get_source_offsets(covers),
            validator,
        )
        _, deltas = _split_snapshot_and_deltas(self._parts())
        if len(deltas) >= self.compact_after:
            self.compact()
        return stored_df.select(writes.columns)

    def compact(self) -> None:
        """Merge the pending deltas into a new snapshot."""
        self._write(self.read(), self.version(), SNAPSHOT, self._covered())

    def writes_after(self, after: int, until: float = math.inf) -> DataFrame:
        """Read all upserts and deletes in the version range (`after`, `until`]."""
        commits = self._deliveries(after, until)
        writes = (
            self._scan(commits)
            if commits
            else _to_versioned_writes(self.read(as_of=-1), after)
        )
        first_commit = self._written_parts()[0]
        if first_commit.kind == SNAPSHOT and after < first_commit.version <= until:
            return _to_versioned_writes(
                self._scan([first_commit]), first_commit.version
            ).unionByName(writes)
        return writes

    def added(self, after: int, until: float = math.inf) -> DataFrame:
        """Read the latest write for each key in the version range (`after`, `until`]."""
        writes = self.writes_after(after, until)
        versions = {
            commit.version
            for commit in self._parts()
            if after < commit.version <= until
        }
        return latest_writes_per_key(writes, self.key) if len(versions) > 1 else writes

    def changes_after(self, version: int) -> DataFrame:
        """Read the change feed for all versions after `version`, with the pre- and post-image of each update."""
        return build_change_feed(
            self.read(as_of=version),
            self.writes_after(version),
            self.key,
            may_repeat=False,
        )

    def _require_key(self, df: DataFrame) -> None:
        validate_primary_key(df, self.key, self.spec.name)

    def _as_writes(self, snapshot: list[Commit], deltas: list[Commit]) -> DataFrame:
        """Union the deltas with the snapshot, treating its rows as writes at the snapshot's version."""
        if not snapshot:
            return self._scan(deltas)
        snapshot_writes = _to_versioned_writes(
            self._scan(snapshot), snapshot[0].version
        )
        return snapshot_writes.union(self._scan(deltas).select(snapshot_writes.columns))

    def _combine(
        self, commits: list[Commit], scan_filter: ScanFilter = lambda df: df
    ) -> DataFrame:
        snapshot, deltas = _split_snapshot_and_deltas(commits)
        if not deltas:
            return scan_filter(self._scan(snapshot))
        writes = scan_filter(self._scan(deltas))
        # Each key has at most one write per version, so there is no skew, and a join on the key can reuse this shuffle.
        latest_writes = (
            writes
            if len(deltas) == 1
            else latest_writes_per_key(writes.repartition(*self.key), self.key)
        )
        if not snapshot:
            return latest_writes.filter(~col(IS_DELETE)).drop(VERSION, IS_DELETE)
        snapshot_df = scan_filter(self._scan(snapshot))
        if not self.spec.wide or is_small(writes):
            return apply_writes(snapshot_df, latest_writes, self.key)
        candidate_df, unchanged_df = split_by_shared_key_bitmap(
            snapshot_df, latest_writes.select(self.key), self.key
        )
        return unchanged_df.unionByName(
            apply_writes(candidate_df, latest_writes, self.key)
        )

    def _register(self, commits: list[Commit]) -> None:
        """Register the write log as the table `<name>_writes`, and the table itself as a merge-on-read view."""
        write_log = Table(
            self.lake,
            TableSpec(
                f"{self.spec.name}_writes",
                f"The upserts and deletes of {self.spec.name}.",
            ),
        )
        self._list_deliveries(commits, write_log)

        snapshot, deltas = _split_snapshot_and_deltas(commits)
        key = ", ".join(self.key)
        columns = ", ".join(
            name
            for name in self._schema(commits[-1]).names
            if name not in (VERSION, IS_DELETE)
        )
        selects = [
            f"SELECT {columns} FROM parquet.`{self._path(commit)}`"
            for commit in snapshot
        ]
        if deltas:
            writes_sql = f"{write_log.name} WHERE {VERSION} BETWEEN {deltas[0].version} AND {deltas[-1].version}"
            rank_sql = f"row_number() OVER (PARTITION BY {key} ORDER BY {VERSION} DESC) AS _age"
            selects = [
                f"{select} ANTI JOIN (SELECT {key} FROM {writes_sql}) USING ({key})"
                for select in selects
            ]
            selects.append(
                f"SELECT {columns} FROM (SELECT *, {rank_sql} FROM {writes_sql}) WHERE _age = 1 AND NOT {IS_DELETE}"
            )
        self.create_view(" UNION ALL ".join(selects))


def _to_versioned_writes(df: DataFrame, version: int) -> DataFrame:
    """Convert rows to writes by adding the commit version and a delete flag that defaults to false."""
    is_delete = col(IS_DELETE) if IS_DELETE in df.columns else lit(False)
    return df.withColumns({IS_DELETE: is_delete, VERSION: lit(version).cast("long")})


def _drop_tombstones(latest_writes: DataFrame) -> DataFrame:
    """Convert the latest write per key to table rows by dropping deletes and the write metadata columns."""
    return latest_writes.filter(~col(IS_DELETE)).drop(VERSION, IS_DELETE)


def _split_snapshot_and_deltas(
    commits: list[Commit],
) -> tuple[list[Commit], list[Commit]]:
    """Split a table's commits into the latest snapshot, if any, and the deltas written since."""
    snapshot = [commit for commit in commits if commit.kind == SNAPSHOT][-1:]
    return snapshot, [
        commit
        for commit in commits
        if not snapshot or commit.version > snapshot[0].version
    ]
