"""Crash-safe, versioned Parquet tables.

Each write goes to a new versioned directory, which becomes visible only once its commit file exists. Readers
therefore see only complete versions, a replayed micro-batch skips the version it already committed, and nothing
is ever overwritten or deleted. A table supports one writer at a time.
"""

from __future__ import annotations

import logging
import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reviewlake.operators.changes import VERSION
from reviewlake.session import COMPRESSION, create_empty_df
from reviewlake.sources.lake import Lake, quote_sql_string

# A commit holds either a full snapshot of the table or the incremental batch for one version.
SNAPSHOT = "whole"
BATCH = "delivery"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSpec:
    """Catalog metadata and storage options for a table.

    Only a `SnapshotTable` can be partitioned. An `internal` table holds job state and is not registered in the catalog.
    The rows of a `wide` table are far larger than their keys, so a second scan costs less than shuffling them.
    """

    name: str
    comment: str
    quality: str | None = None
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    internal: bool = False
    wide: bool = False

    def metadata_sql(self) -> str:
        """Return the DDL clauses for the table's comment, quality tier and primary key."""
        properties = {"quality": self.quality, "primary_key": ",".join(self.key)}
        pairs = ", ".join(
            f"{name} = {quote_sql_string(value)}"
            for name, value in properties.items()
            if value
        )
        return f"COMMENT {quote_sql_string(self.comment)}" + (
            f" TBLPROPERTIES ({pairs})" if pairs else ""
        )


class Table:
    """A named set of Parquet files in a lake."""

    def __init__(self, lake: Lake, spec: TableSpec):
        self.lake = lake
        self.spec = spec
        self.key = list(spec.key)
        self.name = f"{lake.namespace}.{spec.name}"
        self.folder = lake.path(spec.name)

    def create(
        self, schema: StructType, location: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an external catalog table over the files in `location`, unless the table already exists."""
        partitioning = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.lake.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toNullable().toDDL()}) USING parquet "
            f"{partitioning} LOCATION {quote_sql_string(location)} {self.spec.metadata_sql()}"
        )

    def create_view(self, query: str) -> None:
        """Create or replace a view of `query` under this table's name."""
        self.lake.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} {self.spec.metadata_sql()} AS {query}"
        )


class Commit(NamedTuple):
    """One committed data directory of a table."""

    version: int
    kind: str
    name: str


class VersionedTable(Table, ABC):
    """A table stored as versioned directories, with snapshot isolation: later writes never affect an earlier read."""

    def __init__(self, lake: Lake, spec: TableSpec):
        super().__init__(lake, spec)
        self._receipts = f"{self.folder}/_published"
        self._registered: list[Commit] = []

    def version(self) -> int:
        """Return the latest version, or -1 before the first write."""
        return max((commit.version for commit in self._parts()), default=-1)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() >= 0

    def read(self, as_of: float = math.inf) -> DataFrame:
        """Read the table at version `as_of`, which defaults to the latest."""
        commits = self._written_parts()
        visible = [commit for commit in commits if commit.version <= as_of]
        return (
            self._combine(visible)
            if visible
            else create_empty_df(self.lake.spark, self._combine(commits[:1]).schema)
        )

    def before(self, version: int, like: DataFrame) -> DataFrame:
        """Read the table as it was before `version`, with the columns of `like`. Empty if no earlier commit exists."""
        visible = [commit for commit in self._parts() if commit.version < version]
        return (
            self._combine(visible).select(like.columns)
            if visible
            else create_empty_df(like.sparkSession, like.schema)
        )

    def backlog(self, source: IncrementalTable) -> Backlog:
        """Return the versions of `source` after this table's last committed offset for it."""
        return Backlog(
            source, self._covered().get(source.spec.name, -1), source.version()
        )

    def register(self) -> None:
        """Point the catalog at the latest version. Storage is the source of truth, so a new catalog can be synced."""
        if not self.spec.internal and (commits := self._parts()) != self._registered:
            self._register(commits)
            self._registered = commits

    @abstractmethod
    def _combine(self, commits: list[Commit]) -> DataFrame:
        """Return the table contents that result from `commits`."""

    @abstractmethod
    def _register(self, commits: list[Commit]) -> None:
        """Update the catalog to expose the rows that `_combine` returns."""

    def _parts(self) -> list[Commit]:
        parsed_names = (
            (name, *name.split("-")) for name in self.lake.files.names(self._receipts)
        )
        return sorted(
            Commit(int(version), kind, name) for name, version, kind, _ in parsed_names
        )

    def _written_parts(self) -> list[Commit]:
        if commits := self._parts():
            return commits
        raise LookupError(f"{self.name} has not been written yet.")

    def _path(self, commit: Commit) -> str:
        return f"{self.folder}/{commit.name}"

    def _or_next(self, version: int | None) -> int:
        return self.version() + 1 if version is None else version

    def _covered(self) -> dict[str, int]:
        commits = self._parts()
        return (
            self.lake.files.read(self._receipts, commits[-1].name)["covers"]
            if commits
            else {}
        )

    def _schema(self, commit: Commit) -> StructType:
        return StructType.fromJson(
            self.lake.files.read(self._receipts, commit.name)["schema"]
        )

    def _scan(
        self, commits: list[Commit], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self._schema(commits[-1])
        df = self.lake.spark.read.schema(schema).parquet(*map(self._path, commits))
        return df.select(schema.names) if self.spec.partition_by else df

    def _write(
        self,
        df: DataFrame,
        version: int,
        kind: str,
        source_offsets: dict[str, int],
        validator: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Write, validate and commit `df`, unless this version and kind already exist. Return the stored rows."""
        if existing := [
            commit
            for commit in self._parts()
            if (commit.version, commit.kind) == (version, kind)
        ]:
            return self._scan(existing)
        commit = Commit(version, kind, f"{version:010d}-{kind}-{uuid.uuid4().hex[:8]}")
        df.write.parquet(
            self._path(commit),
            partitionBy=list(self.spec.partition_by),
            compression=COMPRESSION,
        )
        stored_df = self._scan([commit], df.schema)
        if self.spec.partition_by and stored_df.isEmpty():
            # An empty partitioned write produces no files, so SQL readers would have no schema to infer.
            create_empty_df(df.sparkSession, df.schema).write.parquet(
                self._path(commit), mode="append"
            )
        if validator:
            validator(stored_df)
        self.lake.files.write(
            self._receipts,
            commit.name,
            {"schema": df.schema.jsonValue(), "covers": source_offsets},
        )
        _log.info("Published %s of %s.", commit.name, self.name)
        self.register()
        return stored_df


class SnapshotTable(VersionedTable):
    """A table whose entire contents are replaced atomically, like a materialized view."""

    def replace(self, df: DataFrame, covers: Sequence[Backlog] = ()) -> DataFrame:
        """Commit `df` as a new snapshot and return the stored rows."""
        return self._write(df, self.version() + 1, SNAPSHOT, get_source_offsets(covers))

    def _combine(self, commits: list[Commit]) -> DataFrame:
        return self._scan(commits[-1:])

    def _register(self, commits: list[Commit]) -> None:
        location = self._path(commits[-1])
        if self.spec.partition_by:
            # A catalog table would have to be updated one partition at a time; a view is replaced atomically.
            self.create_view(f"SELECT * FROM parquet.`{location}`")
            return
        self.create(self._schema(commits[-1]), location)
        if len(commits) > 1:
            self.lake.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {quote_sql_string(location)}"
            )


class IncrementalTable(VersionedTable):
    """A table that exposes the changes in each version, so that downstream tables can consume it incrementally."""

    @abstractmethod
    def added(self, after: int, until: float = math.inf) -> DataFrame:
        """Read the changes in the version range (`after`, `until`]."""

    def _deliveries(self, after: int, until: float) -> list[Commit]:
        return [
            commit
            for commit in self._parts()
            if commit.kind == BATCH and after < commit.version <= until
        ]

    def _list_deliveries(self, commits: list[Commit], target: Table) -> None:
        """Register each batch that may be missing from the catalog as a `commit_version` partition of `target`."""
        unregistered = [
            commit
            for commit in commits[len(self._registered) :]
            if commit.kind == BATCH
        ]
        if not unregistered:
            return
        fields = [
            field for field in self._schema(unregistered[-1]) if field.name != VERSION
        ]
        target.create(StructType(fields).add(VERSION, "long"), self.folder, [VERSION])
        partitions = (
            f"PARTITION ({VERSION} = {commit.version}) LOCATION {quote_sql_string(self._path(commit))}"
            for commit in unregistered
        )
        self.lake.spark.sql(
            f"ALTER TABLE {target.name} ADD IF NOT EXISTS {' '.join(partitions)}"
        )


@dataclass(frozen=True)
class Backlog:
    """The versions of `source` that a downstream table has not processed yet; falsy if there are none.

    Pass the backlog in `covers` to the write that processes it. The new offset is stored in that write's
    commit file, so the rows and the offset are committed atomically.
    """

    source: IncrementalTable
    after: int
    until: int

    def __bool__(self) -> bool:
        return self.after < self.until

    def is_everything(self) -> bool:
        """Return whether this is the initial load, with no source version processed yet."""
        return self.after < 0

    def old_rows(self) -> DataFrame:
        """Read the source as of the last processed version."""
        return self.source.read(self.after)

    def new_rows(self) -> DataFrame:
        """Read the unprocessed changes."""
        return self.source.added(self.after, self.until)

    def all_rows(self) -> DataFrame:
        """Read the source as of the end of the backlog."""
        return self.source.read(self.until)


def get_source_offsets(covers: Sequence[Backlog]) -> dict[str, int]:
    """Map each source table's name to the last version that a write has processed."""
    return {backlog.source.spec.name: backlog.until for backlog in covers}


class AppendOnlyTable(IncrementalTable):
    """An append-only table that commits each batch version once. In SQL, the version is exposed as `commit_version`."""

    def append(
        self, df: DataFrame, version: int | None = None, covers: Sequence[Backlog] = ()
    ) -> DataFrame:
        """Append a batch and return its stored rows."""
        return self._write(
            df,
            self._or_next(version),
            BATCH,
            self._covered() | get_source_offsets(covers),
        )

    def added(self, after: int, until: float = math.inf) -> DataFrame:
        """Read the rows appended in the version range (`after`, `until`]."""
        commits = self._deliveries(after, until)
        return self._scan(commits) if commits else self.read(as_of=-1)

    def _combine(self, commits: list[Commit]) -> DataFrame:
        return self._scan(commits)

    def _register(self, commits: list[Commit]) -> None:
        self._list_deliveries(commits, self)
