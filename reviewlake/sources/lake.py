"""A target namespace: a catalog database and the directory that holds its tables and checkpoints."""

import re
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import SparkSession

from reviewlake.gateway import FileSystem
from reviewlake.session import new_scratch_path


class Lake:
    """A job's output location. Rerunning a job against the same lake resumes where it stopped."""

    def __init__(self, spark: SparkSession, namespace: str, folder: str):
        """`namespace` is `database` or `catalog.database`; `folder` is any path that Hadoop can write to."""
        if not re.fullmatch(r"\w+(\.\w+)?", namespace, re.ASCII):
            raise ValueError(f"{namespace!r} is not a namespace name.")
        self.spark = spark
        self.namespace = namespace
        self.files = FileSystem(spark, folder)
        self.folder = self.files.qualified(folder)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {quote_sql_string(self.folder)}"
        )
        location = spark.catalog.getDatabase(namespace).locationUri
        if unquote(self.files.qualified(location)) != unquote(self.folder):
            raise ValueError(
                f"The namespace {namespace} belongs to the folder {location}."
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lake in the cluster's shared directory. Its files are removed when the application ends."""
        lake = cls(
            spark, f"reviewlake_{uuid.uuid4().hex[:12]}", new_scratch_path(spark)
        )
        lake.files.remove_at_exit(lake.folder)
        return lake

    def use(self) -> None:
        """Make this lake the current database, so that SQL can use unqualified table names."""
        self.spark.sql(f"USE {self.namespace}")

    def path(self, *parts: str) -> str:
        """Return a path inside the lake."""
        return "/".join((self.folder, *parts))

    def dated_folder(self, *parent: str) -> str:
        """Return a unique, timestamped directory for one run's output. Sibling directories sort chronologically."""
        return self.path(
            *parent, f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return self.path("checkpoints", job_name)

    def pinned(self, name: str, default_factory: Callable[[], Any]) -> Any:
        """Return a persisted JSON setting, created by `default_factory` on first use and immutable afterwards."""
        settings_dir = self.path("settings")
        if name not in self.files.names(settings_dir):
            self.files.write(settings_dir, name, default_factory())
        return self.files.read(settings_dir, name)


def quote_sql_string(text: str) -> str:
    """Quote `text` as a SQL string literal, for DDL clauses that do not accept parameter markers."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
