"""Helpers for features only available through the Py4J gateway: size estimates, JVM memory and Hadoop file systems."""

import json
import uuid
from contextlib import suppress
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession

# Spark reports at least this many bytes for an input of unknown size.
UNKNOWN_SIZE = 2**62


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of `df` without triggering a Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate that the optimizer uses to decide whether to broadcast `df`."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return `spark.sql.autoBroadcastJoinThreshold` in bytes; it is negative where broadcasting is switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return a completed job's metrics, or an empty dict if Spark pruned the metrics node due to empty input."""
    return observation.get if observation._jo.getRow().size() else {}


def release_jvm_memory(spark: SparkSession) -> None:
    """Ask the driver JVM to release unused heap and native memory to the OS."""
    jvm = spark._jvm
    jvm.java.lang.System.gc()
    # Py4J cannot access the MBean server's implementation class, so call it through its interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    invoke_args = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    invoke_args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args[1] = "systemTrimNativeHeap"
    # Not every JVM supports this command.
    with suppress(Py4JJavaError):
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            invoke_args,
        )


class FileSystem:
    """Wrapper for the Hadoop file system of `folder`, mainly for small JSON files. Spark itself writes the tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._files.exists(self._path(path))

    def remove_at_exit(self, folder: str) -> None:
        """Mark a directory created by this application for deletion on exit."""
        self._files.deleteOnExit(self._path(folder))

    def names(self, folder: str) -> list[str]:
        """List the JSON file names in `folder` without extensions. Return an empty list if it does not exist."""
        statuses = self._files.globStatus(self._path(f"{folder}/*.json")) or []
        return sorted(
            status.getPath().getName().removesuffix(".json") for status in statuses
        )

    def write(self, folder: str, name: str, value: Any) -> None:
        """Atomically write `value` to a new JSON file."""
        temp_path = self._path(f"{folder}/{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path(f"{folder}/{name}.json")):
            raise OSError(f"Could not write {name}.json in {folder}.")

    def read(self, folder: str, name: str) -> Any:
        """Read and deserialize a JSON file."""
        stream = self._files.open(self._path(f"{folder}/{name}.json"))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
