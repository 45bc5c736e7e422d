"""Read a directory of WARC archives, with one task per file or group of small files."""

import logging
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from reviewlake.llm.warc.salvage import scan_archive

logger = logging.getLogger(__name__)

_BATCH_BYTES = 8 * 2**20
_ROW_OVERHEAD_BYTES = 1024

_COLUMN_TO_HEADER = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
}
_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
    }
    | dict.fromkeys(_COLUMN_TO_HEADER, pa.string())
    | {"fields": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
)


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    max_loaded_bytes: int = 64 * 2**20,
    max_record_bytes: int = 2**30
) -> DataFrame:
    """Read all files under `path`, returning one row per valid record and one per quarantined byte range (gap).

    Every row has an `archive`, `offset` and `length`. Gaps add only a `problem` and are also logged by the
    task. Records have a null `problem`, header `fields` keyed by lowercase name, and a `payload`. Four headers are
    also exposed as `record_type`, `record_id`, `target_uri` and `refers_to`. Empty files produce no rows.

    Spark loads files up to `max_loaded_bytes` directly. Larger files are streamed and must be on
    a file system that Arrow can open. Gzip members may be any size, but a record must fit in a single
    row, so records larger than `max_record_bytes` are reported as gaps.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    is_small = col("length") <= max_loaded_bytes
    files_df = (
        files_df.where(is_small)
        .select("path", "content")
        .unionByName(files_df.where(~is_small).select("path"), True)
    )
    return files_df.mapInArrow(
        partial(_read_files, max_record_bytes=max_record_bytes),
        from_arrow_schema(_SCHEMA),
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            with (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else _open_input_file(path)
            ) as source:
                yield from _to_record_batches(_rows(path, source, max_record_bytes))


def _open_input_file(path: str) -> pa.NativeFile:
    filesystem, file_path = fs.FileSystem.from_uri(quote(path, ":/@"))
    return filesystem.open_input_file(file_path)


def _rows(path: str, source: pa.NativeFile, max_record_bytes: int) -> Iterator[dict]:
    for start, end, record, problem in scan_archive(source, max_record_bytes):
        base_row = {
            "archive": path,
            "offset": start,
            "length": end - start,
            "problem": problem,
        }
        if record is None:
            logger.warning(
                "Quarantined bytes %d to %d of %s: %s", start, end, path, problem
            )
            yield base_row
        else:
            header_values = {
                column: record.fields.get(header)
                for column, header in _COLUMN_TO_HEADER.items()
            }
            yield base_row | header_values | {
                "fields": record.fields,
                "payload": record.payload,
            }


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _ROW_OVERHEAD_BYTES + len(row.get("payload", b""))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _SCHEMA)
