"""Exact deduplication using an extendible hash index on shared storage, built with DataFrame functions only.

1. Aggregate narrow (hash, load) rows to measure how text bytes are distributed over the hash space.
2. Double the directory and split each overflowing bucket on the next leading bit until all buckets fit.
3. Assign each bucket's key range to one task, which compares the bytes of texts with equal hashes, chains
   any collisions, and writes the bucket's index file.
4. Look up each document in the index: by hash alone if the hash has a single distinct text, and by its
   bytes if there is a collision chain.

Splitting cannot fix a bucket skewed by duplicates of a single hash. These heavy keys are pre-aggregated
map-side, also by comparing bytes, so the bucket's task receives one row per distinct text.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    length,
    lit,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from reviewlake.gateway import FileSystem
from reviewlake.llm.dedup.survivors import deduplicate_survivors
from reviewlake.llm.frames import (
    ROW_COL,
    column,
    nested_literal,
    pack_columns,
    row_key,
    text_or_empty,
    unpack_columns,
)
from reviewlake.operators.sizes import get_shuffle_parallelism
from reviewlake.operators.skew import skew_join
from reviewlake.session import materialize

BUCKET_BYTES = 64 * 2**20

# Above this many full buckets, bucket capacity grows instead. This bounds the directory size and heavy key count.
_MAX_FULL_BUCKETS = 2**17
# Extra hash prefix bits in the load histogram, beyond what evenly loaded buckets would need.
_SPARE_BITS = 3
_HEAVY_KEY_BUCKET_FRACTION = 0.25
_ENTRY_BYTES = 64

Hasher = Callable[[Column], Column]


@dataclass(frozen=True)
class HashDirectory:
    """Maps the leading `depth` bits of a hash to a bucket. A bucket with a lower local depth spans several slots."""

    depth: int
    slots: list[int]

    @classmethod
    def grown(cls, prefix_loads: Sequence[int], capacity: float) -> Self:
        """Double the directory until no bucket exceeds `capacity`, given one load per maximum-depth prefix."""
        max_depth = len(prefix_loads).bit_length() - 1
        cumulative_loads = [0, *accumulate(prefix_loads)]

        def exceeds_capacity(prefix: int, local_depth: int) -> bool:
            shift = max_depth - local_depth
            return (
                cumulative_loads[(prefix + 1) << shift]
                - cumulative_loads[prefix << shift]
                > capacity
            )

        depth, slots = 0, [(0, 0)]
        while depth < max_depth and (
            overflowing := {bucket for bucket in slots if exceeds_capacity(*bucket)}
        ):
            depth += 1
            doubled = (bucket for bucket in slots for _ in range(2))
            slots = [
                (slot, depth) if bucket in overflowing else bucket
                for slot, bucket in enumerate(doubled)
            ]
        bucket_ids = {
            bucket: bucket_id for bucket_id, bucket in enumerate(dict.fromkeys(slots))
        }
        return cls(depth, [bucket_ids[bucket] for bucket in slots])

    @property
    def bucket_count(self) -> int:
        """The number of buckets, which are numbered from 0 in key order."""
        return self.slots[-1] + 1

    def bucket_of(self, key: Column) -> Column:
        """Look up the bucket of a 64-bit hash."""
        return nested_literal(self.slots, "array<int>")[_hash_prefix(key, self.depth)]


@dataclass(frozen=True)
class HashIndex:
    """A hash directory and its materialized entries, one per distinct text.

    Each entry has `bucket`, `hash`, `link` (its position in the hash's collision chain), `keep_id` and
    `group_size`. `bytes` is populated only for entries in a chain of two or more.
    """

    directory: HashDirectory
    entries: DataFrame

    def save(self, folder: str) -> None:
        """Write the index to a new folder: `entries` as Parquet, and then `directory.json`."""
        self.entries.write.parquet(f"{folder}/entries", mode="errorifexists")
        FileSystem(self.entries.sparkSession, folder).write(
            folder, "directory", vars(self.directory)
        )


def find_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    bucket_bytes: int = BUCKET_BYTES,
    hasher: Hasher = xxhash64,
    index_folder: str | None = None,
) -> DataFrame:
    """Group documents with byte-identical text. The result does not depend on the 64-bit `hasher`.

    Returns every row without the text column, adding `keep_id` (the group's largest id), `group_size` and
    `kept`. These overwrite existing columns of the same names. Null text is treated as empty. Duplicate rows
    are each counted and get the same result. A null id is kept only if its group has no other id. If
    `index_folder` is set, the index is also saved there.
    """
    text_bytes = text_or_empty(text_col).cast("binary")
    rows = pack_columns(
        docs,
        [text_col],
        id=column(id_col),
        bytes=text_bytes,
        hash=hasher(text_bytes).cast("long"),
    )
    keys = materialize(
        rows.select(
            ROW_COL,
            "id",
            "hash",
            (length("bytes").cast("long") + _ENTRY_BYTES).alias("load"),
        )
    )
    index = _build_index(rows, keys, bucket_bytes)
    if index_folder:
        index.save(index_folder)

    result_cols = ["keep_id", "group_size"]
    matched = skew_join(
        keys,
        index.entries.filter(col("bytes").isNull()).select("hash", *result_cols),
        "hash",
    )
    matched = matched.select(ROW_COL, "id", *result_cols)
    collisions = index.entries.filter(col("bytes").isNotNull()).select(
        "hash", "bytes", *result_cols
    )
    if not collisions.isEmpty():
        matched = matched.union(
            skew_join(rows, materialize(collisions), ["hash", "bytes"]).select(
                matched.columns
            )
        )
    return unpack_columns(
        matched,
        keep_id=matched.keep_id,
        group_size=matched.group_size,
        kept=matched.id.eqNullSafe(matched.keep_id),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep exactly one row per distinct text, choosing the largest id and preserving all columns."""
    keyed = docs.select(
        row_key(id_col, text_col).alias("key"), column(text_col).alias("text")
    )
    return deduplicate_survivors(
        docs,
        find_duplicates(keyed, "key").filter("kept").select("key"),
        id_col,
        text_col,
    )


def _build_index(rows: DataFrame, keys: DataFrame, bucket_bytes: int) -> HashIndex:
    hash_stats = materialize(
        keys.groupBy("hash").agg(
            F.sum("load").alias("load"), F.max("load").alias("once")
        )
    )
    total_bytes = hash_stats.agg(F.sum("load")).first()[0] or 1
    full_buckets = min(
        max(
            math.ceil(total_bytes / bucket_bytes),
            get_shuffle_parallelism(rows.sparkSession),
        ),
        _MAX_FULL_BUCKETS,
    )
    capacity = total_bytes / full_buckets

    is_heavy = col("load") - col("once") > capacity * _HEAVY_KEY_BUCKET_FRACTION
    depth = full_buckets.bit_length() + _SPARE_BITS
    shuffle_bytes = F.sum(when(is_heavy, col("once")).otherwise(col("load")))
    prefix_loads = dict(
        hash_stats.groupBy(_hash_prefix(col("hash"), depth))
        .agg(shuffle_bytes)
        .collect()
    )
    directory = HashDirectory.grown(
        [prefix_loads.get(prefix, 0) for prefix in range(2**depth)], capacity
    )

    # Each heavy key exceeds a fixed bucket fraction, so there are fewer than _MAX_FULL_BUCKETS / _HEAVY_KEY_BUCKET_FRACTION.
    heavy_keys = broadcast(hash_stats.filter(is_heavy).select("hash"))
    texts = rows.select(
        "hash", "bytes", col("id").alias("keep_id"), lit(1).alias("group_size")
    )
    texts = texts.join(heavy_keys, "hash", "anti").unionByName(
        _combine(texts.join(heavy_keys, "hash", "semi"), "hash")
    )

    bucketed = texts.withColumn("bucket", directory.bucket_of(col("hash")))
    bucketed = bucketed.repartitionById(directory.bucket_count, "bucket")
    chain_window = Window.partitionBy("bucket", "hash").orderBy("bytes")
    full_chain_window = chain_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entries = _combine(bucketed, "bucket", "hash").withColumns(
        {
            "link": row_number().over(chain_window),
            "bytes": when(count("*").over(full_chain_window) > 1, col("bytes")),
        }
    )
    return HashIndex(directory, materialize(entries))


def _combine(texts: DataFrame, *key_cols: str) -> DataFrame:
    return texts.groupBy(*key_cols, "bytes").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def _hash_prefix(key: Column, bits: int) -> Column:
    return shiftrightunsigned(key, 64 - bits).cast("int") if bits else lit(0)
