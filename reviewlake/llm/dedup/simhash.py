"""SimHash near-duplicate detection: documents match if their 64-bit fingerprints have a small Hamming distance.

The search is exact. The bits are split into `radius + 2` blocks. Two fingerprints within the radius match
on at least two blocks, so they share one of the buckets keyed by a pair of blocks. Buckets too large for
one task are split recursively on the bits not yet in their key. Only distinct fingerprints are searched,
so splitting terminates after a few iterations and exact duplicates add no search cost.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from reviewlake.llm.batches import map_texts, find_run_starts
from reviewlake.llm.dedup.bit_slices import BITS, unpack_bits, find_pairs_within_radius
from reviewlake.llm.dedup.components import connected_components, union_components
from reviewlake.llm.dedup.survivors import deduplicate_survivors
from reviewlake.llm.frames import column, pack_columns, row_key, unpack_columns
from reviewlake.operators.skew import skew_join
from reviewlake.session import create_literal_df, materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
MAX_BUCKET_SIZE = 256

_SEED = 42
# Per-bit counts for this many shingles fit in 16-bit counters.
_SHINGLE_BATCH_SIZE = 2**16 - 1
_BUCKET_COLS = ["key", "mask"]


def fingerprint(text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's SimHash as a long: the bits that are set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Text with fewer than `shingle_words` words
    forms a single shingle. Null text and text with no words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return map_texts(text_col, compute_fingerprints, "long")


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `radius`.

    Returns every row without the text column, adding `fingerprint` and `component_id` (the component's
    smallest id). These overwrite existing columns of the same names. Texts with no words are matched like
    any other, and duplicate rows share a component. `component_id` is null only if all its ids are null.
    """
    rows = materialize(
        pack_columns(
            docs,
            [text_col],
            id=column(id_col),
            fingerprint=fingerprint(text_col, shingle_words),
        )
    )
    labeled = skew_join(rows, assign_component_ids(rows, radius), "fingerprint")
    return unpack_columns(
        labeled, fingerprint=col("fingerprint"), component_id=col("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Keep the document with the smallest id in each `find_near_duplicates` component, preserving all columns.

    Duplicate rows are reduced to one. If that id has several distinct texts in the component, each is kept.
    """
    keyed = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    keyed = keyed.withColumn("key", row_key("id", "text"))
    groups = find_near_duplicates(
        keyed, "id", shingle_words=shingle_words, radius=radius
    )
    return deduplicate_survivors(
        docs,
        groups.filter(groups.id.eqNullSafe(groups.component_id)).select("key"),
        id_col,
        text_col,
    )


def assign_component_ids(
    rows: DataFrame, radius: int = HAMMING_RADIUS, bucket_limit: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Given (id, fingerprint) rows, map each distinct fingerprint to `component_id`, its component's smallest id."""
    fingerprints = materialize(rows.groupBy("fingerprint").agg(F.min("id").alias("id")))
    roots = connected_components(
        _build_similarity_edges(fingerprints, radius, bucket_limit)
    ).toDF("fingerprint", "root")
    with_roots = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    with_roots = materialize(with_roots)
    component_ids = with_roots.groupBy("root").agg(F.min("id").alias("component_id"))
    return materialize(
        skew_join(with_roots.drop("id"), component_ids, "root").drop("root")
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    shingle_count = 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bit_counts += unpack_bits(hash_batch).sum(axis=0, dtype=np.uint16)
        shingle_count += len(hash_batch)
    return np.packbits(2 * bit_counts > shingle_count, bitorder="little").tobytes()


def _build_similarity_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Return edges (node, other) giving the same components as all pairs of distinct fingerprints within `radius`."""
    if not 0 <= radius <= BITS - 2:
        raise ValueError(f"The radius must lie between 0 and {BITS - 2} bits.")
    # A bucket with more distinct fingerprints than this has at least one unmasked bit for every block.
    bucket_limit = max(bucket_limit, 2 ** (radius + 1))
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    masks = [0]
    finalized = []
    while True:
        bucketed = _assign_buckets(pending, masks, radius)
        oversized = (
            bucketed.groupBy(*_BUCKET_COLS)
            .count()
            .filter(col("count") > bucket_limit)
            .select(*_BUCKET_COLS)
        )
        oversized = materialize(oversized)
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            break
        finalized.append(skew_join(bucketed, oversized, _BUCKET_COLS, "anti"))
        pending = materialize(skew_join(bucketed, oversized, _BUCKET_COLS, "semi"))
    bucketed = (
        reduce(DataFrame.unionByName, finalized, bucketed)
        .repartition(*_BUCKET_COLS)
        .sortWithinPartitions(*_BUCKET_COLS)
    )
    return bucketed.mapInArrow(
        partial(_build_bucket_edges, radius=radius), "node long, other long"
    )


def _assign_buckets(
    fingerprints: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Assign each fingerprint to one sub-bucket per pair of bit blocks outside its current `mask`."""
    refinements = [
        (mask, refined_mask)
        for mask in masks
        for refined_mask in _refine_mask(mask, radius)
    ]
    # The number of masks to broadcast depends only on the radius.
    refinements = broadcast(
        create_literal_df(
            fingerprints.sparkSession, refinements, "mask long, finer long"
        )
    )
    bucketed = fingerprints.join(refinements, "mask").selectExpr(
        "fingerprint & finer AS key", "finer AS mask", "fingerprint"
    )
    return bucketed.distinct() if len(masks) > 1 else bucketed


def _refine_mask(mask: int, radius: int) -> list[int]:
    # The most significant bit of a signed long has a negative weight (two's complement).
    unmasked_bits = [
        -(2**bit) if bit == BITS - 1 else 2**bit
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    blocks = [sum(unmasked_bits[start :: radius + 2]) for start in range(radius + 2)]
    return [mask + first + second for first, second in combinations(blocks, 2)]


def _build_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each bucket and yield a spanning forest: at most one edge per node, not per pair."""
    for fingerprints, starts in _iter_complete_buckets(batches):
        sizes = np.diff(starts, append=len(fingerprints))
        fingerprints = fingerprints[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in find_pairs_within_radius(
            fingerprints.view(np.uint64), np.repeat(np.cumsum(sizes), sizes), radius
        ):
            union_components(roots, node_indices[left], node_indices[right])
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes[non_roots], "other": nodes[roots[non_roots]]}
        )


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and bucket start offsets from sorted rows, buffering buckets that span batches."""
    buffered = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [
                buffered,
                [batch[name].to_numpy() for name in ("fingerprint", *_BUCKET_COLS)],
            ]
        )
        starts = find_run_starts(*rows[1:])
        yield rows[0, : starts[-1]], starts[:-1]
        buffered = rows[:, starts[-1] :]
    yield buffered[0], np.zeros(1, np.int64)
