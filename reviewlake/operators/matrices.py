"""Conversion of embedding columns between Arrow and NumPy inside tasks, and aggregation of per-task results."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reviewlake.functions.vectors import EMBEDDING_COL

# Matrix products are computed in chunks of about this many elements to bound task memory.
_MAX_CHUNK_ELEMENTS = 2**21


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack non-null, equal-length vectors (lists or `pack_embeddings` output) into a float64 matrix."""
    return _stack_vectors(vectors).astype(np.float64)


def pack_embeddings(rows: DataFrame) -> DataFrame:
    """Serialize `embedding` as a type code followed by its elements, dropping null, zero and non-finite vectors.

    Spark stores, hashes and shuffles arrays element by element, but binary values as a whole. Binary is
    several times faster for vectors that are only passed between NumPy steps.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            non_null = batch.filter(batch[EMBEDDING_COL].is_valid())
            matrix = _stack_vectors(non_null[EMBEDDING_COL])
            packed = pa.array(
                [matrix.dtype.char.encode() + row.tobytes() for row in matrix],
                pa.binary(),
            )
            valid_mask = pa.array(normalize(matrix.astype(np.float64)))
            yield non_null.drop_columns(EMBEDDING_COL).append_column(
                EMBEDDING_COL, packed
            ).filter(valid_mask)

    other_fields = [field for field in rows.schema if field.name != EMBEDDING_COL]
    return rows.mapInArrow(
        pack_batches, StructType(other_fields).add(EMBEDDING_COL, "binary")
    )


def to_vectors(matrix: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    """Convert matrix rows to an Arrow list array, with nulls where `missing` is true."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(
        offsets, matrix.ravel(), mask=None if missing is None else pa.array(missing)
    )


def normalize(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize the matrix rows in place and return a mask of those with a finite, nonzero norm."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    valid_mask = np.isfinite(norms) & (norms > 0)
    matrix /= np.where(valid_mask, norms, 1)[:, None]
    return valid_mask


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack and L2-normalize vectors, which must all have a finite, nonzero norm."""
    matrix = to_matrix(vectors)
    normalize(matrix)
    return matrix


def split_units(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Split a table into its other columns and its normalized embeddings, dropping null, zero and non-finite vectors."""
    if rows[EMBEDDING_COL].null_count:
        rows = rows.filter(rows[EMBEDDING_COL].is_valid())
    metadata = rows.drop_columns(EMBEDDING_COL)
    matrix = to_matrix(rows[EMBEDDING_COL])
    valid_mask = normalize(matrix)
    return (
        (metadata, matrix)
        if valid_mask.all()
        else (metadata.filter(pa.array(valid_mask)), matrix[valid_mask])
    )


def dot_products(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield `left @ right.T` in chunks of (row slice of `left`, products). Each chunk overwrites the previous one."""
    chunk_rows = max(1, _MAX_CHUNK_ELEMENTS // len(right))
    buffer = np.empty((min(chunk_rows, len(left)), len(right)), left.dtype)
    for start in range(0, len(left), chunk_rows):
        chunk = slice(start, min(start + chunk_rows, len(left)))
        yield chunk, np.matmul(left[chunk], right.T, out=buffer[: chunk.stop - start])


def sum_over_batches(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the fixed-`shape` matrices that `batch_fn` returns for each batch. Only the total is collected to the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches), np.zeros(shape))
        nonzero_idx = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            {"position": nonzero_idx, "entries": to_vectors(total[nonzero_idx])}
        )

    partial_sums = rows.mapInArrow(
        sum_partition, "position long, entries array<double>"
    )
    row_sum = vector_to_array(Summarizer.sum(array_to_vector("entries")))
    totals = partial_sums.groupBy("position").agg(row_sum.alias("entries")).toArrow()
    result = np.zeros(shape)
    result[totals["position"].to_numpy()] = to_matrix(totals["entries"]).reshape(
        -1, shape[1]
    )
    return result


def _stack_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if not len(vectors):
        return np.empty((0, 0))
    is_list = pa.types.is_nested(vectors.type)
    if (
        len(
            pc.unique(
                pc.list_value_length(vectors) if is_list else pc.binary_length(vectors)
            )
        )
        > 1
    ):
        raise ValueError("Embeddings must all have one length.")
    if is_list:
        return (
            pc.list_flatten(vectors)
            .to_numpy(zero_copy_only=False)
            .reshape(len(vectors), -1)
        )
    raw = np.frombuffer(b"".join(vectors.to_pylist()), np.uint8).reshape(
        len(vectors), -1
    )
    return raw[:, 1:].view(chr(raw[0, 0]))
