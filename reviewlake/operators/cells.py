"""Cluster normalized embeddings into cells using k-means.

MLlib's k-means is slow to initialize thousands of centroids and does not report how many rows are still
misassigned. Here each iteration is one matrix product per Arrow batch and counts the reassigned rows.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from reviewlake.functions.vectors import EMBEDDING_COL
from reviewlake.operators.matrices import (
    dot_products,
    normalize,
    sum_over_batches,
    to_unit_matrix,
    to_vectors,
)

# Bounds the size of the broadcast centroids and the collected sample, regardless of table size.
MAX_CELLS = 2_048

_INIT_ROWS_PER_CELL = 48
_INIT_SAMPLING_ROUNDS = 64
_INIT_ITERATIONS = 10
_RANDOM_SEED = 7

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Cells:
    """A k-means clustering. Vectors are assigned to the nearest anchor; `centres` and `sizes` describe each cell."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    def table(self, spark: SparkSession) -> DataFrame:
        """Return (`cell`, `size`, `embedding`) for the centroid of each non-empty cell."""
        nonempty_ids = np.flatnonzero(self.sizes).astype(np.int32)
        columns = {
            "cell": nonempty_ids,
            "size": self.sizes[nonempty_ids],
            EMBEDDING_COL: to_vectors(self.centres[nonempty_ids]),
        }
        return spark.createDataFrame(pa.table(columns))

    def membership(self, spark: SparkSession) -> Column:
        """Return a (`cell`, `distance`) struct: the row's cell and its squared distance to that cell's centroid."""
        broadcast = spark.sparkContext.broadcast((self.anchors, self.centres))

        @arrow_udf("cell int, distance double")
        def assign_cells(vectors: pa.Array) -> pa.Array:
            anchors, centroids = broadcast.value
            unit_vectors = to_unit_matrix(vectors)
            cell_ids = _nearest_anchor(unit_vectors, anchors)
            unit_vectors -= centroids[cell_ids]
            squared_distances = np.einsum("ij,ij->i", unit_vectors, unit_vectors)
            return pa.StructArray.from_arrays(
                [cell_ids.astype(np.int32), squared_distances], ["cell", "distance"]
            )

        return assign_cells(EMBEDDING_COL)

    def route(
        self,
        spark: SparkSession,
        min_rows: int,
        max_cells: float = math.inf,
        max_rows: float = math.inf,
    ) -> Column:
        """Return a (`cells`, `rows`) struct: the cells to probe for the row and their total row count.

        Cells are selected by cosine similarity to their centroid, exceeding the maxima only to reach `min_rows`.
        """
        nonempty_ids = np.flatnonzero(self.sizes).astype(np.int32)
        if not len(nonempty_ids):
            return expr("struct(CAST(array() AS array<int>) AS cells, 0L AS rows)")
        num_candidates = min(len(nonempty_ids), max(max_cells, min_rows))
        unit_centroids = self.centres[nonempty_ids]
        normalize(unit_centroids)
        broadcast = spark.sparkContext.broadcast(
            (nonempty_ids, unit_centroids, self.sizes[nonempty_ids])
        )

        @arrow_udf("cells array<int>, rows long")
        def select_cells(vectors: pa.Array) -> pa.Array:
            cell_ids, centroids, sizes = broadcast.value
            routes = []
            for _, similarities in dot_products(to_unit_matrix(vectors), centroids):
                order = _top_k_indices(similarities, num_candidates)
                ranked_sizes = sizes[order]
                cumulative_rows = ranked_sizes.cumsum(axis=1)
                within_limits = (np.arange(num_candidates) < max_cells) & (
                    cumulative_rows <= max_rows
                )
                selected = within_limits | (cumulative_rows - ranked_sizes < min_rows)
                offsets = pa.array(
                    np.append(0, selected.sum(axis=1).cumsum()), pa.int32()
                )
                cells = pa.ListArray.from_arrays(offsets, cell_ids[order[selected]])
                routes.append(
                    pa.StructArray.from_arrays(
                        [cells, ranked_sizes.sum(axis=1, where=selected)],
                        ["cells", "rows"],
                    )
                )
            return pa.concat_arrays(routes)

        return select_cells(EMBEDDING_COL)


def fit_cells(
    vectors: DataFrame,
    num_cells: int,
    max_misplaced: float = 1.0,
    total: int | None = None,
    max_iterations: int = 50,
) -> Cells:
    """Cluster rows with a non-zero `embedding` into at most `num_cells` cells.

    Centroids are initialized from a bounded sample. Each iteration then scans all rows, until the fraction
    of rows that are closer to another cell's centroid than to their own is at most `max_misplaced`.
    `vectors` should be cheap to recompute; `total` is its row count, if already known.
    """
    if not 0 < num_cells <= MAX_CELLS:
        raise ValueError(f"The number of cells must be from 1 to {MAX_CELLS}.")
    vectors = vectors.select(EMBEDDING_COL)
    total = vectors.count() if total is None else total
    if not total:
        return Cells(np.empty((0, 0)), np.empty((0, 0)), np.empty(0, np.int64))

    sample = vectors.sample(
        min(1.0, _INIT_ROWS_PER_CELL * num_cells / total), _RANDOM_SEED
    ).toArrow()
    cells, _ = _run_kmeans_iteration(
        vectors, init_centroids(to_unit_matrix(sample[EMBEDDING_COL]), num_cells), None
    )
    for _ in range(max_iterations if max_misplaced < 1 else 0):
        updated_cells, num_reassigned = _run_kmeans_iteration(
            vectors, cells.centres, cells.anchors
        )
        if num_reassigned <= max_misplaced * total:
            return cells
        cells = updated_cells
    if max_misplaced < 1:
        _log.warning(
            "After %d passes, over %g of the rows may still lie in the wrong cell.",
            max_iterations,
            max_misplaced,
        )
    return cells


def init_centroids(sample: np.ndarray, num_cells: int) -> np.ndarray:
    """Seed centroids as in k-means++, drawing several per round if needed, then refine them on the sample."""
    rng = np.random.default_rng(_RANDOM_SEED)
    # Deduplicate the sample, so that identical vectors do not produce duplicate centroids.
    fingerprints = (sample @ rng.normal(size=sample.shape[1])).round(9)
    sample = sample[np.unique(fingerprints, return_index=True)[1]]

    centroids = sample[:0]
    min_distances = np.full(len(sample), 2.0)
    while num_draws := min(
        math.ceil(num_cells / _INIT_SAMPLING_ROUNDS),
        num_cells - len(centroids),
        np.count_nonzero(min_distances),
    ):
        new_centroids = sample[
            rng.choice(
                len(sample),
                num_draws,
                replace=False,
                p=min_distances / min_distances.sum(),
            )
        ]
        centroids = np.vstack([centroids, new_centroids])
        min_distances = np.minimum(
            min_distances,
            (1 - (sample @ new_centroids.T).max(axis=1)).round(12).clip(0),
        )
    for _ in range(_INIT_ITERATIONS):
        cell_ids = _nearest_anchor(sample, centroids)
        centroids = _cell_means(
            _sum_by_cell(sample, cell_ids, len(centroids)),
            np.bincount(cell_ids, minlength=len(centroids)),
            centroids,
        )
    return centroids


def _run_kmeans_iteration(
    vectors: DataFrame, anchors: np.ndarray, previous_anchors: np.ndarray | None
) -> tuple[Cells, int]:
    """Assign all rows to `anchors`; return the cells and the number of rows reassigned from `previous_anchors`."""
    broadcast = vectors.sparkSession.sparkContext.broadcast((anchors, previous_anchors))

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        current, previous = broadcast.value
        unit_vectors = to_unit_matrix(batch[EMBEDDING_COL])
        cell_ids = _nearest_anchor(unit_vectors, current)
        is_reassigned = cell_ids != (
            cell_ids if previous is None else _nearest_anchor(unit_vectors, previous)
        )
        return _sum_by_cell(
            np.column_stack([unit_vectors, np.ones(len(unit_vectors)), is_reassigned]),
            cell_ids,
            len(current),
        )

    totals = sum_over_batches(
        vectors, aggregate_batch, (len(anchors), anchors.shape[1] + 2)
    )
    sums = totals[:, :-2]
    sizes = totals[:, -2].round().astype(np.int64)
    num_reassigned = totals[:, -1].sum().round()
    return Cells(anchors, _cell_means(sums, sizes, anchors), sizes), int(num_reassigned)


def _top_k_indices(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's `k` largest values in descending order, without a full sort."""
    if k == 1:
        return matrix.argmax(axis=1, keepdims=True)
    top_indices = np.argpartition(matrix, -k, axis=1)[:, -k:]
    order = np.argsort(-np.take_along_axis(matrix, top_indices, axis=1), axis=1)
    return np.take_along_axis(top_indices, order, axis=1)


def _nearest_anchor(unit_vectors: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Find each row's nearest anchor by Euclidean distance. Rounding keeps float error from splitting duplicates."""
    half_squared_norms = np.einsum("ij,ij->i", anchors, anchors) / 2
    nearest = np.empty(len(unit_vectors), np.int64)
    for row_slice, scores in dot_products(unit_vectors, anchors):
        scores -= half_squared_norms
        nearest[row_slice] = scores.round(9, out=scores).argmax(axis=1)
    return nearest


def _sum_by_cell(
    values: np.ndarray, cell_ids: np.ndarray, num_cells: int
) -> np.ndarray:
    num_cols = values.shape[1]
    flat_indices = cell_ids[:, None] * num_cols + np.arange(num_cols)
    return np.bincount(
        flat_indices.ravel(), values.ravel(), num_cells * num_cols
    ).reshape(num_cells, num_cols)


def _cell_means(
    sums: np.ndarray, sizes: np.ndarray, fallback: np.ndarray
) -> np.ndarray:
    return np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], fallback)
