"""Hierarchical partitioning of a vector index, which keeps leaf cells small as the index grows.

Each level is a `Router`. It takes a DataFrame, its key columns and a probe count, and sets the `cells` column to
that many of the level's cells, nearest first. An index row is assigned to its first cell; a query probes all of its cells.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    get,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType, FloatType

from reviewlake.functions.lists import collect_ordered_list
from reviewlake.functions.vectors import EMBEDDING_COL
from reviewlake.operators.cells import fit_cells, init_centroids
from reviewlake.operators.matrices import to_unit_matrix, to_vectors
from reviewlake.operators.search import CELL, SearchSpec, nearest_within_cells
from reviewlake.operators.skew import skew_join
from reviewlake.session import materialize

CELLS = "cells"

Router = Callable[[DataFrame, Sequence[str], int], DataFrame]

_SAMPLED_ROWS_PER_CELL = 24
_SAMPLED_ROWS_PER_TASK = 50_000


def cells_per_level(num_cells: int, fan_out: int) -> list[int]:
    """Return cell counts that grow geometrically to `num_cells` in the fewest levels the maximum `fan_out` allows."""
    num_levels = 1
    while fan_out**num_levels < num_cells:
        num_levels += 1
    return [
        max(1, round(num_cells ** (level / num_levels)))
        for level in range(1, num_levels + 1)
    ]


def explode_cells(df: DataFrame) -> DataFrame:
    """Explode each routed row into one row per `cell`."""
    return df.withColumn(CELL, explode(CELLS))


def with_primary_cell(df: DataFrame) -> DataFrame:
    """Add a `cell` column holding each routed row's nearest cell."""
    return df.withColumn(CELL, get(CELLS, 0))


def top_level(index: DataFrame, count: int, total: int) -> Router:
    """Cluster an index of `total` rows into `count` cells. The centroids are few, so they are broadcast."""
    cells = fit_cells(index, count, total=total)
    return lambda df, _, num_probes: df.withColumn(
        CELLS, cells.route(df.sparkSession, 1, max_cells=num_probes)[CELLS]
    )


def fit_next_level(routed_index: DataFrame, key: str, count: int, total: int) -> Router:
    """Split the cells of a routed index into about `count` subcells in total.

    The subcell centroids stay in a DataFrame. Each row is compared only with the centroids in its current cells.
    """
    centroids = _fit_subcell_centroids(
        with_primary_cell(routed_index), key, count / total
    )
    centroids = materialize(
        centroids.withColumn("finer_cell", monotonically_increasing_id())
    )

    def route(df: DataFrame, row_key: Sequence[str], num_probes: int) -> DataFrame:
        hits = nearest_within_cells(
            explode_cells(df),
            centroids,
            SearchSpec(tuple(row_key), num_probes, key="finer_cell"),
        )
        routes = hits.groupBy(*row_key).agg(
            collect_ordered_list("finer_cell", "hit_rank").alias(CELLS)
        )
        return df.drop(CELLS).join(routes, list(row_key))

    return route


def _fit_subcell_centroids(
    df: DataFrame, key: str, centroids_per_row: float
) -> DataFrame:
    """Run k-means on a sample of each cell. The sample of a large cell is sharded across several tasks."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_CELL * centroids_per_row)
    hashed = df.select(CELL, xxhash64(key).alias("lot"), EMBEDDING_COL)
    num_shards = ceil(F.count("*") * fraction / _SAMPLED_ROWS_PER_TASK)
    cell_stats = materialize(
        hashed.groupBy(CELL).agg(
            num_shards.alias("shares"), F.min("lot").alias("lowest_lot")
        )
    )
    # Always sample the row with the lowest hash in each cell, so every cell gets at least one centroid.
    is_sampled = (col("lot") / 2.0**64 + 0.5 <= fraction) | (
        col("lot") == col("lowest_lot")
    )
    sample = (
        skew_join(hashed, cell_stats, CELL)
        .filter(is_sampled)
        .withColumn("share", pmod("lot", "shares"))
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        centroids = init_centroids(
            to_unit_matrix(shard[EMBEDDING_COL]),
            math.ceil(len(shard) * centroids_per_row / fraction),
        )
        return pa.table(
            {
                CELL: shard[CELL][: len(centroids)],
                EMBEDDING_COL: to_vectors(centroids.astype(np.float32)),
            }
        )

    schema = hashed.select(CELL).schema.add(EMBEDDING_COL, ArrayType(FloatType()))
    return sample.groupBy(CELL, "share").applyInArrow(fit_shard, schema)
