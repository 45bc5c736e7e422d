"""Exact batch nearest-neighbour search by cosine similarity.

Queries and index rows both have an `embedding` column. Tasks score them in blocks by matrix multiplication
and emit only each query's top candidates, so the cross product is never materialized as Spark rows.
"""

import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.group import GroupedData
from pyspark.sql.types import StructType

from reviewlake.functions.vectors import EMBEDDING_COL, SCORE_SCALE, score_desc_order
from reviewlake.operators.matrices import dot_products, split_units
from reviewlake.operators.ordered import top_n_per_key
from reviewlake.operators.sizes import (
    has_more_rows_than,
    is_small,
    materialize_if_large,
)
from reviewlake.operators.skew import skew_join

CELL = "cell"

# Takes index keys, possibly with duplicates, and returns a subset of the index that includes their rows.
FetchFn = Callable[[DataFrame], DataFrame]

# Maximum number of queries to broadcast, and the number of rows per side in each tile of a larger search.
BLOCK_ROWS_CONF = "spark.reviewlake.search.blockRows"
_DEFAULT_BLOCK_ROWS = "10000"

# Number of index rows converted to doubles and scored at a time during a scan, regardless of batch size.
_SLICE_ROWS = 1024

_COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<=": operator.le,
    ">=": operator.ge,
}


@dataclass(frozen=True)
class SearchFilter:
    """A predicate `column <comparison> bound` between an index column and a query column of the same type.

    A null bound disables the filter for that query. A null index value fails every active filter.
    """

    column: str
    comparison: str
    bound: str

    def __post_init__(self) -> None:
        if self.comparison not in _COMPARISONS:
            raise ValueError(
                f"A limit compares by one of {list(_COMPARISONS)}, not by {self.comparison!r}."
            )


@dataclass(frozen=True)
class SearchSpec:
    """A search for the top `k` index rows per `query_key` that satisfy `limits`, returning their `key` and `columns`.

    If `distinct_by` names one of the `columns`, results are deduplicated on it, keeping the highest-scoring row.
    """

    query_key: tuple[str, ...]
    k: int
    columns: tuple[str, ...] = ()
    key: str = "id"
    limits: tuple[SearchFilter, ...] = ()
    distinct_by: str | None = None

    @property
    def hit_columns(self) -> list[str]:
        """The index columns included in each hit."""
        return list(dict.fromkeys((self.key, *self.columns)))

    def query_side(self, queries: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the query columns required by the search."""
        bound_cols = (pred.bound for pred in self.limits)
        return queries.select(
            *dict.fromkeys((*self.query_key, *bound_cols, *extra_cols, EMBEDDING_COL))
        )

    def index_side(self, index: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the index columns required by the search, raising `ValueError` if any are missing."""
        required = dict.fromkeys(
            (
                *self.hit_columns,
                *(pred.column for pred in self.limits),
                *extra_cols,
                EMBEDDING_COL,
            )
        )
        available = {name.lower(): name for name in index.columns}
        if missing := [name for name in required if name.lower() not in available]:
            raise ValueError(
                f"The index has no column {missing}; it has {index.columns}."
            )
        return index.select(
            *(col(available[name.lower()]).alias(name) for name in required)
        )


def get_block_rows(df: DataFrame) -> int:
    """Return the configured number of rows per side that a task scores at a time."""
    return int(df.sparkSession.conf.get(BLOCK_ROWS_CONF, _DEFAULT_BLOCK_ROWS))


def nearest(queries: DataFrame, index: DataFrame, search: SearchSpec) -> DataFrame:
    """Return (query key, `hit_rank`, index key, selected columns, `score`) for each query's nearest neighbours.

    Scores equal to nine decimal places are ranked by ascending key. Null and zero embeddings are ignored.
    If the queries fit in one block, they are broadcast and the index is scanned once without a shuffle.
    Otherwise, this falls back to `nearest_within_cells` with all rows in a single cell.
    """
    queries, index = search.query_side(queries), search.index_side(index)
    query_block = _collect_if_single_block(queries)
    if query_block is None:
        single_cell_inputs = (
            df.withColumn("_only_cell", lit(0)) for df in (queries, index)
        )
        return nearest_within_cells(*single_cell_inputs, search, cell="_only_cell")

    broadcast_queries = queries.sparkSession.sparkContext.broadcast(
        split_units(query_block)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _BlockScorer(*broadcast_queries.value, search)
        for batch in batches:
            for start in range(0, len(batch), _SLICE_ROWS):
                yield from scorer.best_of(
                    pa.table(batch.slice(start, _SLICE_ROWS))
                ).to_batches()
            # The Python worker outlives the task and would otherwise retain its peak memory through later stages.
            pa.default_memory_pool().release_unused()

    return _merge_top_k(
        index.mapInArrow(score_partition, _hit_schema(queries, index, search)), search
    )


def nearest_then_fetch(
    queries: DataFrame,
    index: DataFrame,
    search: SearchSpec,
    fetch: FetchFn | None = None,
) -> DataFrame:
    """Like `nearest`, but score only keys and vectors, then join wide columns such as text onto the hits.

    The join rereads `index` unless `fetch` provides a cheaper lookup.
    """
    hits = materialize_if_large(
        nearest(
            queries,
            index,
            replace(search, columns=tuple(filter(None, [search.distinct_by]))),
        )
    )
    if remaining_cols := [
        name for name in search.hit_columns if name not in hits.columns
    ]:
        lookup_df = fetch(hits.select(search.key)) if fetch else index
        hits = skew_join(
            hits,
            search.index_side(lookup_df).select(search.key, *remaining_cols),
            search.key,
        )
    return hits.select(*search.query_key, "hit_rank", *search.hit_columns, "score")


def nearest_within_cells(
    queries: DataFrame, index: DataFrame, search: SearchSpec, cell: str = CELL
) -> DataFrame:
    """Like `nearest`, but compare only rows in the same `cell`. A query may probe several cells, with one row for each.

    Oversized cells are split into a grid of tiles with about one block of rows per side, which bounds
    task size. Both inputs are counted first, so they should be cheap to reread.
    """
    queries, index = search.query_side(queries, cell), search.index_side(index, cell)
    combined = queries.selectExpr(cell, "true AS asks").union(
        index.selectExpr(cell, "false AS asks")
    )
    num_query_blocks, num_index_blocks = (
        ceil(count_if(side) / get_block_rows(queries))
        for side in (col("asks"), ~col("asks"))
    )
    grid_sizes = combined.groupBy(cell).agg(
        num_query_blocks.alias("_across"), num_index_blocks.alias("_down")
    )
    oversized_cells = materialize_if_large(
        grid_sizes.filter("_across > 1 OR _down > 1")
    )

    def group_by_tile(
        df: DataFrame, key: tuple[str, ...], salt_col: str, replica_col: str
    ) -> GroupedData:
        joined = (
            skew_join(df, oversized_cells, cell, "left")
            .fillna(1, [salt_col, replica_col])
            .filter(col(replica_col) > 0)
        )
        tiled = joined.withColumn(salt_col, pmod(xxhash64(*key), col(salt_col)))
        tiled = tiled.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        # Use `toDF` to get new attribute ids, because both sides of the cogroup may derive from the same table.
        return tiled.toDF(*tiled.columns).groupBy(cell, "_across", "_down")

    def score_tile(tile_queries: pa.Table, tile_index: pa.Table) -> pa.Table:
        return _BlockScorer(*split_units(tile_queries), search).best_of(tile_index)

    query_tiles = group_by_tile(
        queries, search.query_key, salt_col="_across", replica_col="_down"
    )
    index_tiles = group_by_tile(
        index, (search.key,), salt_col="_down", replica_col="_across"
    )
    return _merge_top_k(
        query_tiles.cogroup(index_tiles).applyInArrow(
            score_tile, _hit_schema(queries, index, search)
        ),
        search,
    )


def _collect_if_single_block(queries: DataFrame) -> pa.Table | None:
    """Collect the queries to the driver, or return None if they exceed one block."""
    max_rows = get_block_rows(queries)
    # Collecting with a limit reads the start of every partition, so check the row count of a large input first.
    if not is_small(queries) and has_more_rows_than(queries, max_rows):
        return None
    block = queries.limit(max_rows + 1).toArrow()
    return block if len(block) <= max_rows else None


def _hit_schema(queries: DataFrame, index: DataFrame, search: SearchSpec) -> StructType:
    fields = [queries.schema[name] for name in search.query_key] + [
        index.schema[name] for name in search.hit_columns
    ]
    return StructType(fields).add("score", "double").toNullable()


def _merge_top_k(candidates: DataFrame, search: SearchSpec) -> DataFrame:
    """Merge the per-block candidates into the global top k for each query."""
    order_by = score_desc_order("score", search.key)
    if search.distinct_by:
        # Both windows reuse one shuffle by query key. Candidate counts are similar across queries, so skew is low.
        by_query = candidates.repartition(*search.query_key)
        candidates = top_n_per_key(
            by_query, [*search.query_key, search.distinct_by], order_by, 1
        )
    hits = top_n_per_key(candidates, search.query_key, order_by, search.k, "hit_rank")
    return hits.select(*search.query_key, "hit_rank", *search.hit_columns, "score")


class _BlockScorer:
    """Scores one block of queries against successive blocks of the index."""

    def __init__(self, queries: pa.Table, unit_vectors: np.ndarray, search: SearchSpec):
        self._queries = queries
        self._units = unit_vectors
        self._search = search
        # Per-query pruning threshold: a scaled score that `k` earlier rows have reached. Rows below it are skipped.
        self._bar = np.full(len(queries), -2 * SCORE_SCALE)

    def best_of(self, block: pa.Table) -> pa.Table:
        """Return each query's top-k candidates from `block`."""
        # `argmax` returns the first maximum, so sorting by key breaks ties.
        index_rows, index_vectors = split_units(block.sort_by(self._search.key))
        candidates = (
            list(self._picks(index_rows, index_vectors))
            if len(index_rows) and len(self._queries)
            else []
        )
        empty = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        query_idx, row_idx, scores = map(
            np.concatenate, zip(empty, *candidates, strict=True)
        )
        columns = {
            name: self._queries[name].take(query_idx) for name in self._search.query_key
        }
        columns |= {
            name: index_rows[name].take(row_idx) for name in self._search.hit_columns
        }
        return pa.table(columns | {"score": scores})

    def _picks(
        self, index_rows: pa.Table, index_vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query positions, row positions, scores) one rank at a time, starting with each query's best match."""
        search = self._search
        filters = [
            (
                _COMPARISONS[pred.comparison],
                *_ordinal_encode(index_rows[pred.column], self._queries[pred.bound]),
            )
            for pred in search.limits
        ]
        group_ids = (
            _ordinal_encode(index_rows[search.distinct_by])[0]
            if search.distinct_by
            else None
        )
        for chunk, scores in dot_products(self._units, index_vectors):
            np.rint(np.multiply(scores, SCORE_SCALE, out=scores), out=scores)
            for compare, values, all_bounds in filters:
                bounds = all_bounds[chunk, None]
                np.copyto(
                    scores,
                    -np.inf,
                    where=(bounds > 0) & ~((values > 0) & compare(values, bounds)),
                )
            query_offsets = np.arange(len(scores))
            for _ in range(search.k):
                best_idx = scores.argmax(axis=1)
                best_scores = scores[query_offsets, best_idx]
                active_offsets = np.flatnonzero(best_scores >= self._bar[chunk])
                if not len(active_offsets):
                    break
                query_idx = active_offsets + chunk.start
                row_idx = best_idx[active_offsets]
                yield query_idx, row_idx, np.einsum(
                    "ij,ij->i", self._units[query_idx], index_vectors[row_idx]
                )
                scores[
                    (
                        (query_offsets, best_idx)
                        if group_ids is None
                        else group_ids == group_ids[best_idx, None]
                    )
                ] = -np.inf
            else:
                self._bar[chunk] = np.maximum(self._bar[chunk], best_scores)


def _ordinal_encode(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Jointly encode columns of the same type as order-preserving positive integers, with 0 for null."""
    values = pa.concat_arrays([column.combine_chunks() for column in columns])
    ranks = pc.rank(values, tiebreaker="dense").to_numpy() * values.is_valid().to_numpy(
        zero_copy_only=False
    )
    return np.split(
        ranks.astype(np.int32),
        np.cumsum([len(column) for column in columns[:-1]], dtype=int),
    )
