"""Approximate nearest-neighbour search for large query sets against large indexes."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    nullifzero,
    percentile_approx,
    size,
    when,
    xxhash64,
)

from reviewlake.functions.vectors import EMBEDDING_COL
from reviewlake.operators.cells import MAX_CELLS
from reviewlake.operators.levels import (
    CELLS,
    Router,
    explode_cells,
    with_primary_cell,
    cells_per_level,
    fit_next_level,
    top_level,
)
from reviewlake.operators.matrices import pack_embeddings
from reviewlake.operators.ordered import top_n_per_key
from reviewlake.operators.search import CELL, SearchSpec, nearest, nearest_within_cells
from reviewlake.session import run_concurrently, materialize

# Probing one more cell costs about as much as scoring this many rows, so smaller cells bring no benefit.
ROWS_PER_CELL = 1_000

# Enough queries to estimate a recall of 96% to within about one percentage point.
CALIBRATION_QUERIES = 500

# Extra hits per calibration query, since hits beyond the top k may be equally valid and lie in a closer cell.
_EXTRA_CALIBRATION_HITS = 25

# A coarse cell boundary can split a cluster, so each index row searches this many parent cells for its child cell.
_PARENT_CELLS = 2

# The finest cells are the most expensive to probe, so the allowed miss rate grows by this factor at each level.
_MISS_GROWTH_FACTOR = 3

# Queries with too few hits are retried with the probe count multiplied by this factor.
_EXPANSION_FACTOR = 8

# Takes a DataFrame of queries and returns their hits in a fixed index.
Searcher = Callable[[DataFrame], DataFrame]


class _IndexLevel(NamedTuple):
    """One level of the index: its cell count, its router, and the index rows with their cell assignments."""

    cell_count: int
    route: Router
    placed: DataFrame


@dataclass(frozen=True)
class CellIndex:
    """An inverted file (IVF) index in which each query probes only its nearest cells.

    On first use the index is partitioned, hierarchically if needed, into cells of about `cell_rows` rows, which
    later searches reuse. The number of cells to probe is calibrated for each query DataFrame by running an exact
    search on a sample and choosing the probe count that achieves the target `recall`. A hit counts as correct if
    its score is no more than the relative `tolerance` below the exact k-th score.
    """

    index: DataFrame
    search: SearchSpec
    recall: float = 0.96
    tolerance: float = 0.0
    cell_rows: int = ROWS_PER_CELL
    fan_out: int = MAX_CELLS

    def nearest(self, queries: DataFrame) -> DataFrame:
        """Approximate the results of the exact `nearest`. The returned scores are exact.

        Queries with fewer than `k` hits probe progressively more cells, with a full scan as the last resort.
        """
        search = self.search
        materialize_queries = partial(
            materialize, pack_embeddings(search.query_side(queries))
        )
        pending_df, index_count = run_concurrently(
            queries.sparkSession, materialize_queries, lambda: self._total
        )
        query_count = pending_df.count()
        if not query_count or not index_count:
            return nearest(pending_df, self._rows, search)
        probe_counts = self._depths(
            pending_df.sample(
                CALIBRATION_QUERIES / max(CALIBRATION_QUERIES, query_count), seed=1
            )
        )

        leaf_level = self._levels[-1]
        results = []
        expansion = 1
        while not results or probe_counts[-1] * expansion < leaf_level.cell_count:
            routed_df = pending_df
            for level, num_probes in zip(self._levels, probe_counts, strict=True):
                routed_df = materialize(
                    level.route(routed_df, search.query_key, num_probes * expansion)
                )
            hits = materialize(
                nearest_within_cells(
                    explode_cells(routed_df),
                    with_primary_cell(leaf_level.placed),
                    search,
                )
            )
            completed_keys = hits.filter(col("hit_rank") == search.k).select(
                *search.query_key
            )
            query_count -= completed_keys.count()
            if not query_count:
                return reduce(DataFrame.unionByName, results, hits)
            pending_df = materialize(
                pending_df.join(completed_keys, completed_keys.columns, "anti")
            )
            results.append(
                hits.join(
                    pending_df.select(completed_keys.columns),
                    completed_keys.columns,
                    "anti",
                )
            )
            expansion *= _EXPANSION_FACTOR
        return reduce(
            DataFrame.unionByName, results, nearest(pending_df, self._rows, search)
        )

    @cached_property
    def _rows(self) -> DataFrame:
        return materialize(
            _drop_excess_duplicates(
                pack_embeddings(self.search.index_side(self.index)), self.search
            )
        )

    @cached_property
    def _total(self) -> int:
        return self._rows.count()

    @cached_property
    def _levels(self) -> list[_IndexLevel]:
        assigned_df = self._rows
        key = self.search.key
        index_count = self._total
        cell_counts = cells_per_level(index_count // self.cell_rows, self.fan_out)
        levels = []
        for level_number, num_cells in enumerate(cell_counts, 1):
            route = (
                fit_next_level(assigned_df, key, num_cells, index_count)
                if levels
                else top_level(assigned_df, num_cells, index_count)
            )
            assigned_df = materialize(
                route(
                    assigned_df,
                    [key],
                    _PARENT_CELLS if level_number < len(cell_counts) else 1,
                )
            )
            levels.append(_IndexLevel(num_cells, route, assigned_df))
        return levels

    def _depths(self, sample_queries: DataFrame) -> list[int]:
        """Calibrate the number of cells to probe at each level from a sample of queries."""

        def compute_ground_truth() -> DataFrame:
            return materialize(
                _ground_truth_hits(
                    sample_queries, self._rows, self.search, self.tolerance
                )
            )

        ground_truth, levels = run_concurrently(
            sample_queries.sparkSession, compute_ground_truth, lambda: self._levels
        )
        routed_df, probe_counts = sample_queries, []
        for level_number, level in enumerate(levels, 1):
            ranked_cells = level.route(
                routed_df, self.search.query_key, level.cell_count
            )
            max_miss_rate = (1 - self.recall) / _MISS_GROWTH_FACTOR ** (
                len(levels) - level_number
            )
            probe_counts.append(
                _num_probes_for_recall(
                    ranked_cells,
                    ground_truth,
                    level.placed,
                    self.search,
                    1 - max_miss_rate,
                )
            )
            routed_df = ranked_cells.withColumn(
                CELLS, F.slice(CELLS, 1, probe_counts[-1])
            )
        return probe_counts


def make_searcher(
    method: str, index: DataFrame, search: SearchSpec, **options: float
) -> Searcher:
    """Return an `exact` searcher, or an `approximate` one using `options`. Index size never affects the choice."""
    if method == "exact":
        return partial(nearest, index=index, search=search)
    if method == "approximate":
        return CellIndex(index, search, **options).nearest
    raise ValueError(f"A search is 'exact' or 'approximate', not {method!r}.")


def _drop_excess_duplicates(index: DataFrame, search: SearchSpec) -> DataFrame:
    """Drop rows that can never reach the top k because enough duplicates with smaller keys win the tie-break.

    Duplicate vectors always share a cell, so a large group of them would be scanned repeatedly.
    """
    dedup_cols = {search.distinct_by, *(limit.column for limit in search.limits)} - {
        None
    }
    if [limit.comparison for limit in search.limits if limit.column == search.key] == [
        "!="
    ]:
        # This filter excludes one row per query, so keeping one extra duplicate is enough.
        dedup_cols.remove(search.key)
    return top_n_per_key(
        index,
        [xxhash64(EMBEDDING_COL), EMBEDDING_COL, *sorted(dedup_cols)],
        [search.key],
        search.k + 1,
    )


def _ground_truth_hits(
    sample_queries: DataFrame, index: DataFrame, search: SearchSpec, tolerance: float
) -> DataFrame:
    """Return the (query key, index key) pairs that count as correct hits for the calibration queries."""
    hits = nearest(
        sample_queries, index, replace(search, k=search.k + _EXTRA_CALIBRATION_HITS)
    )
    top_k_score = when(col("hit_rank") <= search.k, col("score"))
    with_threshold = hits.withColumn(
        "bar", F.min(top_k_score).over(Window.partitionBy(*search.query_key))
    )
    return with_threshold.filter(
        col("score") >= col("bar") - tolerance * F.abs("bar")
    ).select(*search.query_key, search.key)


def _num_probes_for_recall(
    ranked_cells: DataFrame,
    ground_truth: DataFrame,
    assigned_df: DataFrame,
    search: SearchSpec,
    recall: float,
) -> int:
    """Return how many of their ranked cells the calibration queries must probe to reach the target `recall`."""
    query_key = list(search.query_key)
    hit_cells = ground_truth.join(
        with_primary_cell(assigned_df).select(search.key, CELL), search.key
    )
    # Treat a hit that was pruned at a coarser level as being in the last-ranked cell.
    cell_rank = coalesce(nullifzero(array_position(CELLS, col(CELL))), size(CELLS))
    ranks_df = hit_cells.join(ranked_cells.select(*query_key, CELLS), query_key).select(
        *query_key, cell_rank.alias("depth")
    )
    return (
        top_n_per_key(ranks_df, query_key, ["depth"], search.k)
        .agg(percentile_approx("depth", recall))
        .first()[0]
        or 1
    )
