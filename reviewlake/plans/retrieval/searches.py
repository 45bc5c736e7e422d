"""Extensions to cosine similarity search: metadata and inventory filters, rank fusion and recall measurement."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    explode,
    inline,
    lit,
    size,
    try_divide,
    when,
)

from reviewlake.functions.lists import collect_ordered_list, coalesce_to_empty_array
from reviewlake.functions.vectors import EMBEDDING_COL, score_desc_order
from reviewlake.operators.cells import MAX_CELLS, fit_cells
from reviewlake.operators.matrices import pack_embeddings
from reviewlake.operators.ordered import top_n_per_key
from reviewlake.operators.search import (
    CELL,
    SearchFilter,
    SearchSpec,
    nearest,
    nearest_within_cells,
)
from reviewlake.operators.sizes import materialize_if_large
from reviewlake.operators.skew import skew_join
from reviewlake.plans import crm
from reviewlake.plans.retrieval.vectors import join_vectors_to_features
from reviewlake.session import materialize

REQUEST_KEY = ("request_id",)

REQUEST_FILTERS = (
    SearchFilter("car_type", "=", "car_type"),
    SearchFilter("car_fuel_type", "=", "fuel_type"),
    SearchFilter("car_msrp", "<=", "max_msrp"),
    SearchFilter("car_seats", ">=", "min_seats"),
)

# Standard reciprocal rank fusion constant; it stops a single top rank from outweighing agreement between rankings.
RRF_RANK_CONSTANT = 60

# Fraction of the index that a request may scan at each reduced effort level.
PROBE_FRACTIONS = {"low": 0.04, "medium": 0.2}


def search_with_filters(queries: DataFrame, index: DataFrame, top_k: int) -> DataFrame:
    """Find each request's nearest neighbors among the rows that match its `filters`."""
    search_spec = SearchSpec(
        REQUEST_KEY, top_k, ("car_name", "car_msrp"), limits=REQUEST_FILTERS
    )
    return nearest(
        queries.select(*REQUEST_KEY, "filters.*", EMBEDDING_COL), index, search_spec
    )


def search_in_stock_cars(
    queries: DataFrame,
    vectors: DataFrame,
    features: DataFrame,
    cars: DataFrame,
    top_k: int,
) -> DataFrame:
    """Find each request's nearest feature rows among in-stock cars, with their current price and inventory."""
    in_stock_cars = (
        crm.current_cars(cars)
        .filter("car_current_inventory > 0")
        .selectExpr(
            "car_name",
            "car_msrp AS current_msrp",
            "car_current_inventory AS current_inventory",
        )
    )
    # The vector rows are by far the widest, so join them last to shuffle them at most once.
    index = join_vectors_to_features(
        vectors, skew_join(features.select("id", "car_name"), in_stock_cars, "car_name")
    )
    return nearest(
        queries, index, SearchSpec(REQUEST_KEY, top_k, tuple(in_stock_cars.columns))
    )


def reciprocal_rank_fusion(
    text_hits: DataFrame, vector_hits: DataFrame, top_k: int
) -> DataFrame:
    """Merge two rankings per request using reciprocal rank fusion and keep the `top_k` hits."""

    def rrf_score(rank_col: str) -> Column:
        return coalesce(1 / (RRF_RANK_CONSTANT + col(rank_col)), lit(0.0))

    text_ranks = text_hits.selectExpr(*REQUEST_KEY, "id", "hit_rank AS text_rank")
    vector_ranks = vector_hits.selectExpr(*REQUEST_KEY, "id", "hit_rank AS vector_rank")
    candidates = text_ranks.join(vector_ranks, [*REQUEST_KEY, "id"], "full")
    scored = candidates.withColumn(
        "fused_score", rrf_score("text_rank") + rrf_score("vector_rank")
    )
    top_hits = top_n_per_key(
        scored, REQUEST_KEY, score_desc_order("fused_score", "id"), top_k, "hit_rank"
    )
    return top_hits.select(
        *REQUEST_KEY, "hit_rank", "id", "text_rank", "vector_rank", "fused_score"
    )


def recall_by_effort(queries: DataFrame, index: DataFrame, top_k: int) -> DataFrame:
    """Compute recall@k per request and effort level by comparing hits from the probed cells with exact search."""
    index = materialize_if_large(pack_embeddings(index))
    index_size = index.count()
    cells = fit_cells(
        index, min(MAX_CELLS, 1 + math.isqrt(2 * index_size)), total=index_size
    )
    clustered = materialize(
        index.withColumn(CELL, cells.membership(index.sparkSession)[CELL])
    )

    queries = queries.select(*REQUEST_KEY, EMBEDDING_COL)
    routes = [
        cells.route(
            queries.sparkSession, top_k, max_rows=fraction * index_size
        ).withField("effort", lit(effort))
        for effort, fraction in PROBE_FRACTIONS.items()
    ]
    trials = materialize(queries.select("*", inline(array(*routes))))
    trial_key = [*REQUEST_KEY, "effort"]

    exact_hits = nearest(queries, clustered, SearchSpec(REQUEST_KEY, top_k))
    exact_hits = exact_hits.groupBy(*REQUEST_KEY).agg(
        collect_ordered_list("id", "hit_rank").alias("exact_ids")
    )
    approx_hits = nearest_within_cells(
        trials.withColumn(CELL, explode("cells")),
        clustered,
        SearchSpec(tuple(trial_key), top_k),
    )
    approx_hits = approx_hits.groupBy(trial_key).agg(
        collect_ordered_list("id", "hit_rank").alias("found_ids")
    )

    full_scans = queries.select(
        *REQUEST_KEY, lit("full").alias("effort"), lit(index_size).alias("rows")
    )
    comparison = (
        trials.select(full_scans.columns)
        .union(full_scans)
        .join(exact_hits, list(REQUEST_KEY), "left")
        .join(approx_hits, trial_key, "left")
    )
    exact_ids = coalesce_to_empty_array("exact_ids")
    found_ids = when(col("effort") == "full", exact_ids).otherwise(
        coalesce_to_empty_array("found_ids")
    )
    recall = try_divide(size(array_intersect(exact_ids, found_ids)), size(exact_ids))
    return comparison.select(
        *trial_key,
        exact_ids.alias("exact_ids"),
        found_ids.alias("found_ids"),
        col("rows").alias("examined"),
        coalesce(recall, lit(1.0)).alias("recall"),
    )
