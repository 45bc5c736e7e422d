"""Validation, auditing and clustering of the hosted model's embedding vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    when,
)

from reviewlake.functions.vectors import (
    EMBEDDING_COL,
    HOSTED_DIMENSIONS,
    is_valid_vector,
    l2_normalize,
    l2_norm,
)
from reviewlake.operators.approximate import make_searcher
from reviewlake.operators.cells import fit_cells
from reviewlake.operators.search import CELL, SearchFilter, SearchSpec, nearest
from reviewlake.session import materialize
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import SnapshotTable, TableSpec

CAR_VECTORS = TableSpec(
    "car_vectors", "The mean description vector of each car.", key=("car_name",)
)
CELL_CENTROIDS = TableSpec(
    "index_cell_centres", "The centre and size of each cell of the index.", key=(CELL,)
)
CELL_MEMBERS = TableSpec(
    "index_cells",
    "Description vectors, partitioned by cell.",
    key=("id",),
    partition_by=(CELL,),
)

UNIT_NORM_TOLERANCE = 0.01

# Convergence threshold: clustering stops once at most this fraction of rows would move to another centroid.
MAX_REASSIGNED_FRACTION = 0.02


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep the rows whose `embedding` is valid for search."""
    return vectors.filter(is_valid_vector(EMBEDDING_COL))


def request_vectors(requests: DataFrame) -> DataFrame:
    """Return the requests with a valid `query_vector`, renamed to `embedding`."""
    return filter_valid_vectors(
        requests.withColumnRenamed("query_vector", EMBEDDING_COL)
    )


def join_vectors_to_features(vectors: DataFrame, features: DataFrame) -> DataFrame:
    """Inner join valid vectors to their feature rows on `id`."""
    return filter_valid_vectors(vectors).join(features, "id")


def audit_vectors(vectors: DataFrame, features: DataFrame) -> DataFrame:
    """Validate vectors against the feature table and return each failing id with its first matching `problem`."""
    is_unnormalized = F.abs(l2_norm(EMBEDDING_COL) - 1) > UNIT_NORM_TOLERANCE
    vector_error = when(~is_valid_vector(EMBEDDING_COL), "unusable").when(
        is_unnormalized, "not_unit"
    )
    has_text = coalesce(col("automated_description") != "", lit(False))
    vector_checks = vectors.select(
        "id", lit(True).alias("has_vector"), vector_error.alias("flaw")
    )
    joined = features.select("id", "car_name", has_text.alias("has_text")).join(
        vector_checks, "id", "full"
    )
    problem = (
        when(isnull("has_text"), "orphan")
        .when(col("has_text") & isnull("has_vector"), "missing")
        .when(~col("has_text") & col("has_vector"), "no_text")
        .otherwise(col("flaw"))
    )
    return joined.select("id", "car_name", problem.alias("problem")).dropna(
        subset="problem"
    )


def mean_vector_per_car(feature_vectors: DataFrame) -> DataFrame:
    """Average each car's unit vectors. `coherence` is the mean's L2 norm, which is 1 if all directions are equal."""
    # Use one plain sum per dimension so Spark can partially aggregate before the shuffle.
    means_sql = ", ".join(
        f"sum({EMBEDDING_COL}[{dim}] * scale) / count(*)"
        for dim in range(HOSTED_DIMENSIONS)
    )
    scaled = feature_vectors.withColumn("scale", 1 / l2_norm(EMBEDDING_COL))
    cars = scaled.groupBy("car_name").agg(
        count("*").alias("vectors"), expr(f"array({means_sql})").alias(EMBEDDING_COL)
    )
    return cars.withColumn("coherence", l2_norm(EMBEDDING_COL))


def find_similar_cars(mean_vectors: DataFrame, top_k: int, method: str) -> DataFrame:
    """Find each car's `top_k` nearest neighbors, excluding itself. Results may be approximate, depending on `method`."""
    cars = materialize(mean_vectors.select("car_name", EMBEDDING_COL))
    search_spec = SearchSpec(
        ("car_name",),
        top_k,
        key="similar_car",
        limits=(SearchFilter("similar_car", "!=", "car_name"),),
    )
    return make_searcher(
        method, cars.withColumnRenamed("car_name", "similar_car"), search_spec
    )(cars)


def cluster_and_store_vectors(
    vectors: DataFrame, num_cells: int, lake: Lake
) -> DataFrame:
    """Cluster valid vectors; store the centroids, and the unit vectors partitioned by `cell` with their `distance`."""
    cells = fit_cells(vectors, num_cells, MAX_REASSIGNED_FRACTION)
    clustered = vectors.select(
        "id",
        l2_normalize(EMBEDDING_COL).alias(EMBEDDING_COL),
        cells.membership(lake.spark).alias("place"),
    )
    SnapshotTable(lake, CELL_CENTROIDS).replace(cells.table(lake.spark))
    return SnapshotTable(lake, CELL_MEMBERS).replace(
        clustered.select("id", EMBEDDING_COL, "place.*").hint("rebalance", CELL)
    )


def cluster_personas(
    preferences: DataFrame, vectors: DataFrame, num_personas: int
) -> DataFrame:
    """Cluster valid preference vectors into personas and suggest the vector nearest to each persona's centroid."""
    spark = preferences.sparkSession
    cells = fit_cells(preferences, num_personas, MAX_REASSIGNED_FRACTION)
    top_hits = nearest(cells.table(spark), vectors, SearchSpec((CELL,), 1)).select(
        CELL, col("id").alias("suggested_id")
    )
    # One row per persona, so this is small enough to broadcast.
    profiles = broadcast(
        cells.table(spark).select(CELL, "size").join(top_hits, CELL, "left")
    )
    members = preferences.select("id", cells.membership(spark)[CELL].alias(CELL)).join(
        profiles, CELL, "left"
    )
    return members.selectExpr(
        "id AS account_id", f"{CELL} AS persona", "size AS persona_size", "suggested_id"
    )
