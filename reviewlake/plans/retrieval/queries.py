"""Indexing, search and recommendation jobs that read from a directory of exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, when

from reviewlake.functions.text import words
from reviewlake.functions.vectors import EMBEDDING_COL, l2_normalize
from reviewlake.models.inference import Embedder, Model
from reviewlake.models.standins import ADVISER, word_counts
from reviewlake.operators.approximate import make_searcher
from reviewlake.operators.search import SearchSpec, nearest, nearest_then_fetch
from reviewlake.plans import prompts
from reviewlake.plans.retrieval import evaluation, recommend, searches, vectors
from reviewlake.plans.retrieval.index import (
    EMBEDDED_IN,
    FEATURE_INDEX,
    HIT_COLUMNS,
    open_description_index,
    load_index_or_embed,
)
from reviewlake.plans.retrieval.recommend import NUM_SUGGESTIONS
from reviewlake.plans.retrieval.searches import REQUEST_KEY
from reviewlake.sources.exports import read_export, read_exports
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import SnapshotTable, TableSpec

ACCOUNT_VECTORS = TableSpec(
    "account_vectors",
    "The embedding of each account's preferences.",
    key=("account_id",),
)
ACCOUNT_SUGGESTIONS = TableSpec(
    "account_suggestions", "Suggested cars per account.", key=("account_id", "hit_rank")
)

HITS = 5
FUSED_LIST_LENGTH = 20
INDEX_CELLS = 64
PERSONAS = 12

# Relative tolerance within which a precomputed suggestion's score counts as matching the exact result's.
SUGGESTION_TOLERANCE = 0.05


def _request_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.request_vectors(read_export(spark, data_dir, "buyer_requests"))


def _feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.filter_valid_vectors(read_export(spark, data_dir, "feature_vectors"))


def _preference_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.filter_valid_vectors(
        read_export(spark, data_dir, "preference_vectors")
    )


def _described_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.join_vectors_to_features(
        *read_exports(spark, data_dir, "feature_vectors", "car_features")
    )


def vector_index_build(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    embedder: Embedder = word_counts,
) -> DataFrame:
    """Build a vector index of the feature table's descriptions, unless it already exists in the lake."""
    index = open_description_index(lake or Lake.scratch(spark), FEATURE_INDEX, embedder)
    index.build(read_export(spark, data_dir, "car_features"))
    return index.rows().select("id", "car_name", "car_msrp", EMBEDDING_COL)


def vector_index_sync(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    embedder: Embedder = word_counts,
) -> DataFrame:
    """Apply pending feature writes to the index; `origin` marks the vectors reused from the initial build."""
    index = open_description_index(lake or Lake.scratch(spark), FEATURE_INDEX, embedder)
    index.build(read_export(spark, data_dir, "car_features"))
    index.sync(read_export(spark, data_dir, "feature_writes"))
    origin = when(col(EMBEDDED_IN) == 0, "kept").otherwise("embedded")
    return index.rows().select(
        "id", "car_name", "car_msrp", EMBEDDING_COL, origin.alias("origin")
    )


def vector_index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vectors that are missing, orphaned, invalid or not unit-normalized."""
    return vectors.audit_vectors(
        *read_exports(spark, data_dir, "feature_vectors", "car_features")
    )


def vector_index_cells(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Cluster the description vectors into 64 cells and write them partitioned by cell."""
    clustered = vectors.cluster_and_store_vectors(
        _feature_vectors(spark, data_dir), INDEX_CELLS, lake or Lake.scratch(spark)
    )
    return clustered.select("id", "cell", "distance")


def car_vectors(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store one mean vector per car, as a smaller index that returns each car once."""
    mean_vectors = vectors.mean_vector_per_car(_described_vectors(spark, data_dir))
    return SnapshotTable(lake or Lake.scratch(spark), vectors.CAR_VECTORS).replace(
        mean_vectors
    )


def embed_buyer_preferences(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    embedder: Embedder = word_counts,
) -> DataFrame:
    """Embed each account's preference text and store it as an L2-normalized query vector."""
    accounts = read_export(spark, data_dir, "accounts").selectExpr(
        "id AS account_id", "preferences__c"
    )
    embedded = embedder(accounts, "preferences__c").select(
        "account_id",
        coalesce(array_size(words("preferences__c")), lit(0)).alias("word_count"),
        l2_normalize(EMBEDDING_COL).alias(EMBEDDING_COL),
    )
    return SnapshotTable(lake or Lake.scratch(spark), ACCOUNT_VECTORS).replace(embedded)


def buyer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the account, preferences and previous-buyer flag for each request with a buyer name."""
    return recommend.lookup_named_buyers(
        *read_exports(spark, data_dir, "buyer_requests", "accounts")
    )


def search_by_text(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    embedder: Embedder = word_counts,
    columns: Sequence[str] = HIT_COLUMNS,
    count: int = NUM_SUGGESTIONS,
    index: str = FEATURE_INDEX,
) -> DataFrame:
    """Return the selected columns for the descriptions nearest to each request's preference text."""
    requests, features = read_exports(spark, data_dir, "buyer_requests", "car_features")
    queries = embedder(
        requests.select(*REQUEST_KEY, "preference").dropna(), "preference"
    )
    index_df = load_index_or_embed(features, embedder, lake, index)
    return nearest_then_fetch(
        queries, index_df, SearchSpec(REQUEST_KEY, count, tuple(columns))
    )


def search_by_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five exact nearest neighbors of each request's vector."""
    return nearest(
        _request_vectors(spark, data_dir),
        _feature_vectors(spark, data_dir),
        SearchSpec(REQUEST_KEY, HITS),
    )


def search_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's five nearest descriptions that match its type, fuel, price and seat filters."""
    return searches.search_with_filters(
        _request_vectors(spark, data_dir), _described_vectors(spark, data_dir), HITS
    )


def search_distinct_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two distinct cars per request, ranking each car by its nearest description."""
    search_spec = SearchSpec(
        REQUEST_KEY, NUM_SUGGESTIONS, ("car_name",), distinct_by="car_name"
    )
    hits = nearest(
        _request_vectors(spark, data_dir),
        _described_vectors(spark, data_dir),
        search_spec,
    )
    return hits.select(*REQUEST_KEY, "hit_rank", "car_name", "id", "score")


def search_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's five nearest descriptions of cars currently in stock."""
    tables = read_exports(spark, data_dir, "feature_vectors", "car_features", "cars")
    return searches.search_in_stock_cars(
        _request_vectors(spark, data_dir), *tables, HITS
    )


def search_hybrid(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    embedder: Embedder = word_counts,
) -> DataFrame:
    """Combine each request's text and vector search results using reciprocal rank fusion."""
    text_hits = search_by_text(
        spark, data_dir, lake, embedder, columns=(), count=FUSED_LIST_LENGTH
    )
    search_spec = SearchSpec(REQUEST_KEY, FUSED_LIST_LENGTH)
    vector_hits = nearest(
        _request_vectors(spark, data_dir),
        _described_vectors(spark, data_dir),
        search_spec,
    )
    return searches.reciprocal_rank_fusion(text_hits, vector_hits, HITS)


def search_approximate(
    spark: SparkSession, data_dir: str, method: str = "approximate"
) -> DataFrame:
    """Return each account's top five descriptions by approximate search, for inputs too large to cross join."""
    accounts = _preference_vectors(spark, data_dir).withColumnRenamed(
        "id", "account_id"
    )
    return make_searcher(
        method, _feature_vectors(spark, data_dir), SearchSpec(("account_id",), HITS)
    )(accounts)


def search_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recall per request at low, medium and full search effort."""
    return searches.recall_by_effort(
        _request_vectors(spark, data_dir), _feature_vectors(spark, data_dir), HITS
    )


def similar_cars(
    spark: SparkSession, data_dir: str, method: str = "approximate"
) -> DataFrame:
    """Return each car's five most similar alternatives, using approximate search by default."""
    return vectors.find_similar_cars(
        vectors.mean_vector_per_car(_described_vectors(spark, data_dir)), HITS, method
    )


def buyer_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into twelve personas and find the description nearest to each centroid."""
    return vectors.cluster_personas(
        _preference_vectors(spark, data_dir),
        _feature_vectors(spark, data_dir),
        PERSONAS,
    )


def recommendation_prompts(
    spark: SparkSession, data_dir: str, template: str = prompts.RECOMMENDATION_TEMPLATE
) -> DataFrame:
    """Render a prompt for each request with preference text, using the two descriptions nearest to its vector."""
    queries = _request_vectors(spark, data_dir).dropna(subset="preference")
    tables = read_exports(spark, data_dir, "feature_vectors", "car_features")
    return recommend.render_prompts(queries, *tables, template)


def recommend_known_buyers(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    embedder: Embedder = word_counts,
    adviser: Model = ADVISER,
    index: str = FEATURE_INDEX,
    firstname: str = "",
    lastname: str = "",
) -> DataFrame:
    """Generate recommendations for named buyers from their account preferences and the two nearest descriptions.

    If a name is given, process only that buyer and leave the stored recommendations unchanged.
    """
    requests, accounts, features = read_exports(
        spark, data_dir, "buyer_requests", "accounts", "car_features"
    )
    index_df = load_index_or_embed(features, embedder, lake, index)
    lake = lake or Lake.scratch(spark)
    if firstname or lastname:
        buyer_request = recommend.create_single_request(
            spark, firstname=firstname, lastname=lastname
        )
        return recommend.recommend_for_known_buyers(
            buyer_request, accounts, index_df, embedder, adviser, lake
        )
    recommendations = recommend.recommend_for_known_buyers(
        requests, accounts, index_df, embedder, adviser, lake
    )
    return SnapshotTable(lake, recommend.KNOWN_BUYER_ANSWERS).replace(recommendations)


def recommend_walk_in_buyers(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    embedder: Embedder = word_counts,
    adviser: Model = ADVISER,
    index: str = FEATURE_INDEX,
    wish: str = "",
) -> DataFrame:
    """Generate recommendations for buyers without an account from preference text and the two nearest descriptions.

    If `wish` is given, process only that preference text and leave the stored recommendations unchanged.
    """
    requests, features = read_exports(spark, data_dir, "buyer_requests", "car_features")
    index_df = load_index_or_embed(features, embedder, lake, index)
    lake = lake or Lake.scratch(spark)
    if wish:
        return recommend.recommend_for_walk_ins(
            recommend.create_single_request(spark, wish),
            index_df,
            embedder,
            adviser,
            lake,
        )
    recommendations = recommend.recommend_for_walk_ins(
        requests, index_df, embedder, adviser, lake
    )
    return SnapshotTable(lake, recommend.WALK_IN_ANSWERS).replace(recommendations)


def recommend_all_buyers(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    embedder: Embedder = word_counts,
    method: str = "approximate",
) -> DataFrame:
    """Precompute and store two suggestions per account, using approximate search by default."""
    accounts, features = read_exports(spark, data_dir, "accounts", "car_features")
    queries = embedder(
        accounts.selectExpr("id AS account_id", "preferences__c").dropna(),
        "preferences__c",
    )
    search_spec = SearchSpec(("account_id",), NUM_SUGGESTIONS, ("car_name",))
    hits = make_searcher(
        method,
        load_index_or_embed(features, embedder, lake),
        search_spec,
        tolerance=SUGGESTION_TOLERANCE,
    )(queries)
    return SnapshotTable(lake or Lake.scratch(spark), ACCOUNT_SUGGESTIONS).replace(hits)


def recommendation_quality_comparison(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    embedder: Embedder = word_counts,
    adviser: Model = ADVISER,
) -> DataFrame:
    """Compare recommendation quality with and without retrieved descriptions, returning one row per metric."""
    requests, accounts, features = read_exports(
        spark, data_dir, "buyer_requests", "accounts", "car_features"
    )
    index = load_index_or_embed(features, embedder, lake)
    trials = evaluation.run_trials(
        requests, accounts, index, embedder, adviser, lake or Lake.scratch(spark)
    )
    scores = evaluation.score_trials(
        trials, features, read_export(spark, data_dir, "purchases")
    )
    return evaluation.compare_arms(scores).withColumn("model", lit(adviser.name))
