"""Model training jobs that run on a directory of exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reviewlake.functions.text import WORD_PATTERN
from reviewlake.plans.learning import embedding, taste, text_models
from reviewlake.session import materialize
from reviewlake.sources.exports import read_export
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import SnapshotTable

REVIEWS_TEST_FROM = date(2025, 10, 1)
ACCOUNTS_TEST_FROM = date(2025, 7, 1)


def rating_from_text(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    test_from: date = REVIEWS_TEST_FROM,
    iterations: int = text_models.MAX_ITERATIONS,
) -> DataFrame:
    """Predict each review's rating from its text, including reviews dropped from silver for a missing rating."""
    reviews = read_export(spark, data_dir, "car_reviews")
    return text_models.estimate_ratings(
        reviews, test_from, lake or Lake.scratch(spark), iterations
    )


def previous_buyer_model(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    test_from: date = ACCOUNTS_TEST_FROM,
    iterations: int = text_models.MAX_ITERATIONS,
) -> DataFrame:
    """Predict from preference text whether each account is a previous buyer, including those with a missing flag."""
    accounts = read_export(spark, data_dir, "accounts")
    return text_models.estimate_previous_buyers(
        accounts, test_from, lake or Lake.scratch(spark), iterations
    )


def buyer_car_rating_model(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    test_from: date = REVIEWS_TEST_FROM,
) -> DataFrame:
    """Fit and store the buyer-car rating model, and return predictions for reviews from `test_from` onwards."""
    ratings = materialize(
        taste.valid_ratings(read_export(spark, data_dir, "car_reviews"))
    )
    is_training = col("createddate") < lit(test_from)
    table = SnapshotTable(lake or Lake.scratch(spark), taste.RATING_MODEL)
    bias_terms = table.replace(taste.fit_bias_terms(ratings.filter(is_training)))
    return taste.predict_ratings(
        ratings.filter(~is_training).drop("createddate"), bias_terms
    )


def learned_text_embedding(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Fit a text embedding model on the descriptions, store it, and return each description's embedding."""
    text_col = "automated_description"
    features = read_export(spark, data_dir, "car_features").select(
        "id", "car_name", "car_type", text_col
    )
    features = features.filter(col(text_col).rlike(WORD_PATTERN))
    table = SnapshotTable(lake or Lake.scratch(spark), embedding.WORD_VECTORS)
    embedder = embedding.word_vector_embedder(
        table.replace(embedding.fit_word_vectors(features, text_col))
    )
    return embedder(features, text_col).drop(text_col)
