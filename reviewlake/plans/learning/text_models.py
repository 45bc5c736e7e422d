"""Linear models that predict a review's rating or an account's previous-buyer flag from a single text column.

The train/test split is time-based, so the `test` rows measure performance on data newer than the training set.
"""

import logging
from datetime import date

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from reviewlake.functions.text import tokenize_lowercase
from reviewlake.plans import crm
from reviewlake.session import materialize
from reviewlake.sources.lake import Lake

NUM_HASH_FEATURES = 2**14
MAX_ITERATIONS = 15

_log = logging.getLogger(__name__)


def _with_word_features(df: DataFrame, text_col: str) -> DataFrame:
    """Replace the text column with `features`, a hashed, L2-normalised binary bag-of-words vector."""
    tokenized = df.withColumn("words", tokenize_lowercase(text_col))
    hashed = HashingTF(
        inputCol="words",
        outputCol="present",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    ).transform(tokenized)
    return (
        Normalizer(inputCol="present", outputCol="features")
        .transform(hashed)
        .drop(text_col, "words", "present")
    )


def _fit_and_save(
    estimator: Estimator, training: DataFrame, lake: Lake, name: str
) -> Transformer:
    """Fit, save and reload a model. Reloading drops the training summary, which cannot be serialised for tasks."""
    model = estimator.fit(training)
    model_dir = lake.dated_folder("models", name)
    if model.summary.totalIterations >= model.getMaxIter():
        _log.warning(
            "%s used all its %d iterations, and may not have converged.",
            name,
            model.getMaxIter(),
        )
    model.write().session(lake.spark).save(model_dir)
    return type(model).read().session(lake.spark).load(model_dir)


def estimate_ratings(
    reviews: DataFrame, test_from: date, lake: Lake, iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return a `predicted_rating` for each current review with text, training on those created before `test_from`."""
    split = (
        when(~crm.is_on_rating_scale(col("car_rating")), "unrated")
        .when(col("createddate") < lit(test_from), "train")
        .otherwise("test")
    )
    texts = crm.current_reviews(reviews).select(
        "id", split.alias("data_split"), "car_rating", "car_review"
    )
    features = materialize(
        _with_word_features(texts.dropna(subset="car_review"), "car_review")
    )
    training = features.filter("data_split = 'train'")
    if training.isEmpty():
        scored = features.withColumn("prediction", lit(sum(crm.RATING_SCALE) / 2))
    else:
        ridge = LinearRegression(
            labelCol="car_rating", regParam=0.1, maxIter=iterations, solver="l-bfgs"
        )
        scored = _fit_and_save(ridge, training, lake, "rating_from_text").transform(
            features
        )
    predicted_rating = crm.clamp_rating(col("prediction"))
    return scored.select(
        "id", "data_split", "car_rating", predicted_rating.alias("predicted_rating")
    )


def estimate_previous_buyers(
    accounts: DataFrame, test_from: date, lake: Lake, iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return the previous-buyer `probability` for each account with preferences, training on older accounts."""
    split = (
        when(isnull("previous_buyer__c"), "unknown")
        .when(col("systemmodstamp") < lit(test_from), "train")
        .otherwise("test")
    )
    texts = accounts.dropna(subset="preferences__c").select(
        col("id").alias("account_id"),
        split.alias("data_split"),
        col("previous_buyer__c").alias("previous_buyer"),
        "preferences__c",
    )
    features = materialize(_with_word_features(texts, "preferences__c"))
    training = features.filter("data_split = 'train'").withColumn(
        "label", col("previous_buyer").cast("double")
    )
    if training.isEmpty():
        scored = features.withColumn("probability", lit(0.5))
    else:
        logistic = LogisticRegression(
            regParam=0.001, standardization=False, maxIter=iterations, family="binomial"
        )
        scored = _fit_and_save(logistic, training, lake, "previous_buyer").transform(
            features
        )
        scored = scored.withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    return scored.select("account_id", "data_split", "previous_buyer", "probability")
