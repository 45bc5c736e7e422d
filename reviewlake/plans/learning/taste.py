"""Baseline rating predictor: the global mean plus a buyer bias and a car bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from reviewlake.operators.skew import skew_join
from reviewlake.plans import crm
from reviewlake.session import materialize
from reviewlake.sources.tables import TableSpec

RATING_MODEL = TableSpec(
    "rating_model",
    "Terms whose sum predicts a buyer's rating of a car.",
    key=("side", "name"),
)

# Acts as this many extra neutral ratings per bias, shrinking biases with few ratings towards zero.
L2_REGULARIZATION = 3.0


def valid_ratings(reviews: DataFrame) -> DataFrame:
    """Return the current reviews with an in-range rating and a non-null id, account, car name and creation date."""
    rated = crm.current_reviews(reviews).filter(
        crm.is_on_rating_scale(col("car_rating"))
    )
    return rated.select(
        "id", "account_id", "car_name", "car_rating", "createddate"
    ).dropna()


def fit_bias_terms(ratings: DataFrame, iterations: int = 2) -> DataFrame:
    """Fit a bias (`side`, `name`, `term`) for each `car_name` and `account_id`; car terms include the global mean.

    Solves a ridge regression by alternating between cars and buyers. Each update is a join and a sum, so even a car
    with a third of all ratings is distributed evenly, whereas block matrix factorisation would suffer from the skew.
    """
    ratings = ratings.selectExpr(
        "account_id", "car_name", "CAST(car_rating AS double) AS rating"
    )
    global_mean = ratings.agg(avg("rating")).first()[0] or 0.0

    def solve_biases(
        key_col: str, prior: float, with_fixed_terms: DataFrame
    ) -> DataFrame:
        bias = F.sum(col("rating") - col("term") - prior) / (
            count("*") + L2_REGULARIZATION
        )
        return materialize(
            with_fixed_terms.groupBy(key_col).agg((prior + bias).alias("term"))
        )

    car_terms = solve_biases(
        "car_name", global_mean, ratings.withColumn("term", lit(0.0))
    )
    buyer_terms = solve_biases(
        "account_id", 0.0, skew_join(ratings, car_terms, "car_name")
    )
    for _ in range(iterations - 1):
        car_terms = solve_biases(
            "car_name", global_mean, skew_join(ratings, buyer_terms, "account_id")
        )
        buyer_terms = solve_biases(
            "account_id", 0.0, skew_join(ratings, car_terms, "car_name")
        )
    return car_terms.selectExpr(
        "'car_name' AS side", "car_name AS name", "term"
    ).unionByName(
        buyer_terms.selectExpr("'account_id' AS side", "account_id AS name", "term")
    )


def predict_ratings(pairs: DataFrame, bias_terms: DataFrame) -> DataFrame:
    """Add `predicted_rating` to (account_id, car_name) rows, dropping those with a buyer or car unseen in training."""
    scored = pairs
    for key_col in ("car_name", "account_id"):
        terms = bias_terms.filter(col("side") == key_col).selectExpr(
            f"name AS {key_col}", f"term AS {key_col}_term"
        )
        scored = skew_join(scored, terms, key_col)
    rating = crm.clamp_rating(col("car_name_term") + col("account_id_term"))
    return scored.select(*pairs.columns, rating.alias("predicted_rating"))
