"""Paired evaluation of recommendation quality with and without retrieval, across all requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    posexplode,
    size,
    sqrt,
    stddev,
    try_divide,
    when,
)

from reviewlake.functions.lists import coalesce_to_empty_array
from reviewlake.functions.text import tokenize_lowercase
from reviewlake.models.inference import Embedder, Model
from reviewlake.operators.sizes import materialize_if_large
from reviewlake.operators.skew import skew_join
from reviewlake.plans.retrieval.recommend import (
    NAME_COLUMNS,
    generate_recommendations,
    retrieve,
    with_account,
)
from reviewlake.plans.retrieval.searches import REQUEST_KEY
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import SnapshotTable, TableSpec

TRIAL_KEY = [*REQUEST_KEY, "with_retrieval"]
TRIALS = TableSpec(
    "recommendation_trials",
    "Each request's advice with and without retrieval.",
    key=tuple(TRIAL_KEY),
)

METRICS = ["names_a_real_car", "preference_coverage", "names_the_type_bought"]

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z_SCORE = 1.96


def run_trials(
    requests: DataFrame,
    accounts: DataFrame,
    index: DataFrame,
    embedder: Embedder,
    model: Model,
    lake: Lake,
) -> DataFrame:
    """Generate and store recommendations with and without retrieval for each request with an explicit or stored preference."""
    enriched_requests = with_account(
        requests.select(*REQUEST_KEY, *NAME_COLUMNS, "preference"), accounts
    )
    preferences = enriched_requests.select(
        *REQUEST_KEY, coalesce("preference", "buyer_preference").alias("preference")
    )
    retrieved = retrieve(preferences, index, embedder).filter("status = 'ok'")
    arms = retrieved.withColumn("with_retrieval", explode(array(lit(True), lit(False))))
    arms = arms.withColumn(
        "descriptions", when(col("with_retrieval"), col("descriptions"))
    )
    trials = generate_recommendations(arms, model, lake).select(
        *TRIAL_KEY, "preference", "recommendation"
    )
    return SnapshotTable(lake, TRIALS).replace(trials)


def score_trials(
    trials: DataFrame, features: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Score each response from 0 to 1, or null if a metric does not apply or the model `failed` to respond.

    `names_a_real_car` checks whether the response mentions a car in the feature table. `preference_coverage` is
    the fraction of distinct preference tokens it contains. Quoting any search hit boosts both, but not
    `names_the_type_bought`, which checks whether a mentioned car matches the type the buyer later purchased.
    """
    car_types = features.select("car_name", "car_type").distinct()
    tokenized_names = car_types.select(
        tokenize_lowercase("car_name").alias("phrase"), "car_type"
    ).distinct()
    max_name_tokens = tokenized_names.agg(F.max(size("phrase"))).scalar()
    responses = trials.withColumn("words", tokenize_lowercase("recommendation"))
    valid_purchases = purchases.filter(
        "request_id IS NOT NULL AND is_cancelled IS NOT TRUE"
    ).select(*REQUEST_KEY, "car_name")
    purchased_types = (
        skew_join(valid_purchases, car_types, "car_name")
        .groupBy(*REQUEST_KEY)
        .agg(collect_set("car_type").alias("bought"))
    )

    # Use candidate n-grams as join keys to avoid comparing every response with every car name.
    start_positions = responses.select(*TRIAL_KEY, "words", posexplode("words"))
    token_windows = start_positions.select(
        *TRIAL_KEY, F.slice("words", col("pos") + 1, max_name_tokens).alias("run")
    )
    end_positions = token_windows.select(*TRIAL_KEY, "run", posexplode("run"))
    ngrams = materialize_if_large(
        end_positions.select(
            *TRIAL_KEY, F.slice("run", 1, col("pos") + 1).alias("phrase")
        )
    )
    mentioned_types = (
        skew_join(ngrams, tokenized_names, "phrase")
        .groupBy(TRIAL_KEY)
        .agg(collect_set("car_type").alias("named"))
    )

    preference_tokens = array_distinct(tokenize_lowercase("preference"))
    failed = isnull("recommendation")
    scores = (
        isnotnull("named"),
        try_divide(
            size(array_intersect(preference_tokens, "words")), size(preference_tokens)
        ),
        when(
            size("bought") > 0,
            arrays_overlap("bought", coalesce_to_empty_array("named")),
        ),
    )
    metrics = (
        when(~failed, score.cast("double")).alias(name)
        for name, score in zip(METRICS, scores, strict=True)
    )
    joined = responses.join(mentioned_types, TRIAL_KEY, "left").join(
        purchased_types, list(REQUEST_KEY), "left"
    )
    return joined.select(*TRIAL_KEY, failed.alias("failed"), *metrics)


def compare_arms(scores: DataFrame) -> DataFrame:
    """Summarize each metric with per-arm means, win/loss counts and a `verdict` from the paired difference's 95% CI."""

    def get_arm_score(with_retrieval: bool) -> Column:
        return F.max(when(col("with_retrieval") == with_retrieval, col("value")))

    grouped_scores = scores.unpivot(
        [*TRIAL_KEY, "failed"], METRICS, "metric", "value"
    ).groupBy(*REQUEST_KEY, "metric")
    paired_scores = grouped_scores.agg(
        get_arm_score(True).alias("aided"),
        get_arm_score(False).alias("unaided"),
        F.max("failed").alias("failed"),
    )
    gain = col("aided") - col("unaided")
    summary = paired_scores.groupBy("metric").agg(
        count(gain).alias("requests"),
        count_if("failed").alias("failed_requests"),
        avg(when(gain.isNotNull(), col("aided"))).alias("mean_with_retrieval"),
        avg(when(gain.isNotNull(), col("unaided"))).alias("mean_without_retrieval"),
        count_if(gain > 0).alias("better"),
        count_if(gain < 0).alias("worse"),
        avg(gain).alias("mean_gain"),
        (CONFIDENCE_Z_SCORE * stddev(gain) / sqrt(nullifzero(count(gain)))).alias(
            "gain_margin"
        ),
    )
    verdict = (
        when(col("mean_gain") > col("gain_margin"), "retrieval_better")
        .when(col("mean_gain") < -col("gain_margin"), "retrieval_worse")
        .otherwise("undecided")
    )
    return summary.withColumn("verdict", verdict)
