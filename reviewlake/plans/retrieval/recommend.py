"""Retrieval-augmented recommendations: account lookup, description retrieval and model inference."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    isnull,
    min_by,
    struct,
    to_json,
    when,
)

from reviewlake.functions.lists import collect_ordered_list, coalesce_to_empty_array
from reviewlake.functions.templates import render_template
from reviewlake.functions.vectors import EMBEDDING_COL
from reviewlake.models.inference import Embedder, Model, infer_or_raise
from reviewlake.operators.search import FetchFn, SearchSpec, nearest, nearest_then_fetch
from reviewlake.operators.sizes import materialize_if_large
from reviewlake.operators.skew import skew_join
from reviewlake.plans import crm, prompts
from reviewlake.plans.retrieval.index import DESCRIPTION, HIT_COLUMNS
from reviewlake.plans.retrieval.searches import REQUEST_KEY
from reviewlake.plans.retrieval.vectors import join_vectors_to_features
from reviewlake.session import create_literal_df, materialize
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import TableSpec

KNOWN_BUYER_ANSWERS = TableSpec(
    "known_buyer_answers", "Advice for requests that name a buyer.", key=REQUEST_KEY
)
WALK_IN_ANSWERS = TableSpec(
    "walk_in_answers", "Advice for requests with typed preferences.", key=REQUEST_KEY
)

NUM_SUGGESTIONS = 2
NAME_COLUMNS = ["firstname", "lastname"]
HIT_TEMPLATE = "Id: {id}, Name: {car_name}, List Price: {price}, Description: {automated_description}"
ANSWER_COLUMNS = ["status", "ids", "car_names", "best_score", "recommendation"]


def with_account(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join requests to accounts by name, adding `match_count`, `account_id`, `buyer_preference` and `previous_buyer`.

    If several accounts match, use the smallest id. Names are join keys, never SQL text, so quotes need no escaping.
    """
    requested_accounts = skew_join(
        accounts, requests.select(NAME_COLUMNS).distinct(), NAME_COLUMNS, "semi"
    )
    account = struct(*crm.buyer_profile_columns())
    matches = requested_accounts.groupBy(NAME_COLUMNS).agg(
        count("*").alias("match_count"), min_by(account, "id").alias("account")
    )
    joined = skew_join(requests, matches, NAME_COLUMNS, "left").fillna(
        {"match_count": 0}
    )
    return joined.select(*requests.columns, "match_count", "account.*")


def lookup_named_buyers(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Look up the account for each request that has both a first and a last name."""
    return with_account(
        requests.select(*REQUEST_KEY, *NAME_COLUMNS).dropna(subset=NAME_COLUMNS),
        accounts,
    ).drop(*NAME_COLUMNS)


def with_suggestions(
    requests: DataFrame, hits: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate each request's hits in rank order into `ids`, `car_names`, `best_score` and any `extra_aggs`."""
    suggestions = hits.groupBy(*REQUEST_KEY).agg(
        collect_ordered_list("id", "hit_rank").alias("ids"),
        collect_ordered_list("car_name", "hit_rank").alias("car_names"),
        min_by("score", "hit_rank").alias("best_score"),
        *extra_aggs,
    )
    joined = requests.join(suggestions, list(REQUEST_KEY), "left")
    return joined.withColumns(
        {
            "ids": coalesce_to_empty_array("ids"),
            "car_names": coalesce_to_empty_array("car_names"),
        }
    )


def retrieve(
    requests: DataFrame,
    index: DataFrame,
    embedder: Embedder,
    fetch: FetchFn | None = None,
    listed: Sequence[str] = (),
) -> DataFrame:
    """Search the index for each request's `preference`; add the suggestions, their `descriptions` and a `status`.

    Each index column in `listed` is collected into an array of the hits' values, or null if there are no hits.
    `fetch` is passed through to `nearest_then_fetch`.
    """
    queries = materialize(embedder(requests, "preference"))
    hits = nearest_then_fetch(
        queries,
        index,
        SearchSpec(REQUEST_KEY, NUM_SUGGESTIONS, (*HIT_COLUMNS, *listed)),
        fetch,
    )
    hits = hits.withColumn("price", col("car_msrp").try_cast("decimal(38,2)"))
    list_aggs = (collect_ordered_list(name, "hit_rank").alias(name) for name in listed)
    retrieved = with_suggestions(
        queries,
        hits,
        _concat_paragraphs(render_template(HIT_TEMPLATE, hits)).alias("descriptions"),
        *list_aggs,
    )
    status = (
        when(isnull(EMBEDDING_COL), "no_preference")
        .when(isnull("best_score"), "no_hits")
        .otherwise("ok")
    )
    return materialize(retrieved.withColumn("status", status).drop(EMBEDDING_COL))


def generate_recommendations(
    retrieved: DataFrame, model: Model, lake: Lake
) -> DataFrame:
    """Add the model's `recommendation` to the requests for which `retrieve` returned hits.

    A failed model call fails the job, unless the model sets `may_fail`, in which case the status is `no_advice`.
    """
    request = prompts.recommendation_request(col("preference"), col("descriptions"))
    is_ok = col("status") == "ok"
    responses = infer_or_raise(retrieved, when(is_ok, to_json(request)), model, lake)
    status = when(is_ok & isnull("reply"), "no_advice").otherwise(col("status"))
    return responses.withColumn("status", status).withColumnRenamed(
        "reply", "recommendation"
    )


def recommend_for_known_buyers(
    requests: DataFrame,
    accounts: DataFrame,
    index: DataFrame,
    embedder: Embedder,
    model: Model,
    lake: Lake,
) -> DataFrame:
    """Return one recommendation row per request with a buyer name, based on that buyer's account preferences."""
    buyers = lookup_named_buyers(requests, accounts).selectExpr(
        *REQUEST_KEY, "account_id", "buyer_preference AS preference"
    )
    recommendations = generate_recommendations(
        retrieve(buyers, index, embedder), model, lake
    )
    recommendations = recommendations.withColumn(
        "status", when(isnull("account_id"), "no_account").otherwise(col("status"))
    )
    return recommendations.select(*REQUEST_KEY, "account_id", *ANSWER_COLUMNS)


def recommend_for_walk_ins(
    requests: DataFrame,
    index: DataFrame,
    embedder: Embedder,
    model: Model,
    lake: Lake,
    fetch: FetchFn | None = None,
    listed: Sequence[str] = (),
) -> DataFrame:
    """Return one recommendation row per request with preference text. See `retrieve` for `fetch` and `listed`."""
    text_requests = requests.select(*REQUEST_KEY, "preference").dropna(
        subset="preference"
    )
    recommendations = generate_recommendations(
        retrieve(text_requests, index, embedder, fetch, listed), model, lake
    )
    return recommendations.select(*REQUEST_KEY, *ANSWER_COLUMNS, *listed)


def create_single_request(
    spark: SparkSession, preference: str = "", firstname: str = "", lastname: str = ""
) -> DataFrame:
    """Create a single-row requests DataFrame from preference text or a buyer's name."""
    if bool(firstname) != bool(lastname):
        raise ValueError("A buyer needs both a first and a last name.")
    schema = "request_id long, preference string, firstname string, lastname string"
    return create_literal_df(
        spark, [(0, preference or None, firstname or None, lastname or None)], schema
    )


def render_prompts(
    queries: DataFrame, vectors: DataFrame, features: DataFrame, template: str
) -> DataFrame:
    """Render `template` for each query that has hits, from its `preference` and the hits' `descriptions`."""
    descriptions = features.select("id", DESCRIPTION).dropna()
    # Join the description text after the search to keep it out of the search's shuffles.
    hits = materialize_if_large(
        nearest(
            queries,
            join_vectors_to_features(vectors, descriptions.select("id")),
            SearchSpec(REQUEST_KEY, NUM_SUGGESTIONS),
        )
    )
    suggestions = (
        skew_join(hits, descriptions, "id")
        .groupBy(*REQUEST_KEY)
        .agg(
            collect_ordered_list("id", "hit_rank").alias("ids"),
            _concat_paragraphs(col(DESCRIPTION)).alias("descriptions"),
        )
    )
    prompt_inputs = queries.drop(EMBEDDING_COL).join(suggestions, list(REQUEST_KEY))
    return prompt_inputs.select(
        *REQUEST_KEY, "ids", render_template(template, prompt_inputs).alias("prompt")
    )


def _concat_paragraphs(text: Column) -> Column:
    return array_join(collect_ordered_list(text, "hit_rank"), prompts.PARAGRAPH_BREAK)
