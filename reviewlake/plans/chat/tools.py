"""The assistant's tools. Each handles a batch of calls with a single join or search."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json

from reviewlake.functions.lists import collect_ordered_list
from reviewlake.functions.vectors import EMBEDDING_COL
from reviewlake.models.inference import Embedder
from reviewlake.operators.approximate import make_searcher
from reviewlake.operators.search import SearchFilter, SearchSpec
from reviewlake.operators.sizes import materialize_if_large
from reviewlake.operators.skew import skew_join
from reviewlake.plans import crm

CARS_PER_SEARCH = 5

TOOL_RESULT_SCHEMA = "session_id long, result string, ids array<string>"


@dataclass(frozen=True)
class Tool:
    """A tool that the model can call.

    `serve` takes a DataFrame of calls (session_id, account_id, input). It returns at most one row per session:
    session_id, the JSON `result` for the model, and optionally the feature `ids` in that result.
    """

    description: str
    serve: Callable[[DataFrame], DataFrame]


def build_dealer_tools(
    accounts: DataFrame,
    text_index: DataFrame,
    embedder: Embedder,
    vector_index: DataFrame,
    method: str = "approximate",
) -> dict[str, Tool]:
    """Return the tools for buyer preference lookup, text search and finding cars similar to a search hit.

    Each index is prepared lazily on first use and reused in later iterations.
    """
    search_by_text = make_searcher(method, text_index, _car_search_spec())
    search_by_example = make_searcher(
        method,
        vector_index,
        _car_search_spec(SearchFilter("car_name", "!=", "own_name")),
    )

    def get_buyer_preferences(calls: DataFrame) -> DataFrame:
        profiles = skew_join(
            calls, accounts.select(crm.buyer_profile_columns()), "account_id"
        )
        result_json = to_json(
            struct(col("buyer_preference").alias("preferences"), "previous_buyer")
        )
        return profiles.select("session_id", result_json.alias("result"))

    def search_cars(calls: DataFrame) -> DataFrame:
        return _to_tool_result(search_by_text(embedder(calls, "input")))

    def find_similar_cars(calls: DataFrame) -> DataFrame:
        embeddings = vector_index.selectExpr(
            "id AS input", "car_name AS own_name", EMBEDDING_COL
        )
        return _to_tool_result(
            search_by_example(
                materialize_if_large(skew_join(calls, embeddings, "input"))
            )
        )

    return {
        "buyer_preferences": Tool(
            "the preferences stored in this buyer's account; takes no input",
            get_buyer_preferences,
        ),
        "search_cars": Tool(
            "cars whose descriptions match the input text", search_cars
        ),
        "similar_cars": Tool(
            "other cars like the search hit whose id is the input", find_similar_cars
        ),
    }


def _car_search_spec(*filters: SearchFilter) -> SearchSpec:
    return SearchSpec(
        ("session_id",),
        CARS_PER_SEARCH,
        ("car_name", "car_msrp"),
        limits=filters,
        distinct_by="car_name",
    )


def _to_tool_result(hits: DataFrame) -> DataFrame:
    ranked_cars = collect_ordered_list(struct("id", "car_name", "car_msrp"), "hit_rank")
    results = hits.groupBy("session_id").agg(ranked_cars.alias("cars"))
    return results.select(
        "session_id",
        to_json(struct("cars")).alias("result"),
        col("cars.id").alias("ids"),
    )
