"""Tests for exact and approximate vector search against a brute-force reference."""

import math
import operator
import random
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from reviewlake.operators import approximate
from reviewlake.operators.levels import cells_per_level
from reviewlake.operators.search import (
    BLOCK_ROWS_CONF,
    SearchFilter,
    SearchSpec,
    nearest,
    nearest_then_fetch,
)
from reviewlake.session import materialize
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    physical_plan,
    records,
    settings,
)

COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<=": operator.le,
    ">=": operator.ge,
}

SEARCHES = {
    "plain": SearchSpec(("query",), 3),
    "more than there are": SearchSpec(("query",), 500),
    "limited": SearchSpec(
        ("query",),
        3,
        ("seats",),
        limits=(
            SearchFilter("seats", ">=", "least"),
            SearchFilter("name", "!=", "own"),
        ),
    ),
    "distinct": SearchSpec(("query",), 3, ("name",), distinct_by="name"),
}
EXECUTION_PATH_SETTINGS = {
    "broadcast": {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"},
    "tiles": {BLOCK_ROWS_CONF: "16"},
}


@pytest.fixture(scope="module")
def small(spark):
    """Return query and index DataFrames with few distinct vector directions, so that most scores tie."""
    rng = random.Random(2)

    def make_vector():
        vector = [float(rng.randint(-2, 2)) for _ in range(3)]
        return rng.choice(
            [vector] * 6
            + [[1.0, 1.0, 0.0]] * 4
            + [None, [0.0] * 3, [math.nan, 1.0, 1.0]]
        )

    def make_rows(prefixes, num_rows):
        return [
            (
                f"{rng.choice(prefixes)}{i}",
                rng.choice([None, *"abcde"]),
                rng.choice([None, 2, 5, 7]),
                make_vector(),
            )
            for i in range(num_rows)
        ]

    queries = spark.createDataFrame(
        make_rows("q", 40),
        "query string, own string, least int, embedding array<float>",
    )
    index = spark.createDataFrame(
        make_rows("iIéＷ🚗", 150),
        "id string, name string, seats int, embedding array<float>",
    )
    return materialize(queries), materialize(index.coalesce(2))


def brute_force_search(queries, index, search):
    def cosine_similarity(left, right):
        norm_product = math.hypot(*left or []) * math.hypot(*right or [])
        return math.sumprod(left, right) / norm_product if norm_product > 0 else None

    def matches_filter(predicate, query, row):
        bound = query[predicate.bound]
        value = row[predicate.column]
        return bound is None or (
            value is not None and COMPARISONS[predicate.comparison](value, bound)
        )

    for query in queries:
        candidates = [
            row
            for row in index
            if all(matches_filter(predicate, query, row) for predicate in search.limits)
        ]
        scored = [
            row | {"score": cosine_similarity(query["embedding"], row["embedding"])}
            for row in candidates
        ]
        valid_rows = [row for row in scored if row["score"] is not None]
        best_by_key = {}
        for row in sorted(
            valid_rows, key=lambda row: (-round(row["score"], 9), row["id"])
        ):
            best_by_key.setdefault(row[search.distinct_by or "id"], row)
        for rank, row in enumerate(list(best_by_key.values())[: search.k], 1):
            projected = {name: row[name] for name in ("id", *search.columns, "score")}
            yield {"query": query["query"], "hit_rank": rank} | projected


@pytest.mark.parametrize("path", EXECUTION_PATH_SETTINGS)
@pytest.mark.parametrize("name", SEARCHES)
def test_nearest_matches_brute_force(spark, small, name, path):
    with settings(spark, EXECUTION_PATH_SETTINGS[path]):
        hits = records(nearest(*small, SEARCHES[name]))
    assert_same_rows(
        hits, list(brute_force_search(*map(records, small), SEARCHES[name]))
    )


def test_queries_are_broadcast_only_when_they_fit_in_one_block(spark, small):
    assert "FlatMapCoGroups" not in physical_plan(nearest(*small, SEARCHES["plain"]))
    with settings(spark, EXECUTION_PATH_SETTINGS["tiles"]):
        assert "FlatMapCoGroups" in physical_plan(nearest(*small, SEARCHES["plain"]))


def test_result_columns_are_validated_case_insensitively(small):
    hit = records(nearest(*small, SearchSpec(("query",), 1, ("id", "Name"))))[0]
    assert list(hit) == ["query", "hit_rank", "id", "Name", "score"]
    with pytest.raises(ValueError, match="no column"):
        nearest(*small, SearchSpec(("query",), 1, ("price",)))


@pytest.mark.parametrize(
    ("cells", "fan_out", "expected"),
    [(0, 8, [1]), (8, 8, [8]), (9, 8, [3, 9]), (10**9, 2048, [10**3, 10**6, 10**9])],
)
def test_cells_per_level_grows_geometrically_to_target(cells, fan_out, expected):
    assert cells_per_level(cells, fan_out) == expected


@pytest.mark.parametrize(
    ("fan_out", "limits"),
    [(64, ()), (64, (SearchFilter("id", "!=", "query"),)), (8, ()), (4, ())],
    ids=["one level", "one level, other rows", "two levels", "three levels"],
)
def test_approximate_search_scores_few_pairs_despite_duplicate_vectors(
    spark, fan_out, limits, monkeypatch
):
    rng = np.random.default_rng(4)
    num_rows = 3000
    k = 5
    embeddings = rng.normal(size=(30, 16))[
        rng.integers(30, size=num_rows)
    ] + rng.normal(size=(num_rows, 16))
    embeddings[::3] = embeddings[0]
    index = materialize(
        spark.createDataFrame(
            pa.table({"id": range(num_rows), "embedding": list(embeddings)})
        )
    )

    cell_search_spy = Mock(wraps=approximate.nearest_within_cells)
    monkeypatch.setattr(approximate, "nearest_within_cells", cell_search_spy)
    with settings(spark, LARGE_DATA_SETTINGS | {BLOCK_ROWS_CONF: "500"}):
        queries = index.withColumnRenamed("id", "query")
        search = SearchSpec(("query",), k, limits=limits)
        hits = (
            approximate.CellIndex(index, search, cell_rows=50, fan_out=fan_out)
            .nearest(queries)
            .toPandas()
        )
    query_cells_df, index_cells_df, _ = cell_search_spy.call_args_list[0].args
    assert index_cells_df.count() == num_rows - num_rows // 3 + k + 1
    assert (
        query_cells_df.select("cell")
        .join(index_cells_df.select("cell"), "cell")
        .count()
        < num_rows**2 / 10
    )

    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    if limits:
        np.fill_diagonal(similarities, -2)
    assert len(hits) == len(hits.drop_duplicates(["query", "id"])) == num_rows * k
    assert np.allclose(hits["score"], similarities[hits["query"], hits["id"]])
    in_exact_top_k = hits["score"] >= np.sort(similarities)[hits["query"], -k] - 1e-6
    assert in_exact_top_k.mean() > 0.93


def test_queries_with_too_few_hits_fall_back_to_exact_search(spark, small):
    (queries, index), search = small, SEARCHES["limited"]
    with settings(spark, EXECUTION_PATH_SETTINGS["tiles"]):
        hits = records(
            approximate.CellIndex(index, search, recall=0.1, cell_rows=2).nearest(
                queries
            )
        )
    exact_hits = brute_force_search(*map(records, small), search)
    assert Counter(hit["query"] for hit in hits) == Counter(
        hit["query"] for hit in exact_hits
    )


def test_cell_index_is_built_lazily_and_reused(spark, monkeypatch):
    embeddings = np.random.default_rng(1).normal(size=(200, 8))
    index = materialize(
        spark.createDataFrame(
            pa.table({"id": range(200), "embedding": list(embeddings)})
        )
    )
    top_level_spy = Mock(wraps=approximate.top_level)
    monkeypatch.setattr(approximate, "top_level", top_level_spy)
    searcher = approximate.make_searcher(
        "approximate", index, SearchSpec(("query",), 1), cell_rows=20, recall=1.0
    )
    assert not top_level_spy.called
    for start in (0, 100):
        hits = records(
            searcher(
                index.where(index.id.between(start, start + 99)).withColumnRenamed(
                    "id", "query"
                )
            )
        )
        assert {hit["query"]: hit["id"] for hit in hits} == {
            id: id for id in range(start, start + 100)
        }
    assert top_level_spy.call_count == 1


def test_wide_columns_are_fetched_after_scoring(spark):
    index = spark.createDataFrame(
        [(1, "near", [1.0, 0.0]), (2, "far", [0.0, 1.0])], ["id", "story", "embedding"]
    )
    queries = spark.createDataFrame([(0, [1.0, 0.1])], ["query", "embedding"])
    hits = nearest_then_fetch(
        materialize(queries), materialize(index), SearchSpec(("query",), 1, ("story",))
    )
    scorer_inputs = re.findall(r"\) MapInArrow\n(Input.*)", physical_plan(hits))
    assert scorer_inputs and not any("story" in columns for columns in scorer_inputs)
    assert [(hit["id"], hit["story"]) for hit in records(hits)] == [(1, "near")]
