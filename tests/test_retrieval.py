"""Tests for the vector index, search and recommendation jobs."""

import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from reviewlake.models.inference import Model, ModelFailure
from reviewlake.models.standins import word_counts
from reviewlake.operators.search import BLOCK_ROWS_CONF, SearchSpec
from reviewlake.plans.retrieval import queries, sql
from reviewlake.plans.retrieval.index import VectorIndex
from reviewlake.sources.keyed import KeyedTable
from reviewlake.sources.tables import TableSpec
from tests.made_up import write_exports
from tests.recording import RecordingEmbedder
from tests.support import (
    assert_matches_sql,
    records,
    run_sql,
    settings,
    collect_sorted_tuples,
    read_unit_vectors,
)

EXACT = {
    queries.vector_index_build: sql.VECTOR_INDEX_BUILD,
    queries.vector_index_sync: sql.VECTOR_INDEX_SYNC,
    queries.vector_index_audit: sql.VECTOR_INDEX_AUDIT,
    queries.car_vectors: sql.CAR_VECTORS,
    queries.embed_buyer_preferences: sql.EMBED_BUYER_PREFERENCES,
    queries.buyer_lookup: sql.BUYER_LOOKUP,
    queries.search_by_text: sql.SEARCH_BY_TEXT,
    queries.search_by_vector: sql.SEARCH_BY_VECTOR,
    queries.search_filtered: sql.SEARCH_FILTERED,
    queries.search_distinct_cars: sql.SEARCH_DISTINCT_CARS,
    queries.search_in_stock: sql.SEARCH_IN_STOCK,
    queries.search_hybrid: sql.SEARCH_HYBRID,
    queries.recommendation_prompts: sql.RECOMMENDATION_PROMPTS,
}
RECOMMENDATION_QUERIES = {
    queries.recommend_known_buyers: sql.KNOWN_BUYER_SUGGESTIONS,
    queries.recommend_walk_in_buyers: sql.WALK_IN_SUGGESTIONS,
}

ECHO_MODEL = Model("echo", str)


@pytest.mark.parametrize("job", EXACT)
def test_job_matches_reference_sql(sql_comparisons, job):
    sql_comparisons[job].result()


@pytest.mark.parametrize("job", RECOMMENDATION_QUERIES)
def test_recommendations_use_exact_search_hits(spark, data_dir, job):
    result_df = job(spark, data_dir)
    assert_matches_sql(
        result_df.drop("recommendation"), data_dir, RECOMMENDATION_QUERIES[job]
    )
    assert all(
        (row["status"] == "ok") == (row["recommendation"] is not None)
        for row in records(result_df)
    )


def test_recommendation_prompt_includes_preference_and_hits_in_rank_order(
    spark, tmp_path
):
    features = [
        {
            "id": "a",
            "car_name": "Second",
            "car_msrp": None,
            "automated_description": "snow city",
        },
        {
            "id": "b",
            "car_name": "First",
            "car_msrp": 12000000.0,
            "automated_description": "snow {tow}",
        },
    ]
    requests = [{"request_id": 1, "preference": "Snow, tow"}]
    data_dir = write_exports(
        tmp_path, {"car_features": features, "buyer_requests": requests}
    )
    request = json.loads(
        queries.recommend_walk_in_buyers(spark, data_dir, adviser=ECHO_MODEL)
        .first()
        .recommendation
    )
    prompt = request["messages"][0]["content"]
    assert request["max_tokens"] == 128
    assert "Buyer's Preferences: Snow, tow\n" in prompt
    assert (
        "Id: b, Name: First, List Price: 12000000.00, Description: snow {tow}\n\n"
        "Id: a, Name: Second, List Price: None, Description: snow city\n"
    ) in prompt


def test_empty_index_returns_no_hits(spark, odd_tables, tmp_path):
    data_dir = write_exports(
        tmp_path, odd_tables | {"car_features": [], "feature_vectors": []}
    )
    result_df = queries.recommend_known_buyers(spark, data_dir)
    assert {row["status"] for row in records(result_df)} == {
        "no_account",
        "no_preference",
        "no_hits",
    }
    assert {
        row["recall"] for row in records(queries.search_recall_report(spark, data_dir))
    } == {1}
    assert {
        row["suggested_id"] for row in records(queries.buyer_personas(spark, data_dir))
    } == {None}
    with settings(spark, {BLOCK_ROWS_CONF: "4"}):
        assert queries.search_approximate(spark, data_dir).isEmpty()


def test_incremental_sync_embeds_only_new_or_changed_texts(spark, lake):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "key int, price int, text string")

    source = KeyedTable(lake, TableSpec("source", "Texts.", key=("key",)))
    embedder = RecordingEmbedder()
    index = VectorIndex(lake, "source_index", "key", "text", embedder, ["price"])
    source.publish(
        make_df(
            (1, 10, "snow"),
            (2, 20, "city"),
            (3, 30, "tow"),
            (4, 40, "dogs"),
            (5, 50, "?"),
            (6, 60, "x"),
        )
    )
    index.follow(source)
    assert embedder.new_texts() == ["?", "city", "dogs", "snow", "tow", "x"]

    source.publish(
        make_df(
            (1, 10, "passing"),
            (2, 20, "snow city"),
            (4, 40, None),
            (5, 55, "?"),
            (6, 60, "!"),
        )
    )
    source.upsert(make_df((1, 11, "snow"), (7, 70, "new")))
    index.follow(source)
    assert embedder.new_texts() == ["!", "new", "snow city"]
    assert collect_sorted_tuples(index.rows().select("key", "price")) == [
        (1, 11),
        (2, 20),
        (7, 70),
    ]

    index.follow(source)
    index.build(make_df((9, 90, "ignored")))
    assert embedder.new_texts() == []
    hits_df = index.search(
        spark.sql("SELECT 0 AS asker, 'SNOW' AS wish"),
        "wish",
        SearchSpec(("asker",), 2, key="key"),
    )
    assert collect_sorted_tuples(hits_df.select("hit_rank", "key")) == [(1, 1), (2, 2)]


def test_sync_and_search_reuse_existing_index_embeddings(
    spark, odd_dir, odd_tables, lake
):
    queries.vector_index_sync(spark, odd_dir, lake)
    embedder = RecordingEmbedder()
    assert_matches_sql(
        queries.vector_index_sync(spark, odd_dir, lake, embedder),
        odd_dir,
        sql.VECTOR_INDEX_SYNC,
    )
    assert embedder.new_texts() == []
    assert not queries.search_by_text(spark, odd_dir, lake, embedder).isEmpty()
    preferences = [
        row["preference"]
        for row in odd_tables["buyer_requests"]
        if row["preference"] is not None
    ]
    assert embedder.new_texts() == sorted(preferences)


def test_index_rejects_mismatched_embedder(spark, odd_dir, lake):
    def other_model(df, text_col):
        return word_counts(df, text_col)

    queries.vector_index_build(spark, odd_dir, lake)
    for job in (queries.search_by_text, queries.vector_index_sync):
        with pytest.raises(ValueError, match="word_counts.*other_model"):
            job(spark, odd_dir, lake, other_model)


def test_index_sync_ignores_stale_out_of_order_commits(spark, lake):
    def make_writes_df(*rows):
        return spark.createDataFrame(
            list(rows), "key int, text string, commit_version long, is_delete boolean"
        )

    index = VectorIndex(lake, "late_index", "key", "text", word_counts, ["text"])
    index.build(make_writes_df((1, "first", 0, False), (2, "first", 0, False)))
    index.sync(make_writes_df((1, "ninth", 9, False), (2, None, 9, True)))
    index.sync(
        make_writes_df(
            (1, "third", 3, False), (2, "third", 3, False), (1, "ninth", 9, False)
        )
    )
    assert collect_sorted_tuples(index.rows().select("key", "text")) == [(1, "ninth")]
    assert index.table.writes_after(1).isEmpty()


def test_recommendation_model_failure_raises_unless_may_fail_is_set(spark, odd_dir):
    with pytest.raises(ModelFailure, match="no reply"):
        queries.recommend_walk_in_buyers(spark, odd_dir, adviser=Model("dead", {}.get))
    result_df = queries.recommend_walk_in_buyers(
        spark, odd_dir, adviser=Model("dead", {}.get, may_fail=True)
    )
    assert {row["status"] for row in records(result_df)} == {
        "no_advice",
        "no_preference",
    }


def test_approximate_hits_are_independent_of_block_size(spark, samples):
    data_dir = str(samples / "sf0.1")
    hits = collect_sorted_tuples(
        queries.search_approximate(spark, data_dir).drop("score")
    )
    with settings(spark, {BLOCK_ROWS_CONF: "1000"}):
        assert (
            collect_sorted_tuples(
                queries.search_approximate(spark, data_dir).drop("score")
            )
            == hits
        )


def query_unit_vectors(data_dir, statement, key_col):
    rows = [row for row in records(run_sql(data_dir, statement)) if row["embedding"]]
    return {
        row[key_col]: np.divide(row["embedding"], np.linalg.norm(row["embedding"]))
        for row in rows
    }


def assert_approximate_top_k(
    hits_df,
    query_vectors,
    candidate_vectors,
    count,
    share_of_best=1.0,
    excludes_itself=False,
):
    """Validate (query, rank, hit, score) rows; 90% must reach `share_of_best` times the exact k-th best score."""
    hits_by_query = defaultdict(list)
    for query_id, _, hit_id, score in sorted(collect_sorted_tuples(hits_df)):
        hits_by_query[query_id].append((hit_id, score))
    assert hits_by_query.keys() == query_vectors.keys()
    matrix = np.array(list(candidate_vectors.values()))
    meets_threshold = []
    for query_id, ranked_hits in hits_by_query.items():
        hit_ids, scores = zip(*ranked_hits, strict=True)
        assert (
            len(set(hit_ids) - ({query_id} if excludes_itself else set()))
            == len(hit_ids)
            == count
        )
        assert np.allclose(
            scores,
            [query_vectors[query_id] @ candidate_vectors[key] for key in hit_ids],
        )
        assert max(np.diff(scores)) < 1e-8
        kth_best_score = np.sort(matrix @ query_vectors[query_id])[
            -count - excludes_itself
        ]
        meets_threshold += [
            score >= share_of_best * kth_best_score - 1e-6 for score in scores
        ]
    assert sum(meets_threshold) >= 0.9 * len(meets_threshold)


@pytest.fixture(params=["large sample", "odd", "empty"])
def vector_dir(request, spark, samples):
    """Yield exports whose queries span multiple blocks, so that oversized index cells are split into tiles."""
    if request.param == "large sample":
        with settings(spark, {BLOCK_ROWS_CONF: "1000"}):
            yield str(samples / "sf0.1")
    else:
        request.getfixturevalue("as_if_large")
        yield request.getfixturevalue(f"{request.param}_dir")


def test_approximate_search_meets_recall_threshold(spark, vector_dir):
    vector_sets = (
        read_unit_vectors(vector_dir, name)
        for name in ("preference_vectors", "feature_vectors")
    )
    assert_approximate_top_k(
        queries.search_approximate(spark, vector_dir), *vector_sets, count=5
    )


def test_similar_cars_meets_recall_threshold_and_excludes_self_matches(
    spark, vector_dir
):
    cars = query_unit_vectors(vector_dir, sql.CAR_VECTORS, "car_name")
    assert_approximate_top_k(
        queries.similar_cars(spark, vector_dir),
        cars,
        cars,
        count=5,
        excludes_itself=True,
    )


def test_precomputed_recommendations_are_within_tolerance_of_exact_top_k(
    spark, vector_dir
):
    accounts = query_unit_vectors(vector_dir, sql.EMBED_BUYER_PREFERENCES, "account_id")
    features = query_unit_vectors(vector_dir, sql.VECTOR_INDEX_BUILD, "id")
    hits_df = queries.recommend_all_buyers(spark, vector_dir).drop("car_name")
    assert_approximate_top_k(hits_df, accounts, features, count=2, share_of_best=0.95)


def test_recall_is_monotonic_in_effort_and_exact_at_full_effort(spark, data_dir):
    exact_hits = defaultdict(list)
    for row in records(run_sql(data_dir, f"{sql.SEARCH_BY_VECTOR} ORDER BY hit_rank")):
        exact_hits[row["request_id"]].append(row["id"])
    report = {
        (row["request_id"], row["effort"]): row
        for row in records(queries.search_recall_report(spark, data_dir))
    }
    assert len(report) == 3 * len(exact_hits)
    num_valid_vectors = len(read_unit_vectors(data_dir, "feature_vectors"))
    for request_id, exact_ids in exact_hits.items():
        low, medium, full = results = [
            report[request_id, effort] for effort in ("low", "medium", "full")
        ]
        assert (
            low["examined"]
            <= medium["examined"]
            <= full["examined"]
            == num_valid_vectors
        )
        assert low["recall"] <= medium["recall"] <= full["recall"] == 1
        for result in results:
            assert result["exact_ids"] == exact_ids
            assert result["recall"] == len(
                set(exact_ids) & set(result["found_ids"])
            ) / len(exact_ids)


def test_low_and_medium_effort_meet_scan_and_recall_thresholds(spark, samples):
    report_df = (
        queries.search_recall_report(spark, str(samples / "sf0.1"))
        .groupBy("effort")
        .avg("examined", "recall")
    )
    full, low, medium = collect_sorted_tuples(report_df)
    assert low[1] <= 0.05 * full[1] and low[2] >= 0.5
    assert medium[1] <= 0.25 * full[1] and medium[2] >= 0.9


class Clustering:
    """Brute-force clustering quality metrics for unit vectors and their cluster assignments."""

    def __init__(self, vectors, assignments):
        assert assignments.keys() == vectors.keys()
        self.matrix = np.array(list(vectors.values()))
        self.labels = np.array([assignments[key] for key in vectors])
        self.centres = {
            label: self.matrix[self.labels == label].mean(axis=0)
            for label in set(self.labels)
        }
        self.distances = np.square(
            self.matrix - [self.centres[label] for label in self.labels]
        ).sum(axis=1)

    def share_at_nearest_centre(self):
        min_distances = np.min(
            [
                np.square(self.matrix - centroid).sum(axis=1)
                for centroid in self.centres.values()
            ],
            axis=0,
        )
        return np.mean(self.distances <= min_distances + 1e-9)

    def share_of_spread_left(self):
        return (
            self.distances.sum()
            / np.square(self.matrix - self.matrix.mean(axis=0)).sum()
        )


@pytest.fixture(params=["sf0.001", "sf0.1", "odd"])
def clustered_dir(request, samples, odd_dir):
    return odd_dir if request.param == "odd" else str(samples / request.param)


def test_index_cells_cluster_similar_vectors(spark, clustered_dir, lake):
    vectors = read_unit_vectors(clustered_dir, "feature_vectors")
    rows_by_id = {
        row["id"]: row
        for row in records(queries.vector_index_cells(spark, clustered_dir, lake))
    }
    cells = Clustering(vectors, {key: row["cell"] for key, row in rows_by_id.items()})
    assert set(cells.centres) <= set(range(64))
    assert np.allclose(
        cells.distances, [rows_by_id[key]["distance"] for key in vectors]
    )
    assert cells.share_at_nearest_centre() >= 0.95
    assert cells.share_of_spread_left() <= 0.4
    vectors_with_labels = np.column_stack([cells.matrix, cells.labels])
    assert len(np.unique(vectors_with_labels, axis=0)) == len(
        np.unique(cells.matrix, axis=0)
    )
    for centroid_row in records(spark.table(f"{lake.namespace}.index_cell_centres")):
        assert np.allclose(
            centroid_row["embedding"], cells.centres[centroid_row["cell"]]
        )


def test_personas_cluster_similar_buyers_and_suggest_nearest_description(
    spark, clustered_dir
):
    rows = records(queries.buyer_personas(spark, clustered_dir))
    buyers, features = (
        read_unit_vectors(clustered_dir, name)
        for name in ("preference_vectors", "feature_vectors")
    )
    personas = Clustering(buyers, {row["account_id"]: row["persona"] for row in rows})
    assert set(personas.centres) <= set(range(12))
    assert personas.share_at_nearest_centre() >= 0.95
    assert personas.share_of_spread_left() <= 0.55

    def find_nearest_feature(centroid):
        return min(
            features,
            key=lambda key: (
                -round(features[key] @ centroid / np.linalg.norm(centroid), 9),
                key,
            ),
        )

    sizes = Counter(personas.labels)
    expected = {
        (label, sizes[label], find_nearest_feature(centroid))
        for label, centroid in personas.centres.items()
    }
    assert {
        (row["persona"], row["persona_size"], row["suggested_id"]) for row in rows
    } == expected


@pytest.mark.parametrize(
    "job",
    [
        queries.vector_index_cells,
        queries.buyer_personas,
        queries.recommendation_quality_comparison,
    ],
)
def test_empty_exports_produce_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.usefixtures("as_if_large")
def test_quality_comparison_detects_whether_model_uses_retrieval(spark, samples):
    data_dir = str(samples / "sf0.001")
    grounded_df = queries.recommendation_quality_comparison(spark, data_dir)
    assert (
        collect_sorted_tuples(
            grounded_df.filter("metric != 'names_the_type_bought'").select("verdict")
        )
        == [("retrieval_better",)] * 2
    )
    metric = grounded_df.filter("metric = 'names_a_real_car'").first()
    assert (
        metric.mean_with_retrieval,
        metric.mean_without_retrieval,
        metric.better,
    ) == (1, 0, metric.requests)

    ungrounded_df = queries.recommendation_quality_comparison(
        spark, data_dir, adviser=Model("deaf", lambda request: "Family.")
    )
    assert (
        collect_sorted_tuples(ungrounded_df.select("verdict", "better", "worse"))
        == [("undecided", 0, 0)] * 3
    )


def test_quoting_search_hit_does_not_guarantee_purchased_type_match(spark, samples):
    comparison_df = queries.recommendation_quality_comparison(
        spark, str(samples / "sf0.01")
    )
    metric = comparison_df.filter("metric = 'names_the_type_bought'").first()
    assert (
        metric.requests > 100
        and metric.failed_requests == 0
        and 0 < metric.mean_with_retrieval < 1
    )
