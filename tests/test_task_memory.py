"""Tests that task memory for embedding and search is independent of batch size. The texts are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest

from reviewlake.models import standins
from reviewlake.operators import search
from reviewlake.plans.retrieval import queries as jobs
from reviewlake.plans.retrieval import sql
from tests.made_up import write_exports
from tests.support import assert_matches_sql, collect_sorted_tuples


@pytest.fixture
def bounded_counting(monkeypatch):
    """Fail any task whose peak memory for counting words exceeds 16 MiB."""
    original_count = standins._count_in_buckets

    def count_with_memory_limit(texts: pa.Array) -> pa.Array:
        original_count(texts[:1])
        tracemalloc.start()
        try:
            vectors, (_, peak_bytes) = (
                original_count(texts),
                tracemalloc.get_traced_memory(),
            )
        finally:
            tracemalloc.stop()
        if peak_bytes > 16 * 2**20:
            raise MemoryError(f"Counting took {peak_bytes} bytes.")
        return vectors

    monkeypatch.setattr(standins, "_count_in_buckets", count_with_memory_limit)


@pytest.fixture
def wordy_dir(spark, odd_tables, tmp_path):
    """Write exports whose descriptions are padded with single-letter words to 8 MB in total."""
    padding = " a" * (4_000_000 // len(odd_tables["car_features"]))
    features = [
        row | {"automated_description": row["car_review"] + padding}
        for row in odd_tables["car_features"]
    ]
    return write_exports(tmp_path, odd_tables | {"car_features": features})


@pytest.mark.usefixtures("bounded_counting")
def test_word_counts_handles_long_texts_in_bounded_memory(spark):
    texts_df = spark.range(900, numPartitions=1).selectExpr(
        "id", "repeat('a car ', int(nullif(id % 3, 0)) * 4000) text"
    )
    totals_df = standins.word_counts(texts_df, "text").selectExpr(
        "id", "aggregate(embedding, 0, (sum, n) -> sum + n)"
    )
    assert dict(collect_sorted_tuples(totals_df)) == {
        id: id % 3 * 8000 or None for id in range(900)
    }


def test_search_scores_large_batch_in_chunks_and_breaks_ties_by_smallest_key(
    spark, monkeypatch
):
    original_split = search.split_units

    def split_with_memory_limit(batch: pa.Table):
        metadata, unit_vectors = original_split(batch)
        if unit_vectors.nbytes > 4 * 2**20:
            raise MemoryError(f"A matrix took {unit_vectors.nbytes} bytes.")
        return metadata, unit_vectors

    monkeypatch.setattr(search, "split_units", split_with_memory_limit)
    embedding_expr = (
        "transform(sequence(0, 255), place -> int(place = id % 256)) embedding"
    )
    index = spark.range(8999, -1, -1, numPartitions=1).selectExpr("id", embedding_expr)
    queries = spark.range(3).selectExpr("id asker", embedding_expr)
    hits = search.nearest(queries, index, search.SearchSpec(("asker",), 2))
    assert collect_sorted_tuples(hits) == [
        (query_id, rank + 1, query_id + 256 * rank, 1.0)
        for query_id in range(3)
        for rank in range(2)
    ]


@pytest.mark.usefixtures("bounded_counting")
def test_search_by_text_reads_untruncated_descriptions_in_bounded_memory(
    spark, wordy_dir
):
    assert_matches_sql(
        jobs.search_by_text(spark, wordy_dir), wordy_dir, sql.SEARCH_BY_TEXT
    )


@pytest.mark.usefixtures("bounded_counting")
def test_recommend_known_buyers_handles_long_descriptions_in_bounded_memory(
    spark, wordy_dir
):
    answers_df = jobs.recommend_known_buyers(spark, wordy_dir)
    assert_matches_sql(
        answers_df.drop("recommendation"), wordy_dir, sql.KNOWN_BUYER_SUGGESTIONS
    )
