"""Tests for exact deduplication."""

import json

from pyspark.sql.functions import length, lit, xxhash64

from reviewlake.llm import queries, sql
from reviewlake.llm.dedup.exact import (
    HashDirectory,
    drop_exact_duplicates,
    find_duplicates,
)
from tests.llm.corpus import (
    assert_equals_sql,
    assert_conflicting_columns_preserved,
    make_documents,
)
from tests.support import records, collect_sorted_tuples


def test_job_matches_reference_sql(spark, corpus_dir):
    assert_equals_sql(
        queries.exact_dedup(spark, corpus_dir), corpus_dir, sql.EXACT_DEDUP
    )


def test_splits_only_buckets_over_capacity():
    directory = HashDirectory.grown([1, 1, 1, 1, 9, 9, 2, 2], capacity=10)
    assert directory == HashDirectory(depth=3, slots=[0, 0, 0, 0, 1, 2, 3, 3])
    assert HashDirectory.grown([1, 1, 1, 1], capacity=10) == HashDirectory(
        depth=0, slots=[0]
    )
    assert HashDirectory.grown([0, 99], capacity=10).bucket_count == 2


def test_hash_collisions_are_resolved_by_chaining_and_byte_comparison(
    spark, odd_corpus, tmp_path
):
    docs_df = queries.read_table(spark, odd_corpus, "documents")
    index_dir = tmp_path / "index"
    weak_hash_df = find_duplicates(
        docs_df,
        hasher=lambda content: xxhash64(length(content) % 40),
        index_folder=str(index_dir),
    )
    assert collect_sorted_tuples(weak_hash_df) == collect_sorted_tuples(
        find_duplicates(docs_df, bucket_bytes=20_000)
    )

    entries = records(spark.read.parquet(f"{index_dir}/entries"))
    assert max(entry["link"] for entry in entries) > 2 and any(
        entry["bytes"] is None for entry in entries
    )
    directory = HashDirectory(**json.loads((index_dir / "directory.json").read_text()))
    assert all(
        directory.slots[entry["hash"] % 2**64 >> 64 - directory.depth]
        == entry["bucket"]
        for entry in entries
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (None, "a"),
        (None, "b"),
        (2, "c"),
        (3, None),
        (4, ""),
    ]
    docs_df = make_documents(spark, rows).withColumn("KEPT", lit("replaced"))
    flagged_df = find_duplicates(docs_df)
    assert_conflicting_columns_preserved(records(flagged_df))
    expected = [
        (1, 2, 4, False),
        (2, 2, 4, True),
        (2, 2, 4, True),
        (None, 2, 4, False),
        (None, None, 1, True),
    ]
    expected += [(2, 2, 1, True), (3, 4, 2, False), (4, 4, 2, True)]
    assert collect_sorted_tuples(
        flagged_df.select("doc_id", "keep_id", "group_size", "kept")
    ) == sorted(expected, key=repr)

    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert set(collect_sorted_tuples(deduped_df.select("doc_id", "text"))) == {
        (2, "a"),
        (None, "b"),
        (2, "c"),
        (4, ""),
    }
    assert deduped_df.count() == 4
