"""Tests that wide text columns are excluded from shuffles that only need keys. The cars and reviews are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col, lit

from reviewlake.models.inference import Model, infer
from reviewlake.models.standins import SILENT, word_counts
from reviewlake.operators import sieve
from reviewlake.operators.changes import diff_to_writes
from reviewlake.operators.keys import PrimaryKeyError
from reviewlake.plans.features.descriptions import (
    FEATURES,
    SPECIFICATIONS,
    describe_reviews,
    read_published_changes,
    refresh_features,
)
from reviewlake.plans.medallion.silver import LINEAGE_COLUMNS
from reviewlake.plans.retrieval.index import EMBEDDED_IN, open_description_index
from reviewlake.session import materialize, materialize_bucketed
from reviewlake.sources.keyed import KeyedTable
from reviewlake.sources.tables import AppendOnlyTable, TableSpec
from tests.recording import CallLog
from tests.support import (
    records,
    track_shuffle_bytes,
    shuffled_columns,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

TEXT_BYTES = 10_000


def make_incompressible_text(seed: str) -> str:
    """Return deterministic random text that resists shuffle compression."""
    return random.Random(seed).randbytes(TEXT_BYTES // 2).hex()


def make_silver_rows(spark, ids, version=0):
    rows = [(str(id), make_incompressible_text(f"{id} {version}")) for id in ids]
    constants = dict.fromkeys([*SPECIFICATIONS, *LINEAGE_COLUMNS], lit(version)) | {
        "car_name": lit("Car")
    }
    return materialize(
        spark.createDataFrame(rows, "id string, car_review string").withColumns(
            constants
        )
    )


def test_publish_shuffles_each_review_once_and_change_feed_shuffles_only_updates(
    spark, lake
):
    table = KeyedTable(lake, FEATURES)
    silver_df = make_silver_rows(spark, range(40))
    table.publish(describe_reviews(silver_df, SILENT, lake))
    silver_df = silver_df.union(make_silver_rows(spark, range(39, 100), version=1))
    with track_shuffle_bytes(spark) as publish_shuffle_bytes:
        table.publish(describe_reviews(silver_df, SILENT, lake))
    with track_shuffle_bytes(spark) as feed_shuffle_bytes:
        changes = {
            row[:3] for row in collect_sorted_tuples(read_published_changes(table, 1))
        }
    updates = {("39", 1, "update_preimage"), ("39", 1, "update_postimage")}
    assert changes == updates | {(str(id), 1, "insert") for id in range(40, 100)}
    assert 0 < sum(publish_shuffle_bytes) < 130 * TEXT_BYTES
    assert 0 < sum(feed_shuffle_bytes) < 15 * TEXT_BYTES


@pytest.mark.parametrize("first_id", [0, None])
def test_keyed_inference_deduplicates_prompts_and_reuses_cached_responses(
    spark, lake, tmp_path, first_id
):
    call_log = CallLog(tmp_path)
    rows = [(first_id, "a"), (1, "a"), (2, "b"), (3, None), (4, "c")]
    df = materialize_bucketed(
        spark.createDataFrame(rows, "id int, text string").repartition("id"), ["id"]
    )
    model = Model("shouter", call_log.around(str.upper))
    infer(df.filter("id = 2"), col("text"), model, lake)
    result_df = infer(df, col("text"), model, lake, key="id")
    assert set(collect_sorted_tuples(result_df)) == {
        (id, text, text and text.upper(), None) for id, text in rows
    }
    assert call_log.new_calls() == {"a": 1, "b": 1, "c": 1}
    assert ("text" in shuffled_columns(result_df)) == (first_id is None)
    cached_hashes_df = spark.read.parquet(lake.path("replies_shouter", "0*")).select(
        "prompt_hash"
    )
    assert set(collect_sorted_tuples(cached_hashes_df)) == {
        (hashlib.sha256(text.encode()).hexdigest(),) for text in "abc"
    }


@pytest.mark.parametrize("extra", [(1, "a"), (1, "b"), (None, "a")])
def test_republish_rejects_primary_key_violations_even_in_unchanged_rows(
    spark, lake, extra
):
    table = KeyedTable(lake, TableSpec("notes", "Notes.", key=("id",)))
    table.publish(spark.createDataFrame([(1, "a")], "id int, text string"))
    with pytest.raises(PrimaryKeyError):
        table.publish(spark.createDataFrame([(1, "a"), extra], "id int, text string"))
    assert (table.version(), collect_sorted_tuples(table.read())) == (0, [(1, "a")])


def test_fingerprints_distinguish_rows_with_identical_concatenations(spark):
    schema = "id int, left string, right string, price double"
    old = [
        (1, "a,", "b", 0.0),
        (2, None, "a", 0.0),
        (3, "", None, 0.0),
        (4, "a", "b", 1.0),
        (5, None, "b", 0.0),
    ]
    new = [
        (1, "a", ",b", 0.0),
        (2, "a", None, 0.0),
        (3, None, None, 0.0),
        (4, "a", "b", None),
        (5, None, "b", -0.0),
    ]
    writes_df = diff_to_writes(
        spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["id"]
    )
    assert collect_sorted_tuples(writes_df) == [(*row, False) for row in new[:4]]


@pytest.mark.parametrize("words", [1, 2**20])
def test_key_bitmap_has_no_false_negatives_despite_collisions(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "_WORDS", words)
    df = spark.range(300).selectExpr("int(nullif(id, 0)) id")
    keys_df = spark.range(40).selectExpr("nullif(id, 0) id")
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()]
        for split_df in sieve.split_by_key_bitmap(df, keys_df, ["id"])
    )
    assert {None, *range(1, 40)} <= set(candidate_ids) and unmatched_ids
    assert sorted(candidate_ids + unmatched_ids, key=str) == sorted(
        [None, *range(1, 300)], key=str
    )


def test_incremental_index_refresh_does_not_shuffle_unchanged_reviews(spark, lake):
    silver = AppendOnlyTable(lake, TableSpec("silver", "Reviews."))
    index = open_description_index(lake, "texts", word_counts)
    silver.append(make_silver_rows(spark, range(200)))
    index.follow(refresh_features(silver, SILENT, lake))
    silver.append(make_silver_rows(spark, [199, 200], version=1))
    with track_shuffle_bytes(spark) as refresh_shuffle_bytes:
        index.follow(refresh_features(silver, SILENT, lake))
    with track_shuffle_bytes(spark) as read_shuffle_bytes:
        versions = sorted(
            (int(row["id"]), row[EMBEDDED_IN]) for row in records(index.rows())
        )
    assert versions == [(id, int(id >= 199)) for id in range(201)]
    assert 0 < sum(refresh_shuffle_bytes) < 30 * TEXT_BYTES
    assert 0 < sum(read_shuffle_bytes) < 10 * TEXT_BYTES
