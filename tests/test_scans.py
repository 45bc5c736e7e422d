"""Tests that each step avoids redundant scans of stored rows. The texts and buyer preferences are synthetic."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from reviewlake.models.inference import (
    Model,
    ModelFailure,
    PermanentError,
    infer_or_raise,
)
from reviewlake.models.standins import ADVISER, word_counts
from reviewlake.operators import sieve
from reviewlake.operators.changes import build_change_feed
from reviewlake.plans.retrieval.index import DESCRIPTION, open_description_index
from reviewlake.session import materialize, materialize_bucketed
from reviewlake.sources.keyed import KeyedTable
from reviewlake.sources.tables import TableSpec
from reviewlake.streaming.application import refresh_walk_in_answers
from tests.recording import CallLog
from tests.support import (
    physical_plan,
    records,
    track_scanned_rows,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

ROW_COUNT = 500
NOTES = TableSpec("notes", "Notes.", key=("id",))
WRITES_SCHEMA = "id int, text string, is_delete boolean"


def make_descriptions(spark, texts, version=0):
    df = spark.createDataFrame(
        [(str(id), text) for id, text in texts.items()],
        f"id string, {DESCRIPTION} string",
    )
    constants = {
        "car_name": f"Car {version}",
        "car_msrp": 1.0,
        "commit_version": version,
        "is_delete": False,
    }
    return df.withColumns({name: lit(value) for name, value in constants.items()})


def make_requests(spark, *rows):
    return spark.createDataFrame(list(rows), "request_id long, preference string")


def notes(spark, num_rows, text_expr="'a'"):
    return spark.range(num_rows).selectExpr("int(id) AS id", f"{text_expr} AS text")


def test_answer_refresh_merges_full_index_only_for_search(spark, lake):
    index = open_description_index(lake, "texts", word_counts)
    index.build(make_descriptions(spark, dict.fromkeys(range(ROW_COUNT), "city")))
    index.sync(make_descriptions(spark, {7: "snow"}, version=1))
    with track_scanned_rows(spark) as scanned_rows:
        answers_df = refresh_walk_in_answers(
            make_requests(spark, (1, "snow")), index, ADVISER, lake
        )
    assert collect_sorted_tuples(answers_df.select("ids", "car_names")) == [
        (["7", "0"], ["Car 1", "Car 0"])
    ]
    assert ROW_COUNT < sum(scanned_rows) < 4.5 * ROW_COUNT


def test_hits_use_latest_row_and_are_fresh_only_when_text_changes(spark, lake):
    index = open_description_index(lake, "texts", word_counts)
    requests_df = make_requests(
        spark, (1, "snow"), (2, "?"), (3, None), (None, "snow"), (4, "tow"), (4, "tow")
    )

    def refresh_and_collect():
        answers_df = refresh_walk_in_answers(requests_df, index, ADVISER, lake).orderBy(
            "request_id"
        )
        return [
            (row["request_id"], row["ids"], row["car_names"], row["fresh_hits"])
            for row in records(answers_df)
        ]

    index.build(make_descriptions(spark, {1: "snow", 2: "city", 3: "snow"}))
    refresh_and_collect()
    index.sync(
        make_descriptions(
            spark, {1: "snow", 2: "snow city", 3: None, 4: "tow"}, version=1
        )
    )
    index.sync(make_descriptions(spark, {2: "snow city"}, version=2))
    duplicates = [(4, ["4", "4"], ["Car 1", "Car 1"], 4)] * 2
    assert refresh_and_collect() == [
        (None, [], [], 0),
        (1, ["1", "2"], ["Car 1", "Car 2"], 1),
        (2, [], [], 0),
        *duplicates,
    ]


def test_key_lookup_reflects_latest_writes(spark, lake):
    table = KeyedTable(lake, NOTES)
    table.publish(
        spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, text string")
    )
    table.upsert(
        spark.createDataFrame(
            [(1, "edited", False), (2, None, True), (4, "d", False)], WRITES_SCHEMA
        )
    )
    table.upsert(spark.createDataFrame([(1, None, False)], WRITES_SCHEMA))
    keys_df = spark.createDataFrame(
        [(id,) for id in (1, 1, 2, 3, 4, 9, None)], "id int"
    )
    assert collect_sorted_tuples(table.read_covering(keys_df)) == [
        (1, None),
        (3, "c"),
        (4, "d"),
    ]


def test_republish_scans_each_stored_row_once(spark, lake):
    table = KeyedTable(lake, NOTES)
    table.publish(notes(spark, 10))
    table.publish(notes(spark, ROW_COUNT, "if(id = 1, NULL, 'a')").filter("id != 2"))
    with track_scanned_rows(spark) as scanned_rows:
        table.publish(
            notes(spark, ROW_COUNT, "if(id IN (1, 20), NULL, 'a')").filter("id != 3")
        )
    assert collect_sorted_tuples(table.writes_after(1)) == [
        (2, "a", False, 2),
        (20, None, False, 2),
        (3, None, True, 2),
    ]
    # The scan count also includes the incoming rows.
    assert 2 * ROW_COUNT < sum(scanned_rows) < 2.5 * ROW_COUNT


def test_change_feed_scans_writes_only_for_keys_inserts_and_updates(spark, lake):
    table = KeyedTable(lake, NOTES)
    table.publish(notes(spark, 10))
    table.publish(notes(spark, ROW_COUNT, "if(id = 1, 'b', 'a')"))
    with track_scanned_rows(spark) as scanned_rows:
        changes = set(collect_sorted_tuples(table.changes_after(0)))
    updates = {(1, 1, "update_preimage", "a"), (1, 1, "update_postimage", "b")}
    assert changes == updates | {(id, 1, "insert", "a") for id in range(10, ROW_COUNT)}
    assert ROW_COUNT < sum(scanned_rows) < 3.5 * ROW_COUNT


@pytest.mark.parametrize("options", [{}, {"may_repeat": False}])
def test_change_feed_skips_duplicates_and_unchanged_rows_and_never_matches_null_keys(
    spark, monkeypatch, options
):
    monkeypatch.setattr(sieve, "_WORDS", 1)
    base_df = notes(spark, ROW_COUNT).withColumn("id", nullif("id", lit(0)))
    rows = [
        (None, "b", False, 1),
        (1, None, False, 1),
        (2, None, True, 1),
        (2, "back", False, 2),
        (3, "a", False, 2),
    ]
    writes_df = spark.createDataFrame(rows * 2, f"{WRITES_SCHEMA}, commit_version long")
    assert collect_sorted_tuples(
        build_change_feed(base_df, writes_df, ["id"], **options)
    ) == [
        (1, 1, "update_postimage", None),
        (1, 1, "update_preimage", "a"),
        (2, 1, "delete", "a"),
        (2, 2, "insert", "back"),
        (None, 1, "insert", "b"),
    ]
    assert build_change_feed(base_df, writes_df.limit(0), ["id"], **options).isEmpty()


def test_keyed_inference_scans_input_twice_and_never_scans_responses(spark, lake):
    df = materialize_bucketed(
        notes(spark, ROW_COUNT, "concat('a', id)").repartition("id"), ["id"]
    )
    with track_scanned_rows(spark) as scanned_rows:
        result_df = infer_or_raise(
            df, col("text"), Model("shouter", str.upper), lake, key="id"
        )
    assert set(collect_sorted_tuples(result_df)) == {
        (id, f"a{id}", f"A{id}") for id in range(ROW_COUNT)
    }
    assert sum(scanned_rows) == 2 * ROW_COUNT


@pytest.mark.parametrize("common", ["a", None])
def test_skewed_prompt_is_salted_whether_new_or_cached(spark, lake, tmp_path, common):
    call_log = CallLog(tmp_path)
    rows = [(id, common if id % 5 == 0 else f"b{id}") for id in range(ROW_COUNT)]
    df = materialize(spark.createDataFrame(rows, "id int, text string"))
    for _ in range(2):
        result_df = infer_or_raise(
            df,
            col("text"),
            Model("shouter", call_log.around(str.upper)),
            lake,
            key="id",
        )
        assert "_salt" in physical_plan(result_df)
    assert set(collect_sorted_tuples(result_df)) == {
        (id, text, text and text.upper()) for id, text in rows
    }
    assert call_log.new_calls() == {text: 1 for _, text in rows if text}


@pytest.mark.parametrize("count", [0, 3])
def test_keyed_inference_without_prompts_does_not_call_model(spark, lake, count):
    df = materialize(notes(spark, count, "string(NULL)"))
    for _ in range(2):
        result_df = infer_or_raise(
            df, col("text"), Model("dead", {}.get), lake, key="id"
        )
        assert collect_sorted_tuples(result_df) == [
            (id, None, None) for id in range(count)
        ]


def test_single_cached_error_fails_every_run(spark, lake):
    def reject_one_prompt(prompt):
        if prompt == "7":
            raise PermanentError("refused")
        return prompt

    df = materialize(notes(spark, ROW_COUNT, "string(id)"))
    for _ in range(2):
        with pytest.raises(ModelFailure, match="on 1 rows.*refused"):
            infer_or_raise(
                df,
                col("text"),
                Model("choosy", reject_one_prompt, instalments=2),
                lake,
                key="id",
            )
