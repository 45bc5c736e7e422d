"""Tests for the feature table jobs."""

import json
from dataclasses import replace
from itertools import chain

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, size

from reviewlake.models import hosted, standins
from reviewlake.models.inference import Model
from reviewlake.plans.features import queries, sql, upkeep
from reviewlake.plans.features.descriptions import FEATURES, read_published_changes
from reviewlake.sources.keyed import KeyedTable
from tests.made_up import SKEWED_CAR_NAME, START, write_export, write_exports
from tests.recording import CallLog
from tests.support import (
    assert_matches_sql,
    physical_plan,
    records,
    run_sql,
    settings,
    get_table_metadata,
    collect_sorted_tuples,
)

EXACT = {
    queries.car_level_features: sql.CAR_LEVEL_FEATURES,
    queries.description_requests: sql.DESCRIPTION_REQUESTS,
    queries.batch_inference: sql.BATCH_INFERENCE,
    queries.descriptions_from_replies: sql.DESCRIPTIONS_FROM_REPLIES,
    queries.inference_backlog: sql.INFERENCE_BACKLOG,
    queries.inference_usage_daily: sql.INFERENCE_USAGE_DAILY,
    queries.feature_table_merge: sql.FEATURE_TABLE_MERGE,
    queries.feature_change_feed: sql.FEATURE_CHANGE_FEED,
    queries.feature_snapshot_diff: sql.FEATURE_SNAPSHOT_DIFF,
    queries.feature_lookup: sql.FEATURE_LOOKUP,
    queries.feature_lookup_as_of: sql.FEATURE_LOOKUP_AS_OF,
    queries.stale_features: sql.STALE_FEATURES,
    queries.car_review_summaries: sql.CAR_REVIEW_SUMMARIES,
}


@pytest.mark.parametrize("job", EXACT)
def test_job_matches_reference_sql(sql_comparisons, job):
    sql_comparisons[job].result()


def test_publish_appends_model_reply_to_latest_silver_rows(spark, data_dir):
    published = queries.feature_table_publish(
        spark, data_dir, describer=Model("fixed", lambda request: "Fine.")
    )
    assert_matches_sql(
        published.drop("automated_description"), data_dir, sql.PUBLISHED_SPECIFICATIONS
    )
    assert all(
        row["automated_description"] == row["specs"] + "\n\nFine."
        for row in records(published)
    )


def test_republish_runs_inference_only_for_changed_rows(
    spark, odd_tables, lake, tmp_path
):
    data_dir = write_exports(tmp_path, odd_tables)
    call_log = CallLog(tmp_path)
    describer = replace(
        standins.DESCRIBER, call=call_log.around(standins.DESCRIBER.call)
    )
    queries.feature_table_publish(spark, data_dir, lake, describer).collect()
    assert set(call_log.new_calls().values()) == {1}
    metadata = get_table_metadata(lake, "product_ft")
    assert (metadata["comment"], metadata["primary_key"]) == ("Car features", "id")

    review = {
        "id": "new",
        "car_name__c": SKEWED_CAR_NAME,
        "rating__c": 4,
        "review__c": "Brand new",
        "systemmodstamp": START,
    }
    write_export(tmp_path, "car_reviews", [review])
    queries.feature_table_publish(spark, data_dir, lake, describer)
    (request,) = map(json.loads, call_log.new_calls().elements())
    assert [message["role"] for message in request.pop("messages")] == [
        "system",
        "user",
    ]
    assert request == {"temperature": 0.1, "max_tokens": 256, "n": 1}
    changes = read_published_changes(KeyedTable(lake, FEATURES), starting_version=1)
    assert collect_sorted_tuples(changes.select("id", "change_type")) == [
        ("new", "insert")
    ]


def test_descriptions_use_hosted_models_from_session_config(
    spark, odd_dir, monkeypatch
):
    # The endpoints and their responses are mocked; no requests are sent.
    def fake_post(endpoint, body):
        vectors = [{"embedding": [0.5, 1]} for _ in body.get("input", [])]
        return {"choices": [{"message": {"content": "Hosted."}}], "data": vectors}

    monkeypatch.setattr(hosted.Endpoint, "_post", fake_post)
    options = {
        "url": "https://models.example",
        "callsPerSecond": "1000",
        "instalments": "2",
    }
    endpoint_settings = {
        f"spark.reviewlake.{kind}.{name}": options[name]
        for kind in ("chat", "embedding")
        for name in options
    }
    with settings(spark, endpoint_settings):
        descriptions = queries.hosted_model_descriptions(spark, odd_dir)
        describer = hosted.get_configured_chat_model(spark)
    outcomes = descriptions.groupBy(
        "described_by", col("automated_description").endswith("Hosted."), "embedding"
    )
    review_count = len(run_sql(odd_dir, sql.PUBLISHED_SPECIFICATIONS))
    assert collect_sorted_tuples(outcomes.count()) == [
        (describer.name, True, [0.5, 1.0], review_count)
    ]


def test_descriptions_report_fallback_model_without_endpoints(spark, odd_dir):
    descriptions = queries.hosted_model_descriptions(spark, odd_dir)
    assert collect_sorted_tuples(
        descriptions.select("described_by", size("embedding")).distinct()
    ) == [("rule_describer", 256)]


def test_exported_requests_round_trip_as_json_lines(spark, odd_dir, lake):
    requests = queries.description_requests(spark, odd_dir, lake)
    exported = spark.read.schema(requests.schema).json(
        lake.path("description_requests", "*")
    )
    assert_matches_sql(exported, odd_dir, sql.DESCRIPTION_REQUESTS)
    with pytest.raises(ValueError, match="No column"):
        queries.description_requests(spark, odd_dir, lake, template="{horsepower}")


def test_merge_is_idempotent(spark, odd_dir, lake):
    queries.feature_table_merge(spark, odd_dir, lake)
    assert_matches_sql(
        queries.feature_table_merge(spark, odd_dir, lake),
        odd_dir,
        sql.FEATURE_TABLE_MERGE,
    )


def test_merge_handles_out_of_order_commits(spark, odd_tables, odd_dir, lake, tmp_path):
    for is_newer in (True, False, False):
        writes = [
            row
            for row in odd_tables["feature_writes"]
            if (row["commit_version"] > 20) == is_newer
        ]
        data_dir = write_exports(
            tmp_path / str(is_newer), odd_tables | {"feature_writes": writes}
        )
        merged = queries.feature_table_merge(spark, data_dir, lake)
    assert_matches_sql(merged, odd_dir, sql.FEATURE_TABLE_MERGE)
    assert KeyedTable(lake, upkeep.MERGED_FEATURES).writes_after(2).isEmpty()


def test_change_feed_can_be_read_from_any_commit_version(spark, odd_dir, lake):
    queries.feature_change_feed(spark, odd_dir, lake)
    changes = upkeep.read_change_feed(lake, 30)
    assert_matches_sql(
        changes, odd_dir, f"FROM ({sql.FEATURE_CHANGE_FEED}) WHERE commit_version >= 30"
    )
    assert "GreaterThanOrEqual(commit_version,30)" in physical_plan(changes)
    versions_per_file = [
        pq.read_table(file)["commit_version"].to_pylist()
        for file in sorted(changes.inputFiles())
    ]
    assert list(chain(*versions_per_file)) == sorted(chain(*versions_per_file))


def test_replaying_change_feed_reproduces_merged_table(spark, odd_dir):
    change_feed = queries.feature_change_feed(spark, odd_dir)
    rows_by_id = {
        row["id"]: row for row in records(run_sql(odd_dir, "FROM car_features"))
    }
    for row in records(
        change_feed.orderBy("commit_version", desc("change_type")).drop(
            "commit_version", "committed_at"
        )
    ):
        if row.pop("change_type") in ("delete", "update_preimage"):
            assert rows_by_id.pop(row["id"]) == row
        else:
            rows_by_id[row["id"]] = row
    merged = run_sql(odd_dir, sql.FEATURE_TABLE_MERGE).drop_columns("last_version")
    assert rows_by_id == {row["id"]: row for row in records(merged)}
