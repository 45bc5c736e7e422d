"""Tests that incremental jobs converge to the batch result regardless of arrival order or interruptions."""

from datetime import date, datetime
from decimal import Decimal
from itertools import count, cycle

import pytest
from pyspark.errors import StreamingQueryException

from reviewlake.gateway import FileSystem
from reviewlake.models.inference import Model, ModelFailure
from reviewlake.plans.medallion.gold import GOLD, GOLD_PAGES
from reviewlake.plans.medallion.sql import GOLD_CAR_REVIEWS, GOLD_REVIEW_PAGES
from reviewlake.plans.retrieval.queries import recommend_walk_in_buyers
from reviewlake.plans.retrieval.sql import SUGGESTIONS_FROM_SOURCES
from reviewlake.sources.exports import FILES_PER_BATCH, SCHEMAS, read_export
from reviewlake.sources.keyed import KeyedTable
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import AppendOnlyTable
from reviewlake.streaming import application, buyers, queries, recent, sql
from reviewlake.streaming.catalog import ingest_table
from reviewlake.streaming.medallion import SILVER, refresh_gold
from tests.made_up import SKEWED_CAR_NAME, START, write_export, write_exports
from tests.recording import CallLog
from tests.support import (
    assert_matches_sql,
    physical_plan,
    run_sql,
    settings,
    get_table_metadata,
    collect_sorted_tuples,
)

CRM_EXPORTS = ("cars", "car_reviews")

# Map each job to its reference SQL and the exports that receive new rows between runs.
JOBS = {
    queries.bronze_cars_ingest: (sql.BRONZE_CARS_INGEST, ["cars"]),
    queries.bronze_reviews_ingest: (sql.BRONZE_REVIEWS_INGEST, ["car_reviews"]),
    queries.silver_car_360: (sql.SILVER_CAR_360, CRM_EXPORTS),
    queries.medallion_update: (sql.MEDALLION_UPDATE, CRM_EXPORTS),
    queries.recommend_from_sources: (SUGGESTIONS_FROM_SOURCES, CRM_EXPORTS),
    queries.cars_current_upsert: (sql.CARS_CURRENT_UPSERT, ["cars"]),
    queries.silver_current_upsert: (sql.SILVER_CURRENT_UPSERT, CRM_EXPORTS),
    queries.stream_silver_static_cars: (sql.STREAM_SILVER_STATIC_CARS, ["car_reviews"]),
    queries.stream_quality_metrics: (sql.STREAM_QUALITY_METRICS, ["car_reviews"]),
    queries.stream_gold_scores: (sql.STREAM_GOLD_SCORES, ["car_reviews"]),
    queries.stream_daily_ratings: (sql.STREAM_DAILY_RATINGS, ["car_reviews"]),
    queries.stream_recommendations: (sql.STREAM_RECOMMENDATIONS, ["buyer_requests"]),
    queries.stream_chat_memory: (sql.STREAM_CHAT_MEMORY, ["chat_turns"]),
    queries.gold_incremental_refresh: (sql.GOLD_INCREMENTAL_REFRESH, CRM_EXPORTS),
    queries.stream_silver_time_bounded: (sql.STREAM_SILVER_TIME_BOUNDED, CRM_EXPORTS),
    queries.stream_review_dedup: (sql.STREAM_REVIEW_DEDUP, ["car_reviews"]),
}
EXACT = {
    job: statement
    for job, (statement, _) in JOBS.items()
    if job is not queries.recommend_from_sources
}


def run_with_injected_failures(monkeypatch, run_job):
    """Retry a job until it succeeds, failing it just before its first commit and once after each table commits."""
    original_write = FileSystem.write
    triggered = set()

    def failing_write(fs, directory, name, value):
        if not triggered:
            triggered.add("first")
            raise InterruptedError("stopped for the test")
        original_write(fs, directory, name, value)
        if directory not in triggered:
            triggered.add(directory)
            raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(FileSystem, "write", failing_write)
        for attempt in count():
            try:
                run_job()
                return attempt
            except (InterruptedError, StreamingQueryException) as error:
                assert "stopped for the test" in str(error)


@pytest.mark.parametrize("job", EXACT)
def test_job_matches_reference_sql(sql_comparisons, job):
    sql_comparisons[job].result()


def test_recommend_from_sources_uses_exact_search_hits(spark, data_dir):
    answers_df = queries.recommend_from_sources(spark, data_dir)
    assert_matches_sql(
        answers_df.drop("recommendation"), data_dir, SUGGESTIONS_FROM_SOURCES
    )


@pytest.mark.parametrize("job", JOBS)
def test_result_is_independent_of_arrival_order_and_restarts(
    spark, odd_tables, lake, tmp_path, monkeypatch, job
):
    statement, incremental_exports = JOBS[job]
    data_dir = write_exports(
        tmp_path,
        odd_tables | {name: odd_tables[name][0::3] for name in incremental_exports},
    )
    job(spark, data_dir, lake)
    for name in incremental_exports:
        write_export(tmp_path, name, odd_tables[name][1::3])
        write_export(tmp_path, name, odd_tables[name][2::3])
    with settings(spark, {FILES_PER_BATCH: "1"}):
        assert (
            run_with_injected_failures(monkeypatch, lambda: job(spark, data_dir, lake))
            >= 2
        )
    assert_matches_sql(
        job(spark, data_dir, lake).drop("recommendation"), data_dir, statement
    )


def test_replay_with_different_snapshot_does_not_drop_or_duplicate_reviews(
    spark, odd_dir, lake, monkeypatch
):
    snapshots = cycle([date(2030, 1, 1), date(2024, 12, 1)])
    run_with_injected_failures(
        monkeypatch,
        lambda: queries.stream_silver_static_cars(
            spark, odd_dir, lake, next(snapshots)
        ),
    )
    reviews_df = queries.stream_silver_static_cars(spark, odd_dir, lake).select(
        "id", "systemmodstamp"
    )
    assert_matches_sql(
        reviews_df,
        odd_dir,
        f"SELECT id, systemmodstamp FROM ({sql.STREAM_SILVER_STATIC_CARS})",
    )


def test_gold_totals_resume_between_and_within_runs(
    spark, odd_tables, lake, tmp_path, monkeypatch
):
    for before_cutoff in (True, False):
        for name in CRM_EXPORTS:
            rows = [
                row
                for row in odd_tables[name]
                if (row["loaded_at"] < datetime(2025, 2, 15)) == before_cutoff
            ]
            write_export(tmp_path, name, rows)
        run_with_injected_failures(
            monkeypatch,
            lambda: queries.gold_incremental_refresh(spark, str(tmp_path), lake),
        )
    refresh_log_df = queries.gold_incremental_refresh(spark, str(tmp_path), lake)
    assert_matches_sql(refresh_log_df, tmp_path, sql.GOLD_INCREMENTAL_REFRESH)
    latest_quarter_clause = (
        "QUALIFY quarter_start = max(quarter_start) OVER (PARTITION BY car_name)"
    )
    totals_sql = f"SELECT * EXCLUDE (quarter_start) FROM ({sql.GOLD_INCREMENTAL_REFRESH}) {latest_quarter_clause}"
    assert_matches_sql(
        spark.table(f"{lake.namespace}.agg_cars_totals"), tmp_path, totals_sql
    )


def test_load_time_filter_limits_scan_to_batch_time_range(spark, odd_dir):
    reviews_df = read_export(spark, odd_dir, "car_reviews")
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        batch_df = reviews_df.filter("month(loaded_at) = 3")
        in_range_df = reviews_df.filter(recent.build_load_time_filter(batch_df))
        assert in_range_df.count() == batch_df.count() > 0
    assert "GreaterThanOrEqual(loaded_at,2025-03-01" in physical_plan(in_range_df)


def test_bronze_schema_evolves_with_catalog_source(spark, lake):
    source = f"{lake.namespace}.crm"
    target = f"{lake.namespace}.raw"

    def ingest():
        return collect_sorted_tuples(
            ingest_table(spark, source, target, lake.checkpoint("raw"))
        )

    spark.sql(f"CREATE TABLE {source} USING parquet AS SELECT 1 AS id")
    assert ingest() == [(1,)]
    spark.sql(f"ALTER TABLE {source} ADD COLUMNS (note string)")
    assert ingest() == [(1, None)]
    spark.sql(f"INSERT INTO {source} VALUES (2, 'new'), (2, 'new')")
    assert ingest() == ingest() == [(1, None), (2, "new"), (2, "new")]
    assert get_table_metadata(lake, "raw")["quality"] == "bronze"


def test_each_join_outcome_has_separate_catalog_table(spark, odd_dir, lake):
    outcomes = (
        queries.stream_silver_static_cars(spark, odd_dir, lake)
        .groupBy("outcome")
        .count()
        .collect()
    )
    tables = {
        "joined": "car_review_enriched",
        "retried": "car_review_retried",
        "parked": "car_review_parked",
    }
    assert dict(outcomes) == {
        outcome: spark.table(f"{lake.namespace}.{name}").count()
        for outcome, name in tables.items()
    }


def test_walk_in_recommendation_includes_newly_ingested_review(
    spark, odd_tables, lake, tmp_path
):
    preference = "zebra giraffe okapi"
    data_dir = write_exports(
        tmp_path,
        odd_tables | {"buyer_requests": [{"request_id": 1, "preference": preference}]},
    )
    assert (
        queries.recommend_from_new_reviews(spark, data_dir, lake).first().fresh_hits
        == 2
    )
    review = {
        "id": "new",
        "car_name__c": SKEWED_CAR_NAME,
        "rating__c": 4,
        "review__c": f"{preference} " * 9,
    }
    write_export(
        tmp_path,
        "car_reviews",
        [review | {"systemmodstamp": START, "loaded_at": START}],
    )
    answer = queries.recommend_from_new_reviews(spark, data_dir, lake).first()
    assert (answer.ids[0], answer.fresh_hits) == ("new", 1)
    (ad_hoc_answer,) = recommend_walk_in_buyers(
        spark, data_dir, lake, index=application.PRODUCT_INDEX, wish=preference
    ).collect()
    assert ad_hoc_answer.ids == answer.ids
    (known_buyer_answer,) = queries.recommend_from_new_reviews(
        spark, data_dir, lake, firstname="Ana", lastname="O'Neil"
    ).collect()
    ids = [
        row["id"]
        for row in odd_tables["accounts"]
        if (row["firstname"], row["lastname"]) == ("Ana", "O'Neil")
    ]
    assert known_buyer_answer.account_id == min(ids, default=None)


def test_refresh_without_new_rows_writes_nothing(spark, odd_dir, lake, monkeypatch):
    queries.medallion_update(spark, odd_dir, lake)
    assert (
        run_with_injected_failures(
            monkeypatch, lambda: queries.medallion_update(spark, odd_dir, lake)
        )
        == 0
    )
    for name, tier, row_count, *_ in collect_sorted_tuples(
        run_sql(odd_dir, sql.MEDALLION_UPDATE)
    ):
        metadata = get_table_metadata(lake, name)
        assert metadata["quality"] == tier and metadata["comment"]
        assert spark.table(f"{lake.namespace}.{name}").count() == row_count


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("page_chars", "table", "statement"),
    [(None, "agg_cars", GOLD_CAR_REVIEWS), (8000, "agg_cars_pages", GOLD_REVIEW_PAGES)],
    ids=["whole", "in pages"],
)
def test_gold_refresh_upserts_only_affected_cars(
    spark, odd_tables, lake, tmp_path, page_chars, table, statement
):
    write_export(tmp_path, "cars", odd_tables["cars"])
    for rows in (odd_tables["car_reviews"][12:], odd_tables["car_reviews"][:12]):
        write_export(tmp_path, "car_reviews", rows)
        queries.medallion_update(spark, str(tmp_path), lake, page_chars)
    assert_matches_sql(spark.table(f"{lake.namespace}.{table}"), tmp_path, statement)
    writes = (
        KeyedTable(lake, GOLD_PAGES if page_chars else GOLD).writes_after(0).collect()
    )
    assert (
        set()
        < {row.car_name for row in writes}
        <= {row["car_name__c"] for row in odd_tables["car_reviews"][:12]}
    )


def test_gold_merges_new_reviews_and_late_cars_without_reading_stored_text(
    spark, lake, tmp_path, monkeypatch
):
    def ingest_batch(car_name, *reviews):
        write_export(tmp_path, "cars", [{"name__c": car_name}])
        rows = [
            {"car_name__c": name, "rating__c": Decimal(rating), "review__c": text}
            for name, rating, text in reviews
        ]
        write_export(tmp_path, "car_reviews", rows)
        queries.silver_car_360(spark, str(tmp_path), lake)
        return refresh_gold(AppendOnlyTable(lake, SILVER))

    ingest_batch("early", ("early", 5, "roomy"), ("late", 3, "loud"))
    with monkeypatch.context() as patch:
        patch.setattr(
            KeyedTable, "read", lambda table: pytest.fail(f"{table.name} was read.")
        )
        gold = ingest_batch(
            "late", ("early", 2, "cheap"), ("early", 1, "roomy"), ("early", 1, None)
        )
    assert collect_sorted_tuples(gold.read()) == [
        ("early", Decimal("2.67"), "cheap, roomy"),
        ("late", Decimal("3.00"), "loud"),
    ]


def test_empty_export_directories_produce_empty_tables(spark, tmp_path):
    for name in SCHEMAS:
        (tmp_path / f"{name}.parquet").mkdir()
    assert (
        collect_sorted_tuples(
            queries.medallion_update(spark, str(tmp_path)).select("row_count")
        )
        == [(0,)] * 4
    )


def test_missing_checkpoint_raises(spark, odd_tables, lake, tmp_path, monkeypatch):
    queries.bronze_cars_ingest(spark, write_exports(tmp_path, odd_tables), lake)
    write_export(tmp_path, "cars", odd_tables["cars"])
    monkeypatch.setattr(
        Lake, "checkpoint", lambda lake, job: lake.path("elsewhere", job)
    )
    with pytest.raises(RuntimeError, match="checkpoint"):
        queries.bronze_cars_ingest(spark, str(tmp_path), lake)


def test_application_retries_only_failed_descriptions(spark, odd_dir, lake, tmp_path):
    def describe_with_timeouts(request):
        if "snow" in request:
            raise TimeoutError
        return ""

    call_log = CallLog(tmp_path)
    recovered_model = Model("describer", call_log.around(lambda request: ""))
    with pytest.raises(ModelFailure, match="TimeoutError"):
        queries.recommend_from_sources(
            spark, odd_dir, lake, Model("describer", describe_with_timeouts)
        )
    assert not spark.catalog.tableExists(f"{lake.namespace}.known_buyer_answers")
    queries.recommend_from_sources(
        spark, odd_dir, lake, Model("describer", describe_with_timeouts, may_fail=True)
    )
    answers_df = queries.recommend_from_sources(spark, odd_dir, lake, recovered_model)
    assert_matches_sql(
        answers_df.drop("recommendation"), odd_dir, SUGGESTIONS_FROM_SOURCES
    )
    assert {"snow" in request for request in call_log.new_calls()} == {True}
    queries.recommend_from_sources(spark, odd_dir, lake, recovered_model)
    assert not call_log.new_calls()


def test_side_table_row_counts_match_metrics(spark, odd_dir, lake):
    passed_count = (
        queries.stream_quality_metrics(spark, odd_dir, lake)
        .groupBy()
        .sum("passed_rows")
        .first()[0]
    )
    late_count = (
        queries.stream_daily_ratings(spark, odd_dir, lake)
        .groupBy()
        .sum("late_reviews")
        .first()[0]
    )
    assert (
        spark.table(f"{lake.namespace}.car_review_passed").count() == passed_count > 0
    )
    assert spark.table(f"{lake.namespace}.car_ratings_late").count() == late_count > 0


def test_chat_memory_evicts_messages_older_than_full_window(spark, lake, tmp_path):
    # The chat turns are synthetic.
    for turns in ([10, 11, 12], [13, 14, 15, 16], [1, 11]):
        write_export(
            tmp_path,
            "chat_turns",
            [{"session_id": 1, "turn": turn, "role": "user"} for turn in turns],
        )
        queries.stream_chat_memory(spark, str(tmp_path), lake)
    retained_df = KeyedTable(lake, buyers.RETAINED_MESSAGES).read()
    assert collect_sorted_tuples(retained_df.select("turn")) == [
        (12,),
        (13,),
        (14,),
        (15,),
        (16,),
    ]
