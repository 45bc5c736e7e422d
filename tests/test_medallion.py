"""Tests for the silver and gold layer batch jobs."""

import re

import pytest

from reviewlake.plans.medallion import gold, queries, sql
from tests.made_up import write_exports
from tests.support import assert_matches_sql, physical_plan, records, get_table_metadata

EXACT = {
    queries.car_review_batch_join: sql.CAR_REVIEW_BATCH_JOIN,
    queries.silver_as_of_review: sql.SILVER_AS_OF_REVIEW,
    queries.car_price_history: sql.CAR_PRICE_HISTORY,
    queries.gold_car_reviews: sql.GOLD_CAR_REVIEWS,
    queries.gold_from_sources: sql.GOLD_FROM_SOURCES,
    queries.gold_review_pages: sql.GOLD_REVIEW_PAGES,
    queries.quality_report: sql.QUALITY_REPORT,
    queries.silver_quarantine: sql.SILVER_QUARANTINE,
    queries.feature_key_violations: sql.FEATURE_KEY_VIOLATIONS,
    queries.orphan_review_names: sql.ORPHAN_REVIEW_NAMES,
    queries.unreviewed_cars: sql.UNREVIEWED_CARS,
    queries.gold_reconciliation: sql.GOLD_RECONCILIATION,
}


@pytest.mark.parametrize("job", EXACT)
def test_job_matches_reference_sql(sql_comparisons, job):
    sql_comparisons[job].result()


def test_refresh_overwrites_gold_table(spark, samples, odd_dir, lake):
    queries.gold_car_reviews(spark, str(samples / "sf0.001"), lake)
    queries.gold_car_reviews(spark, odd_dir, lake)
    assert_matches_sql(
        spark.table(f"{lake.namespace}.agg_cars"), odd_dir, sql.GOLD_CAR_REVIEWS
    )
    assert get_table_metadata(lake, "agg_cars")["quality"] == "gold"


def test_concatenated_pages_match_gold_text(spark, odd_dir):
    pages_by_car = {}
    for row in records(queries.gold_review_pages(spark, odd_dir).orderBy("page")):
        pages_by_car.setdefault(row["car_name"], []).append(row["concat_reviews"])
    expected = {
        row["car_name"]: row["concat_reviews"]
        for row in records(queries.gold_car_reviews(spark, odd_dir))
    }
    assert max(map(len, pages_by_car.values())) > 1
    assert {name: ", ".join(pages) for name, pages in pages_by_car.items()} == expected


@pytest.mark.usefixtures("as_if_large")
def test_oversized_review_text_raises_before_aggregation(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(gold, "MAX_TEXT_BYTES", 100)
    with pytest.raises(gold.TextTooLongError, match="in pages"):
        queries.gold_car_reviews(spark, odd_dir)


def test_text_size_limit_applies_to_cars_with_few_long_reviews(
    spark, tmp_path, monkeypatch
):
    reviews = [{"car_name__c": "rare", "review__c": letter * 600} for letter in "ab"]
    reviews += [{"car_name__c": "common", "review__c": "a"}] * 100
    data_dir = write_exports(
        tmp_path,
        {"cars": [{"name__c": "rare"}, {"name__c": "common"}], "car_reviews": reviews},
    )
    monkeypatch.setattr(gold, "MAX_TEXT_BYTES", 1000)
    with pytest.raises(gold.TextTooLongError, match="rare"):
        queries.gold_from_sources(spark, data_dir)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = physical_plan(queries.gold_review_pages(spark, odd_dir))
    assert re.search(
        r"PushedFilters: .*IsNotNull\(review__c\), IsNotNull\(rating__c\)", plan
    )
    assert "ReadSchema: struct<name__c:string>" in plan
