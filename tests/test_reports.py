"""Tests for the reporting jobs."""

import numpy as np
import pytest

from reviewlake.plans.reports import queries, sql
from tests.support import records, run_sql

EXACT = {
    queries.competitor_comparison: sql.COMPETITOR_COMPARISON,
    queries.competitor_groups: sql.COMPETITOR_GROUPS,
    queries.segment_scorecard: sql.SEGMENT_SCORECARD,
    queries.top_cars_by_type: sql.TOP_CARS_BY_TYPE,
}


@pytest.mark.parametrize("job", EXACT)
def test_job_matches_reference_sql(sql_comparisons, job):
    sql_comparisons[job].result()


@pytest.fixture(params=["large sample", "odd", "empty"])
def sketched_dir(request, samples):
    if request.param == "large sample":
        return str(samples / "sf0.1")
    return request.getfixturevalue(f"{request.param}_dir")


def assert_is_quantile(estimate, values, probability, error):
    assert estimate in values
    assert np.mean(np.less(values, estimate)) <= probability + error
    assert np.mean(np.less_equal(values, estimate)) >= probability - error


def test_approximate_review_profiles_are_within_tolerance(spark, sketched_dir):
    exact = {
        row["car_name"]: row
        for row in records(run_sql(sketched_dir, sql.EXACT_REVIEW_VOLUMES))
    }
    estimates = records(queries.review_profile_approx(spark, sketched_dir))
    assert sorted(row["car_name"] for row in estimates) == sorted(exact)
    for row in estimates:
        expected = exact[row["car_name"]]
        assert row["review_rows"] == expected["review_rows"]
        assert row["distinct_texts"] == pytest.approx(
            expected["distinct_texts"], rel=0.05
        )
        assert row["distinct_accounts"] == pytest.approx(
            expected["distinct_accounts"], rel=0.05
        )
        if expected["lengths"]:
            assert_is_quantile(row["p95_chars"], expected["lengths"], 0.95, error=0.01)
        else:
            assert row["p95_chars"] is None


def test_lag_quantiles_are_within_rank_error(spark, sketched_dir):
    exact = {
        (table, month): lags
        for table, month, lags in map(
            dict.values, records(run_sql(sketched_dir, sql.LAGS))
        )
    }
    estimates = records(queries.arrival_lag_quantiles(spark, sketched_dir))
    assert len(estimates) == len(exact)
    for row in estimates:
        lags = exact[row["source_table"], row["load_month"]]
        assert (row["row_count"], row["max_lag"]) == (len(lags), max(lags))
        for column, probability in {
            "p50_lag": 0.5,
            "p95_lag": 0.95,
            "p99_lag": 0.99,
        }.items():
            assert_is_quantile(row[column], lags, probability, error=0.002)
