"""Tests for the sales jobs. The chat messages are synthetic."""

import json
from datetime import timedelta

import pytest

from reviewlake.plans.sales import queries, sql
from tests.made_up import START, write_exports
from tests.support import collect_sorted_tuples

EXACT = {
    queries.chat_sales_attribution: sql.CHAT_SALES_ATTRIBUTION,
    queries.accessory_suggestions: sql.ACCESSORY_SUGGESTIONS,
}


@pytest.mark.parametrize("job", EXACT)
def test_job_matches_reference_sql(sql_comparisons, job):
    sql_comparisons[job].result()


def test_attribution_window_bounds_are_inclusive(spark, tmp_path):
    content = json.dumps(
        {"result": {"data_array": [["gone", 0.9], ["f", 0.8], ["f", 0.7]]}}
    )
    turns = [
        {
            "session_id": 1,
            "turn": 4,
            "role": "tool",
            "content": content,
            "account_id": "a",
            "sent_at": START,
        }
    ]
    epsilon = timedelta(microseconds=1)
    window = timedelta(days=30)
    sales = [
        {
            "purchase_id": purchase_id,
            "account_id": "a",
            "car_name": "X",
            "purchased_at": START + delay,
        }
        for purchase_id, delay in enumerate(
            [-epsilon, timedelta(), window, window + epsilon]
        )
    ]
    tables = {
        "chat_turns": turns,
        "purchases": sales,
        "car_features": [{"id": "f", "car_name": "X"}],
    }
    attributed_df = queries.chat_sales_attribution(
        spark, write_exports(tmp_path, tables)
    ).drop("car_name", "price")
    assert collect_sorted_tuples(attributed_df) == [
        (0, 0, None, None, None),
        (1, 1, 1, 4, 2),
        (2, 1, 1, 4, 2),
        (3, 0, None, None, None),
    ]


def test_unsold_car_falls_back_to_top_accessories_for_car_type(spark, tmp_path):
    cars = [
        {"id": name, "name__c": name, "car_type_c__c": "SUV"}
        for name in ("sold", "unsold")
    ]
    baskets = [["rack", "mats", "mats"], ["rack", None, ""]]
    sales = [
        {"purchase_id": i, "car_name": "sold", "accessories": basket}
        for i, basket in enumerate(baskets)
    ]
    suggestions_df = queries.accessory_suggestions(
        spark, write_exports(tmp_path, {"cars": cars, "purchases": sales})
    )
    assert collect_sorted_tuples(suggestions_df.filter("car_name = 'unsold'")) == [
        ("unsold", 1, "rack", 0, 2),
        ("unsold", 2, "mats", 0, 1),
    ]
