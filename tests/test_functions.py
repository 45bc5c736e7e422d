"""Tests for the column expression helpers."""

import math
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr

from reviewlake.functions import lists, numbers, replies, templates, text, vectors
from tests.support import settings


def apply(spark, expression, value_type, values):
    """Evaluate an expression over the column `x` for each value."""
    df = spark.createDataFrame([(value,) for value in values], f"x {value_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_render_template_preserves_braces_decimal_scale_and_nulls(spark):
    df = spark.createDataFrame(
        [("{price} {0}", Decimal("25000.00"), None)],
        "name string, price decimal(9,2), n int",
    )
    rendered = df.select(
        templates.render_template("{{{Name}}} {PRICE} {n}", df)
    ).first()[0]
    assert rendered == "{{price} {0}} 25000.00 None"


@pytest.mark.parametrize("template", ["{missing}", "{}", "{id:>5}", "{id!r}"])
def test_render_template_rejects_invalid_placeholders(spark, template):
    with pytest.raises(ValueError, match="placeholder"):
        templates.render_template(template, spark.range(1))


def test_mean_rating_rounds_once_half_away_from_zero(spark):
    totals_and_counts = [
        (Decimal(25), 8),
        (Decimal(-25), 8),
        (Decimal(3124996), 1000000),
        (None, 0),
        (Decimal(0), 0),
    ]
    mean_rating = numbers.mean_rating_from_totals(col("x.total"), col("x.n"))
    actual = apply(
        spark, mean_rating, "struct<total: decimal(13,1), n: long>", totals_and_counts
    )
    assert actual == [Decimal("3.13"), Decimal("-3.13"), Decimal("3.12"), None, None]


def test_seconds_between_ntz_timestamps_ignores_session_time_zone(spark):
    dst_gap_timestamp = datetime(2025, 3, 30, 2, 30, 0, 1)
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        epoch_seconds = numbers.seconds_between(
            expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), col("x")
        )
        actual = apply(spark, epoch_seconds, "timestamp_ntz", [dst_gap_timestamp])
    assert actual == [Decimal("1743301800.000001")]


def test_collect_ordered_list_preserves_nulls(spark):
    df = spark.createDataFrame(
        [("c", 3), (None, 2), ("a", 1)], "value string, place int"
    ).repartition(3)
    assert df.agg(lists.collect_ordered_list("value", "place")).first()[0] == [
        "a",
        None,
        "c",
    ]


def test_get_json_string_returns_null_for_malformed_json_or_non_strings(spark):
    # The malformed response bodies are synthetic.
    bodies = [
        '{"a": "x"}',
        ' {"a": "\\u00e9"}\n',
        '{"a": "x"',
        '{"a": "x"} tail',
        '{"a": "x"}]',
        '{"a": 5}',
        "",
        None,
    ]
    actual = apply(
        spark,
        replies.get_json_string(replies.parse_json_body("x"), "$.a"),
        "string",
        bodies,
    )
    assert actual == ["x", "é", None, None, None, None, None, None]


def test_tokenize_splits_on_non_alphanumeric_characters(spark):
    texts = ["4x4, Caf\u00e9_cafe\u0301s 東京", "?!", None]
    assert apply(spark, text.tokenize_lowercase("x"), "string", texts) == [
        ["4x4", "caf\u00e9", "cafe", "s", "東京"],
        [],
        None,
    ]


def test_normalize_text_ignores_case_punctuation_and_accent_encoding(spark):
    names = ["Caf\u00e9 GT", "CAFE\u0301-gt ", "--", None]
    assert apply(spark, text.normalize_text("x"), "string", names) == [
        "caf\u00e9gt",
        "caf\u00e9gt",
        "",
        "",
    ]


@pytest.mark.parametrize("entry_type", ["float", "double"])
def test_valid_vectors_are_complete_finite_and_nonzero(spark, entry_type):
    valid = [[1.0, 0.0], [-1.0, -2.0]]
    invalid = [
        None,
        [],
        [1.0],
        [0.0, -0.0],
        *([1.0, value] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    actual = apply(
        spark, vectors.is_valid_vector("x", 2), f"array<{entry_type}>", valid + invalid
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_l2_normalize_preserves_zero_and_null_vectors(spark):
    normalized = apply(
        spark, vectors.l2_normalize("x"), "array<int>", [[300000, 400000], [0, 0], None]
    )
    assert normalized == [[0.6, 0.8], [0.0, 0.0], None]
