"""Tests for model inference. The endpoints, responses and token are fake; no network requests are made."""

import hashlib
import io
import json
import os
import sys
import unicodedata
import urllib.error
from dataclasses import replace

import pytest
import regex
from pyspark.sql.functions import col

from reviewlake.models import hosted, inference, standins
from reviewlake.models.inference import Model, PermanentError, infer, make_embedder
from reviewlake.session import materialize
from reviewlake.sources.keyed import KeyedTable
from tests.made_up import LONG_TEXT, EDGE_CASE_TEXTS
from tests.recording import CallLog
from tests.support import physical_plan, settings, collect_sorted_tuples

URL = "https://models.example/v1"


@pytest.fixture
def prompts(spark):
    return lambda *texts: spark.createDataFrame(
        list(enumerate(texts)), "id int, text string"
    )


@pytest.fixture
def log(tmp_path):
    return CallLog(tmp_path)


@pytest.mark.usefixtures("as_if_large")
def test_infer_calls_model_once_per_distinct_prompt(lake, prompts, log):
    texts = ["a"] * 40 + ["A", "a ", None]
    result_df = infer(
        prompts(*texts),
        col("text"),
        Model("doubler", log.around(lambda text: text * 2)),
        lake,
    )
    expected = {(i, text, text and text * 2, None) for i, text in enumerate(texts)}
    assert set(collect_sorted_tuples(result_df)) == expected
    assert result_df.count() == len(texts)
    assert log.new_calls() == {"a": 1, "A": 1, "a ": 1}


@pytest.mark.usefixtures("as_if_large")
def test_cached_rerun_shuffles_hashes_instead_of_prompts(lake, prompts, monkeypatch):
    df = materialize(prompts("a", "b", "a"))
    model = Model("shouter", str.upper)
    plans = []
    infer(df, col("text"), model, lake)

    def record_plan_and_materialize(intermediate_df):
        plans.append(physical_plan(intermediate_df))
        return materialize(intermediate_df)

    monkeypatch.setattr(inference, "materialize", record_plan_and_materialize)
    monkeypatch.setattr(
        KeyedTable, "upsert", lambda *_: pytest.fail("The model was asked again.")
    )
    plans.append(physical_plan(infer(df, col("text"), model, lake, keep=["id"])))
    exchanges = regex.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    shuffled_columns = set(regex.findall(r"(\w+)#", " ".join(exchanges)))
    assert "prompt_hash" in shuffled_columns and not shuffled_columns & {
        "text",
        "prompt",
    }


def test_infer_records_failures_and_retries_only_transient_errors(lake, prompts, log):
    def flaky_call(prompt):
        if prompt == "busy":
            raise TimeoutError
        if prompt == "refused":
            raise PermanentError("no")
        return "first"

    df = prompts("fine", "busy", "refused")
    first_run_df = infer(
        df,
        col("text"),
        Model("moody", log.around(flaky_call), attempts=3),
        lake,
        keep=["id"],
    )
    assert collect_sorted_tuples(first_run_df) == [
        (0, "first", None),
        (1, None, "TimeoutError"),
        (2, None, "no"),
    ]
    assert log.new_calls() == {"fine": 1, "busy": 3, "refused": 1}

    second_run_df = infer(
        df,
        col("text"),
        Model("moody", log.around(lambda prompt: "second")),
        lake,
        keep=["id"],
    )
    assert collect_sorted_tuples(second_run_df) == [
        (0, "first", None),
        (1, "second", None),
        (2, None, "no"),
    ]
    assert log.new_calls() == {"busy": 1}


def test_invalid_response_fails_only_affected_row(lake, prompts):
    responses = {"fine": "yes", "missing": None, "number": 7, "half an emoji": "\ud83d"}
    result_df = infer(
        prompts(*responses), col("text"), Model("sloppy", responses.get), lake
    )
    assert collect_sorted_tuples(
        result_df.filter("error_message IS NULL").select("text", "reply")
    ) == [("fine", "yes")]
    assert result_df.filter("reply IS NULL").count() == 3


def test_infer_batches_prompts_and_retries_failed_batch_individually(
    lake, prompts, log
):
    def invert(text):
        return 1 / int(text)

    model = Model(
        "inverse",
        log.around(invert),
        "double",
        lambda texts: list(map(invert, texts)),
        4,
        tasks=1,
    )
    result_df = infer(prompts(*map(str, range(12))), col("text"), model, lake)
    assert collect_sorted_tuples(result_df.filter("reply IS NULL").select("text")) == [
        ("0",)
    ]
    assert result_df.filter("reply = try_divide(1, id)").count() == 11
    assert len(log.new_calls()) == 4


def test_interrupted_run_resumes_from_last_commit(lake, prompts, log, monkeypatch):
    df = prompts(*map(str, range(40)))
    model = Model("echo", log.around(str), instalments=4)
    original_upsert = KeyedTable.upsert

    def fail_after_two_commits(table, responses_df):
        if table.version() == 1:
            raise InterruptedError
        return original_upsert(table, responses_df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_after_two_commits)
        infer(df, col("text"), model, lake)
    calls_before_failure = log.new_calls()
    assert infer(df, col("text"), model, lake).filter("reply = text").count() == 40
    assert 0 < len(calls_before_failure) < 40
    assert set((calls_before_failure + log.new_calls()).values()) == {1}


def test_worker_crash_does_not_drop_or_duplicate_rows(lake, prompts, tmp_path):
    crash_marker = tmp_path / "died"

    def crash_once(prompt):
        if prompt == "7" and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return prompt

    result_df = infer(
        prompts(*map(str, range(20))),
        col("text"),
        Model("fragile", crash_once, tasks=2),
        lake,
        ["id"],
    )
    assert crash_marker.exists()
    assert sorted(collect_sorted_tuples(result_df)) == [
        (i, str(i), None) for i in range(20)
    ]


def test_rate_limit_applies_across_all_tasks(lake, prompts, log):
    model = Model("limited", log.around(str), tasks=2, threads=4, calls_per_second=20)
    infer(prompts(*map(str, range(40))), col("text"), model, lake)
    call_times = sorted(log_file.stat().st_mtime for log_file in log.folder.iterdir())
    assert len(call_times) == 40
    assert (
        max(sum(start <= ts < start + 1 for ts in call_times) for start in call_times)
        <= 20 + model.tasks
    )


@pytest.mark.parametrize(
    "options", [{"name": "a b"}, {"attempts": 0}, {"calls_per_second": 1}]
)
def test_model_rejects_invalid_settings(options):
    with pytest.raises(ValueError, match=r"table name|at least one|known number"):
        Model(**{"name": "model", "call": str} | options)


def test_embedder_skips_blank_texts_and_raises_on_model_failure(lake, prompts):
    embedder = make_embedder(
        Model("inverse", lambda text: [1 / float(text)], "array<float>"), lake
    )
    assert collect_sorted_tuples(embedder(prompts("2", " ", None), "text")) == [
        (0, "2", [0.5]),
        (1, " ", None),
        (2, None, None),
    ]
    with pytest.raises(RuntimeError, match="could not embed"):
        embedder(prompts("0"), "text")


def test_word_counts_match_python_reference_across_unicode(prompts):
    chars = [
        chr(code)
        for code in range(sys.maxunicode + 1)
        if unicodedata.category(chr(code))[0] != "C"
    ]
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "a_b\u00a0c\x00d\te", " x".join(chars)]

    def count_hashed_words(text):
        counts = [0] * standins.NUM_BUCKETS
        for word in regex.findall(r"[\p{L}\p{N}]+", text or ""):
            counts[hashlib.md5(word.lower().encode()).digest()[0]] += 1
        return counts if any(counts) else None

    embedded_df = standins.word_counts(prompts(*texts), "text").orderBy("id")
    assert [row.embedding for row in embedded_df.collect()] == list(
        map(count_hashed_words, texts)
    )


def make_stub_endpoint(response, sent_requests):
    def open_url(request, timeout):
        sent_requests.append(request)
        if isinstance(response, int):
            raise urllib.error.HTTPError(URL, response, "made up", {}, None)
        return io.BytesIO(json.dumps(response).encode())

    return hosted.Endpoint(URL, "small", open_url=open_url)


def test_chat_request_includes_payload_model_and_bearer_token(monkeypatch):
    monkeypatch.setenv(hosted.TOKEN_ENV_VAR, "made-up")
    sent_requests = []
    endpoint = make_stub_endpoint(
        {"choices": [{"message": {"content": "Hello"}}]}, sent_requests
    )
    assert endpoint.chat('{"messages": [], "n": 1}') == "Hello"
    assert json.loads(sent_requests[0].data) == {
        "messages": [],
        "n": 1,
        "model": "small",
    }
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up"


def test_embedding_endpoint_returns_vectors_in_input_order():
    unordered_response = {
        "data": [{"index": 1, "embedding": [2]}, {"index": 0, "embedding": [1]}]
    }
    assert make_stub_endpoint(unordered_response, []).embed_many(["one", "two"]) == [
        [1.0],
        [2.0],
    ]
    assert make_stub_endpoint({"data": [{"embedding": [1, 0.5]}]}, []).embed(
        "text"
    ) == [1.0, 0.5]


def test_long_text_is_embedded_in_chunks_without_truncation():
    sent_requests = []
    endpoint = make_stub_endpoint(
        {"data": [{"embedding": [value]} for value in (3, 6, 7)]}, sent_requests
    )
    assert replace(endpoint, max_embedded_chars=4).embed_many(["abcdef", "g"]) == [
        [4.0],
        [7.0],
    ]
    assert json.loads(sent_requests[0].data)["input"] == ["abcd", "ef", "g"]


@pytest.mark.parametrize(
    ("status", "error"),
    [(400, PermanentError), (401, OSError), (429, OSError), (503, OSError)],
)
def test_http_errors_are_classified_as_permanent_or_retryable(status, error):
    with pytest.raises(error):
        make_stub_endpoint(status, []).embed("text")


def test_retry_respects_retry_after_header(lake, prompts, log):
    def raise_rate_limit_error(request, timeout):
        raise urllib.error.HTTPError(URL, 429, "made up", {"Retry-After": "1"}, None)

    model = Model(
        "busy",
        log.around(hosted.Endpoint(URL, open_url=raise_rate_limit_error).chat),
        attempts=2,
    )
    infer(prompts("{}"), col("text"), model, lake)
    first_call_time, retry_time = sorted(
        log_file.stat().st_mtime for log_file in log.folder.iterdir()
    )
    assert retry_time - first_call_time > 0.9


def test_hosted_models_are_configured_from_spark_conf(spark, lake):
    assert hosted.get_configured_chat_model(spark) is None
    assert hosted.get_configured_embedder(lake) is None
    chat_conf = {"url": URL, "model": "Small-2", "callsPerSecond": "3"}
    with settings(
        spark,
        {f"spark.reviewlake.chat.{name}": value for name, value in chat_conf.items()},
    ):
        model = hosted.get_configured_chat_model(spark)
        with settings(spark, {"spark.reviewlake.chat.url": f"{URL}/other"}):
            assert hosted.get_configured_chat_model(spark).name != model.name
    assert model.name.startswith("hosted_small_2_")
    assert model.calls_per_second == 3
