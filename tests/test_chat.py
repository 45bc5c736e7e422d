"""Tests for the chat jobs. All chat turns are synthetic."""

import json

import pytest

from reviewlake.models.inference import Model
from reviewlake.plans.chat import queries, sql
from tests.made_up import write_exports
from tests.support import records, run_sql, collect_sorted_tuples

EXACT = {
    queries.chat_memory_window: sql.CHAT_MEMORY_WINDOW,
    queries.chat_model_inputs: sql.CHAT_MODEL_INPUTS,
    queries.search_result_keys: sql.SEARCH_RESULT_KEYS,
    queries.chat_tool_context: sql.CHAT_TOOL_CONTEXT,
    queries.car_exposure: sql.CAR_EXPOSURE,
}


@pytest.mark.parametrize("job", EXACT)
def test_job_matches_reference_sql(sql_comparisons, job):
    sql_comparisons[job].result()


def test_agent_answers_every_pending_session(spark, data_dir):
    latest_turns = {}
    for row in records(
        run_sql(
            data_dir,
            "FROM chat_turns WHERE role IN ('user', 'assistant') ORDER BY turn",
        )
    ):
        latest_turns[row["session_id"]] = row
    expected = [
        (session_id, row["turn"], "answered")
        for session_id, row in latest_turns.items()
        if row["role"] == "user"
    ]
    answers = queries.chat_agent_answers(spark, data_dir)
    assert sorted(
        collect_sorted_tuples(answers.select("session_id", "turn", "status"))
    ) == sorted(expected)
    assert all(row["answer"] for row in records(answers))


def test_agent_is_limited_to_five_exchanges_of_history_and_five_tool_calls(
    spark, tmp_path
):
    def fake_assistant(request):
        user_messages = [
            message["content"]
            for message in json.loads(request)["messages"]
            if message["role"] == "user"
        ]
        tool_calls = [
            ("buyer_preferences", ""),
            ("search_cars", "snow"),
            ("similar_cars", "f1"),
        ]
        first_message = user_messages[0]
        completed_calls = sum("tool_result" in text for text in user_messages)
        if first_message == "fail":
            raise ConnectionError
        if first_message == "loop":
            return json.dumps({"tool": "no_such_tool"})
        if completed_calls < len(tool_calls):
            return json.dumps(
                {
                    "tool": tool_calls[completed_calls][0],
                    "input": tool_calls[completed_calls][1],
                }
            )
        return json.dumps(user_messages)

    turns = [
        *(
            {"session_id": 1, "turn": turn, "content": f"q{turn}", "account_id": "a"}
            for turn in range(7)
        ),
        {"session_id": 2, "turn": 0, "content": "loop"},
        {"session_id": 3, "turn": 0, "content": "fail"},
    ]
    tables = {
        "chat_turns": [turn | {"role": "user"} for turn in turns],
        "accounts": [{"id": "a", "preferences__c": "dogs"}],
        "car_features": [
            {"id": "f1", "car_name": "Alp", "automated_description": "snow"},
            {"id": "f2", "car_name": "Alp", "automated_description": "snow city"},
            {"id": "f3", "car_name": "Urb", "automated_description": "city"},
        ],
        "feature_vectors": [
            {"id": feature_id, "embedding": [1.0] * 64}
            for feature_id in ("f1", "f2", "f3")
        ],
    }
    answers = queries.chat_agent_answers(
        spark,
        write_exports(tmp_path, tables),
        assistant=Model("scripted", fake_assistant),
    )
    answered_row, tool_limit_row, error_row = records(answers.orderBy("session_id"))

    echoed_messages = json.loads(answered_row["answer"])
    preferences, search_result, similar_result = (
        json.loads(text)["tool_result"] for text in echoed_messages[5:]
    )
    assert echoed_messages[:5] == ["q2", "q3", "q4", "q5", "q6"]
    assert preferences == {"preferences": "dogs"}
    assert [
        [car["id"] for car in result["cars"]]
        for result in (search_result, similar_result)
    ] == [["f1", "f3"], ["f3"]]
    assert (answered_row["status"], answered_row["retrieved_ids"]) == (
        "answered",
        ["f1", "f3"],
    )
    assert (
        tool_limit_row["status"],
        tool_limit_row["answer"],
        len(tool_limit_row["tools_used"]),
    ) == ("tool_limit", None, 5)
    assert (error_row["status"], error_row["answer"]) == ("model_error", None)
