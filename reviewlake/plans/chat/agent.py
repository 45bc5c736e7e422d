"""A tool-calling agent that answers all open chats in batch.

Each iteration runs model inference on all active chats at once, then runs each tool once for all
chats that requested it.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from reviewlake.functions.lists import coalesce_to_empty_array
from reviewlake.functions.replies import parse_json_body, get_json_string
from reviewlake.functions.templates import build_chat_request, build_chat_message
from reviewlake.models.inference import Model, infer
from reviewlake.plans.chat.memory import system_prompt_struct, build_memory_windows
from reviewlake.plans.chat.tool_log import latest_account_id
from reviewlake.plans.chat.tools import TOOL_RESULT_SCHEMA, Tool
from reviewlake.plans.prompts import SYSTEM_PROMPT
from reviewlake.session import materialize, create_empty_df
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import TableSpec

ANSWERS = TableSpec(
    "chat_answers", "The assistant's answer to each open chat.", key=("session_id",)
)

MAX_TOOL_CALLS = 5

INSTRUCTIONS = (
    "You help buyers choose a car. To use a tool, reply with nothing but "
    '{"tool": "<name>", "input": "<text>"}. The next message then holds {"tool_result": ...}. '
    "Any other reply goes to the buyer. The tools are:"
)

_CHAT_COLUMNS = ["session_id", "turn", "account_id"]
_OUTCOME_COLUMNS = [*_CHAT_COLUMNS, "status", "answer", "tools_used", "retrieved_ids"]


def get_open_chats(turns: DataFrame) -> DataFrame:
    """Return sessions whose latest user message is unanswered, with its `turn`, the account, system prompt and history."""

    def last_turn_of(role: str) -> Column:
        return F.max(when(col("role") == role, col("turn")))

    sessions = turns.groupBy("session_id").agg(
        last_turn_of("user").alias("turn"),
        last_turn_of("assistant").alias("answered_at"),
        latest_account_id().alias("account_id"),
        coalesce(F.max(system_prompt_struct())["content"], lit(SYSTEM_PROMPT)).alias(
            "system_prompt"
        ),
    )
    unanswered = sessions.filter(
        "turn IS NOT NULL AND (answered_at IS NULL OR answered_at < turn)"
    ).drop("answered_at")
    return unanswered.join(
        build_memory_windows(turns).select("session_id", "chat_history"), "session_id"
    )


def answer_chats(
    chats: DataFrame,
    tools: Mapping[str, Tool],
    model: Model,
    lake: Lake,
    max_tool_calls: int = MAX_TOOL_CALLS,
) -> DataFrame:
    """Run the agent loop on the output of `get_open_chats` until every chat has a final status.

    `status` is `answered`, `model_error`, or `tool_limit` if the model requests another tool after
    `max_tool_calls` calls.
    """
    tool_descriptions = "".join(
        f"\n- {name}: {tool.description}" for name, tool in tools.items()
    )
    system_message = build_chat_message(
        "system", concat("system_prompt", lit(f"\n\n{INSTRUCTIONS}{tool_descriptions}"))
    )
    empty_array = array().cast("array<string>")
    active_chats = chats.select(
        *_CHAT_COLUMNS,
        concat(
            array(system_message), transform("chat_history", _fill_null_content)
        ).alias("messages"),
        empty_array.alias("tools_used"),
        empty_array.alias("retrieved_ids"),
    )
    outcomes = []
    for remaining_calls in range(max_tool_calls, -1, -1):
        replies = _generate_replies(
            materialize(active_chats), model, lake, may_use_tool=remaining_calls > 0
        )
        outcomes.append(replies.filter("status IS NOT NULL").select(_OUTCOME_COLUMNS))
        pending_calls = replies.filter("status IS NULL")
        # Unknown tool names all map to null, so the collect returns at most len(tools) + 1 rows.
        known_tool_name = when(col("tool").isin(*tools), col("tool"))
        requested_tools = {
            name
            for (name,) in pending_calls.select(known_tool_name).distinct().collect()
        }
        if not requested_tools:
            break
        active_chats = _append_tool_results(
            pending_calls,
            {name: tool for name, tool in tools.items() if name in requested_tools},
        )
    return reduce(DataFrame.unionByName, outcomes)


def _fill_null_content(entry: Column) -> Column:
    return entry.withField("content", coalesce(entry["content"], lit("")))


def _generate_replies(
    active_chats: DataFrame, model: Model, lake: Lake, may_use_tool: bool
) -> DataFrame:
    """Call the model. `status` stays null for chats with a pending tool call in `tool` and `input`."""
    replies = infer(
        active_chats,
        to_json(build_chat_request(col("messages"), temperature=0)),
        model,
        lake,
    )
    parsed = replies.withColumn("call", parse_json_body("reply"))
    parsed = parsed.withColumns(
        {
            "tool": get_json_string("call", "$.tool"),
            "input": get_json_string("call", "$.input"),
        }
    ).drop("call")
    status = (
        when(isnull("reply"), "model_error")
        .when(isnull("tool"), "answered")
        .when(lit(not may_use_tool), "tool_limit")
    )
    return materialize(
        parsed.withColumns(
            {"status": status, "answer": when(status == "answered", col("reply"))}
        )
    )


def _append_tool_results(
    pending_calls: DataFrame, tools: Mapping[str, Tool]
) -> DataFrame:
    """Append each chat's tool call and its result to the messages. A missing result defaults to `{}`."""
    results = create_empty_df(
        pending_calls.sparkSession, StructType.fromDDL(TOOL_RESULT_SCHEMA)
    )
    for name, tool in tools.items():
        calls = pending_calls.filter(col("tool") == name).select(
            "session_id", "account_id", "input"
        )
        results = results.unionByName(tool.serve(calls), allowMissingColumns=True)
    # Send results as user messages, which any chat endpoint accepts, even without native tool calling.
    result_json = concat(
        lit('{"tool_result": '), coalesce("result", lit("{}")), lit("}")
    )
    new_messages = array(
        build_chat_message("assistant", col("reply")),
        build_chat_message("user", result_json),
    )
    return pending_calls.join(results, "session_id", "left").select(
        *_CHAT_COLUMNS,
        concat("messages", new_messages).alias("messages"),
        array_append("tools_used", col("tool")).alias("tools_used"),
        array_union("retrieved_ids", coalesce_to_empty_array("ids")).alias(
            "retrieved_ids"
        ),
    )
