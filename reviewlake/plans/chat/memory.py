"""Sliding-window conversation memory for the assistant.

An *exchange* is a user message and the assistant messages that follow it. Messages are ordered by
`turn`, never by the sender's timestamp, and messages logged more than once are deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)

from reviewlake.functions.lists import collect_ordered_list, coalesce_to_empty_array
from reviewlake.functions.templates import build_chat_message
from reviewlake.operators.ordered import with_running_aggregates, top_n_per_key
from reviewlake.operators.skew import skew_join
from reviewlake.plans.prompts import SYSTEM_PROMPT

MEMORY_WINDOW_EXCHANGES = 5

MESSAGE_COLUMNS = ["session_id", "turn", "role", "content"]


def filter_dialogue(turns: DataFrame) -> DataFrame:
    """Keep only user and assistant messages."""
    return turns.filter("role IN ('user', 'assistant')").select(MESSAGE_COLUMNS)


def collect_history() -> Column:
    """Aggregate messages into an array of (role, content) in turn order."""
    return collect_ordered_list(struct("role", "content"), "turn")


def system_prompt_struct() -> Column:
    """Return (turn, content) for a system message with non-null content, else null. The maximum is the active prompt."""
    return when(
        (col("role") == "system") & isnotnull("content"), struct("turn", "content")
    )


def window_starts(turns: DataFrame, window_size: int) -> DataFrame:
    """Return the memory window's `first_turn` and `is_full` flag for each session with a user message."""
    user_turns = turns.filter("role = 'user'").select("session_id", "turn").distinct()
    latest_turns = top_n_per_key(
        user_turns, ["session_id"], [desc("turn")], window_size
    )
    is_full = count("*") == window_size
    return latest_turns.groupBy("session_id").agg(
        F.min("turn").alias("first_turn"), is_full.alias("is_full")
    )


def build_memory_windows(
    turns: DataFrame, window_size: int = MEMORY_WINDOW_EXCHANGES
) -> DataFrame:
    """Return each session's `exchanges` count, and the last `window_size` exchanges as `chat_history` from `first_turn` on.

    Older messages are filtered out before aggregation, so long sessions do not build large arrays.
    """
    user_turn = when(col("role") == "user", col("turn"))
    sessions = turns.groupBy("session_id").agg(
        count_distinct(user_turn).cast("int").alias("exchanges")
    )
    messages = skew_join(
        filter_dialogue(turns), window_starts(turns, window_size), "session_id"
    )
    recent = messages.filter("turn >= first_turn").select(MESSAGE_COLUMNS).distinct()
    windows = recent.groupBy("session_id").agg(
        F.min("turn").alias("first_turn"), collect_history().alias("chat_history")
    )
    return sessions.join(windows, "session_id", "left").withColumn(
        "chat_history", coalesce_to_empty_array("chat_history")
    )


def build_model_inputs(
    turns: DataFrame, window_size: int = MEMORY_WINDOW_EXCHANGES
) -> DataFrame:
    """Return the `messages` sent to the model for each user message: system prompt, history and the message itself.

    The system prompt is the session's latest preceding non-null one, or else the default. Each message is
    replicated to the exchanges whose window includes it, so aggregation is per exchange rather than per session.
    """
    messages = (
        turns.filter("role IN ('system', 'user', 'assistant')")
        .select(MESSAGE_COLUMNS)
        .distinct()
    )
    starts_exchange = (col("role") == "user").cast("long")
    aggregates = {
        "earlier_exchanges": (F.sum, starts_exchange),
        "instruction": (F.max, system_prompt_struct()),
    }
    numbered = with_running_aggregates(
        messages, ["session_id"], ["turn"], aggregates, origin=turns
    )

    exchange_num = coalesce("earlier_exchanges", lit(0)) + starts_exchange
    target_exchange = explode(
        sequence(exchange_num + 1 - starts_exchange, exchange_num + window_size)
    )
    exploded = numbered.filter(
        (col("role") != "system") & (exchange_num > 0)
    ).withColumn("seen_by", target_exchange)
    turn_and_prompt = when(
        col("seen_by") == exchange_num, struct("turn", "instruction.content")
    )
    inputs = exploded.groupBy("session_id", "seen_by").agg(
        F.max(turn_and_prompt).alias("question"), collect_history().alias("history")
    )

    system_message = build_chat_message(
        "system", coalesce("question.content", lit(SYSTEM_PROMPT))
    )
    valid_inputs = inputs.filter("question IS NOT NULL")
    return valid_inputs.select(
        "session_id",
        "question.turn",
        concat(array(system_message), "history").alias("messages"),
    )
