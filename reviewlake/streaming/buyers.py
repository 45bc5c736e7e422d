"""Buyer-facing streaming jobs: suggestions for new requests and per-session chat memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    max_by,
    when,
)

from reviewlake.functions.vectors import EMBEDDING_COL, is_valid_vector
from reviewlake.operators.changes import IS_DELETE
from reviewlake.operators.search import SearchSpec, nearest
from reviewlake.operators.skew import skew_join
from reviewlake.plans.chat import memory
from reviewlake.plans.retrieval.recommend import (
    NAME_COLUMNS,
    NUM_SUGGESTIONS,
    with_account,
    with_suggestions,
)
from reviewlake.plans.retrieval.searches import REQUEST_KEY
from reviewlake.plans.retrieval.vectors import filter_valid_vectors
from reviewlake.session import materialize
from reviewlake.sources.keyed import KeyedTable
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import AppendOnlyTable, TableSpec
from reviewlake.streaming.deliveries import process_new_batches

REQUEST_SUGGESTIONS = TableSpec(
    "request_suggestions", "The cars suggested for each request.", key=REQUEST_KEY
)
CHAT_MEMORY = TableSpec(
    "chat_memory", "The last exchanges of each chat.", key=("session_id",)
)
RETAINED_MESSAGES = TableSpec(
    "chat_messages_kept",
    "Messages not forgotten.",
    key=("session_id", "turn"),
    internal=True,
)


def refresh_suggestions(
    request_stream: DataFrame,
    accounts: DataFrame,
    preference_vectors: DataFrame,
    index: DataFrame,
    lake: Lake,
) -> AppendOnlyTable:
    """Append suggestions to `request_suggestions`, once for each new request.

    `basis` records the source of the query vector: the `request`, falling back to its `account`, otherwise `none`.
    """
    suggestions_table = AppendOnlyTable(lake, REQUEST_SUGGESTIONS)
    account_vectors = filter_valid_vectors(preference_vectors).selectExpr(
        "id AS account_id", f"{EMBEDDING_COL} AS stored"
    )
    basis = (
        when(isnotnull("typed"), "request")
        .when(isnotnull("stored"), "account")
        .otherwise("none")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = skew_join(
            with_account(batch_df, accounts), account_vectors, "account_id", "left"
        )
        query_vector = coalesce("typed", "stored")
        queries = materialize(
            enriched_df.select(
                *REQUEST_KEY, basis.alias("basis"), query_vector.alias(EMBEDDING_COL)
            )
        )
        hits = nearest(
            queries.dropna(subset=EMBEDDING_COL),
            index,
            SearchSpec(REQUEST_KEY, NUM_SUGGESTIONS, ("car_name",)),
        )
        suggestions_table.append(
            with_suggestions(queries.drop(EMBEDDING_COL), hits), batch_id
        )

    request_vector = when(is_valid_vector("query_vector"), col("query_vector")).alias(
        "typed"
    )
    process_new_batches(
        request_stream.select(*REQUEST_KEY, *NAME_COLUMNS, request_vector),
        process_batch,
        suggestions_table,
    )
    return suggestions_table


def refresh_chat_memory(
    turn_stream: DataFrame,
    lake: Lake,
    max_exchanges: int = memory.MEMORY_WINDOW_EXCHANGES,
) -> KeyedTable:
    """Update `chat_memory` for the sessions that have new messages.

    A late message can only move the start of a full window forwards, so earlier messages are evicted from state.
    Until a window is full all messages are retained: a late question may still pair with answers that arrived first.
    """
    state_table = KeyedTable(lake, RETAINED_MESSAGES)
    memory_table = KeyedTable(lake, CHAT_MEMORY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sessions = batch_df.select("session_id").distinct()
        stored_df = skew_join(
            state_table.before(batch_id, like=batch_df), sessions, "session_id", "semi"
        )
        combined_df = stored_df.withColumn("is_stored", lit(True)).unionByName(
            batch_df.withColumn("is_stored", lit(False))
        )
        messages = combined_df.groupBy(batch_df.columns).agg(
            bool_or("is_stored").alias("is_stored")
        )

        joined_df = skew_join(
            messages,
            memory.window_starts(combined_df, max_exchanges),
            "session_id",
            "left",
            origin=combined_df,
        )
        joined_df = joined_df.withColumn(
            IS_DELETE, expr("(is_full AND turn < first_turn) IS TRUE")
        )
        writes = joined_df.filter(col("is_stored") | ~col(IS_DELETE)).select(
            *batch_df.columns, "first_turn", IS_DELETE
        )

        window_messages = state_table.upsert(writes, batch_id).filter(
            "turn >= first_turn"
        )
        memory_updates = window_messages.groupBy("session_id").agg(
            F.max("turn").alias("last_turn"),
            max_by(col("role") == "user", "turn").alias("awaiting_reply"),
            memory.collect_history().alias("chat_history"),
        )
        memory_table.upsert(memory_updates, batch_id)

    process_new_batches(
        memory.filter_dialogue(turn_stream), process_batch, memory_table
    )
    return memory_table
