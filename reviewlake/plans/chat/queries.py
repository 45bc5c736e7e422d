"""Entry points that run the chat jobs on a directory of exports."""

from pyspark.sql import DataFrame, SparkSession

from reviewlake.models.inference import Embedder, Model
from reviewlake.models.standins import ASSISTANT, word_counts
from reviewlake.plans.chat import agent, memory, tool_log
from reviewlake.plans.chat.tools import build_dealer_tools
from reviewlake.plans.retrieval.index import FEATURE_INDEX, load_index_or_embed
from reviewlake.plans.retrieval.vectors import join_vectors_to_features
from reviewlake.sources.exports import read_export, read_exports
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import SnapshotTable


def chat_memory_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chat's memory window: its last five exchanges."""
    return memory.build_memory_windows(read_export(spark, data_dir, "chat_turns"))


def chat_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the model input for each buyer message."""
    return memory.build_model_inputs(read_export(spark, data_dir, "chat_turns"))


def search_result_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feature ids in each logged search reply; a failed search has none."""
    return tool_log.extract_result_keys(read_export(spark, data_dir, "chat_turns"))


def chat_tool_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer's stored preferences and the most recently retrieved cars for each chat."""
    return tool_log.build_session_context(
        *read_exports(spark, data_dir, "chat_turns", "accounts", "car_features")
    )


def car_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each car appeared in chat search results, alongside its current inventory."""
    return tool_log.compute_car_exposure(
        *read_exports(spark, data_dir, "chat_turns", "car_features", "cars")
    )


def chat_agent_answers(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    embedder: Embedder = word_counts,
    assistant: Model = ASSISTANT,
    method: str = "approximate",
    index: str = FEATURE_INDEX,
) -> DataFrame:
    """Answer every chat that ends with a buyer message, using conversation memory and up to five tool calls."""
    lake = lake or Lake.scratch(spark)
    accounts, features, vectors = read_exports(
        spark, data_dir, "accounts", "car_features", "feature_vectors"
    )
    text_index = load_index_or_embed(features, embedder, lake, index)
    tools = build_dealer_tools(
        accounts,
        text_index,
        embedder,
        join_vectors_to_features(vectors, features),
        method,
    )
    chats = agent.get_open_chats(read_export(spark, data_dir, "chat_turns"))
    return SnapshotTable(lake, agent.ANSWERS).replace(
        agent.answer_chats(chats, tools, assistant, lake)
    )
