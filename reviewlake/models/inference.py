"""Batch inference over a DataFrame, with prompt deduplication, retries and rate limiting."""

import re
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from itertools import batched, chain
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewlake.functions.vectors import EMBEDDING_COL
from reviewlake.operators.sizes import is_small
from reviewlake.operators.skew import skew_join, observe_hot_keys
from reviewlake.session import materialize, create_empty_df
from reviewlake.sources.keyed import KeyedTable
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import TableSpec

# An embedding model: takes a DataFrame and a text column name, and adds a nullable `embedding` column.
# Its `__name__` must be unique, because indexes use it to identify the model.
Embedder = Callable[[DataFrame, str], DataFrame]

_PROMPT_HASH_COL = "prompt_hash"
_RETRYABLE_COL = "error_may_pass"


class PermanentError(Exception):
    """Raised by a model when a prompt fails with a non-retryable error."""

    # Tasks get their own copy of this class, so they check this flag rather than the exception type.
    is_permanent = True


class ModelFailure(RuntimeError):
    """Raised when inference fails for prompts that the job requires."""


@dataclass(frozen=True)
class Model:
    """A model and its inference settings.

    Attributes:
        name: Identifies the reply cache table; use a new name whenever the model changes.
        call: Takes a prompt and returns the reply. For chat models, the prompt is the JSON request body.
        reply_type: Spark data type of a reply.
        call_many: Processes a batch of prompts in one call. If it fails, each prompt is retried individually.
        batch_size: Maximum number of prompts passed to `call_many` at once.
        attempts: Maximum number of attempts per prompt before its error is recorded.
        backoff_seconds: Delay before the first retry; doubles with each subsequent retry.
        tasks: Number of tasks that call the model concurrently; by default Spark decides.
        threads: Number of concurrent calls per task.
        calls_per_second: Rate limit across all tasks, including retries. Requires `tasks`.
        instalments: Number of chunks in which replies are committed. An interrupted run loses at most one.
        may_fail: Lets jobs continue with partial results when prompts fail. By default the job fails.
    """

    name: str
    call: Callable[[str], Any]
    reply_type: str = "string"
    call_many: Callable[[list[str]], list] | None = None
    batch_size: int = 64
    attempts: int = 3
    backoff_seconds: float = 0.0
    tasks: int | None = None
    threads: int = 1
    calls_per_second: float | None = None
    instalments: int = 1
    may_fail: bool = False

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(f"{self.name!r} cannot be part of a table name.")
        if min(self.batch_size, self.attempts, self.threads, self.instalments) < 1:
            raise ValueError(
                "Batch size, attempts, threads and instalments must be at least one."
            )
        if self.calls_per_second and not self.tasks:
            raise ValueError(
                "A rate limit can only be shared out among a known number of tasks."
            )


def infer(
    df: DataFrame,
    prompt: Column,
    model: Model,
    lake: Lake,
    keep: Sequence[str] = ("*",),
    key: str | None = None,
) -> DataFrame:
    """Return each row's `keep` columns plus `reply` and `error_message`; both are null for a null prompt.

    Replies and errors are cached by prompt hash before this returns, so evaluating the result
    never calls the model. Later runs send only new prompts and those with retryable errors.
    `df` should be cheap to recompute.

    `key` optionally names a unique column in `keep` by which the input is bucketed. In that case only keys,
    hashes and replies are shuffled, rather than full rows and their prompts.
    """
    cache = _get_reply_cache(model, lake)
    prompt_hash = unhex(sha2(prompt, 256)).alias(_PROMPT_HASH_COL)
    join_by_key = key and not is_small(df) and df.where(isnull(key)).isEmpty()
    hashed_df = df.select(*([key] if join_by_key else keep), prompt_hash)
    if join_by_key:
        prompt_keys = hashed_df.groupBy(_PROMPT_HASH_COL).agg(
            F.min(key).alias(key), F.count("*").alias("_rows")
        )
        prompt_keys, may_have_hot_keys = observe_hot_keys(prompt_keys, "_rows")
        pending_df = _get_pending_prompts_by_key(df, prompt, prompt_keys, cache, key)
    else:
        pending_df = _get_pending_prompts(
            df.select(prompt.alias("prompt"), prompt_hash).dropna(subset="prompt"),
            cache,
        )
    if pending_df is not None:
        pending_df = pending_df.select(
            "prompt", sha2("prompt", 256).alias(_PROMPT_HASH_COL)
        )
        for chunk in _split_into_chunks(pending_df, model.instalments):
            cache.upsert(_call_model(chunk, model))
    hot_key_source = (
        create_empty_df(df.sparkSession, hashed_df.schema)
        if join_by_key and not may_have_hot_keys()
        else hashed_df
    )
    result_df = skew_join(
        hashed_df,
        cache.read_narrowed(_in_bytes),
        _PROMPT_HASH_COL,
        "left",
        hot_key_source,
    )
    result_df = result_df.drop(_PROMPT_HASH_COL, _RETRYABLE_COL)
    return df.select(*keep).join(result_df, key, "left") if join_by_key else result_df


def infer_or_raise(
    df: DataFrame,
    prompt: Column,
    model: Model,
    lake: Lake,
    keep: Sequence[str] = ("*",),
    key: str | None = None,
) -> DataFrame:
    """Like `infer`, but raise `ModelFailure` if any row fails, unless `model.may_fail`. Replies remain cached."""
    result_df = infer(df, prompt, model, lake, keep, key)
    cache = _get_reply_cache(model, lake)
    # Unlike `dropna`, this filter is pushed down to the scan, which can then skip files without errors.
    if (
        not model.may_fail
        and not cache.writes_after(-1).where(isnotnull("error_message")).isEmpty()
    ):
        error_count, sample_error = result_df.agg(
            F.count("error_message"), F.min("error_message")
        ).first()
        if error_count:
            raise ModelFailure(
                f"The model {model.name} failed on {error_count} rows, for example with: {sample_error}"
            )
    return result_df.drop("error_message")


def has_retryable_errors(model: Model, lake: Lake) -> bool:
    """Return whether the model's reply cache contains retryable errors or does not exist yet."""
    cache = _get_reply_cache(model, lake)
    return not cache.exists() or not cache.read().where(_RETRYABLE_COL).isEmpty()


def make_embedder(model: Model, lake: Lake) -> Embedder:
    """Wrap a model that returns vectors as an `Embedder`.

    Failures are raised, because a missing vector would silently exclude a row from every search.
    Successful embeddings remain cached, so a rerun requests only the missing ones.
    """

    def embed(df: DataFrame, text_col: str) -> DataFrame:
        result_df = infer(
            df, when(col(text_col).rlike(r"\S"), col(text_col)), model, lake
        )
        if errors := result_df.select("error_message").dropna().take(1):
            raise ModelFailure(
                f"The model {model.name} could not embed every text: {errors[0].error_message}"
            )
        return result_df.withColumnRenamed("reply", EMBEDDING_COL).drop("error_message")

    embed.__name__ = model.name
    return embed


def get_embedder_name(embedder: Embedder) -> str:
    """Return the name that identifies an embedding model in tables."""
    return getattr(embedder, "__name__", type(embedder).__name__)


def _get_reply_cache(model: Model, lake: Lake) -> KeyedTable:
    spec = TableSpec(
        f"replies_{model.name}",
        "A model's replies by prompt.",
        key=(_PROMPT_HASH_COL,),
        internal=True,
    )
    return KeyedTable(lake, spec)


def _in_bytes(replies: DataFrame) -> DataFrame:
    """Convert the stored hex hashes to binary, which halves their shuffle size."""
    return replies.withColumn(_PROMPT_HASH_COL, unhex(_PROMPT_HASH_COL))


def _exclude_cached_hashes(hashes: DataFrame, cache: KeyedTable) -> DataFrame:
    # A prompt is never resent after a reply or permanent error, so any such write is its latest version.
    return hashes.join(
        _in_bytes(cache.writes_after(-1).where(~col(_RETRYABLE_COL))),
        _PROMPT_HASH_COL,
        "anti",
    )


def _get_pending_prompts(prompts: DataFrame, cache: KeyedTable) -> DataFrame | None:
    """Return the distinct prompts that still need inference, or None if all have a final cached result."""
    if cache.exists():
        # Compare hashes only, so no prompt text is shuffled when nothing is pending.
        cache_misses = materialize(
            _exclude_cached_hashes(prompts.select(_PROMPT_HASH_COL).distinct(), cache)
        )
        if cache_misses.isEmpty():
            return None
        prompts = skew_join(prompts, cache_misses, _PROMPT_HASH_COL, "semi")
    return prompts.distinct()


def _get_pending_prompts_by_key(
    df: DataFrame, prompt: Column, prompt_keys: DataFrame, cache: KeyedTable, key: str
) -> DataFrame | None:
    """Like `_get_pending_prompts`, but render prompts only for the one row per hash listed in `prompt_keys`."""
    prompt_keys = prompt_keys.where(isnotnull(_PROMPT_HASH_COL))
    if cache.exists():
        prompt_keys = materialize(
            _exclude_cached_hashes(prompt_keys, cache).select(key)
        )
        if prompt_keys.isEmpty():
            return None
    return df.join(prompt_keys.select(key), key, "semi").select(prompt.alias("prompt"))


def _split_into_chunks(prompts: DataFrame, count: int) -> list[DataFrame]:
    if count == 1:
        return [prompts]
    chunked_df = prompts.withColumn(
        "instalment", pmod(xxhash64(_PROMPT_HASH_COL), count)
    )
    materialized_df = materialize(chunked_df.sortWithinPartitions("instalment"))
    return [
        materialized_df.where(col("instalment") == chunk_id)
        for chunk_id in range(count)
    ]


def _call_model(prompts: DataFrame, model: Model) -> DataFrame:
    result_ddl = (
        f"reply {model.reply_type}, error_message string, {_RETRYABLE_COL} boolean"
    )
    schema = StructType.fromDDL(f"{_PROMPT_HASH_COL} string, {result_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def infer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = _RateLimitedClient(model, arrow_schema.field("reply").type)
        with ThreadPoolExecutor(model.threads) as pool:
            map_fn = pool.map if model.threads > 1 else map
            for batch in filter(len, batches):
                prompt_batches = batched(
                    batch["prompt"].to_pylist(),
                    model.batch_size if model.call_many else 1,
                )
                results = list(chain.from_iterable(map_fn(client.ask, prompt_batches)))
                columns = [
                    batch[_PROMPT_HASH_COL],
                    *map(list, zip(*results, strict=True)),
                ]
                yield pa.record_batch(columns, schema=arrow_schema)

    if model.tasks:
        prompts = prompts.repartition(model.tasks, _PROMPT_HASH_COL)
    return prompts.select(_PROMPT_HASH_COL, "prompt").mapInArrow(infer_batches, schema)


class _RateLimitedClient:
    """Per-task model client that throttles all of its threads to the task's share of the rate limit."""

    def __init__(self, model: Model, reply_type: pa.DataType):
        self._model = model
        self._reply_type = reply_type
        self._spacing = (
            model.tasks / model.calls_per_second if model.calls_per_second else 0.0
        )
        self._turn = threading.Lock()

    def ask(self, prompts: Sequence[str]) -> list[tuple[Any, str | None, bool]]:
        """Return a (reply, last error message, is retryable) tuple for each prompt."""
        if len(prompts) > 1:
            # On failure, fall back to individual calls, which attribute the error to the prompt that caused it.
            with suppress(Exception):
                self._wait_for_turn()
                replies = self._model.call_many(list(prompts))
                return [
                    (self._checked(reply), None, False)
                    for _, reply in zip(prompts, replies, strict=True)
                ]
        return [self._ask_alone(prompt) for prompt in prompts]

    def _ask_alone(self, prompt: str) -> tuple[Any, str | None, bool]:
        delay = 0.0
        for attempt in range(self._model.attempts):
            if delay:
                time.sleep(delay)
            self._wait_for_turn()
            try:
                return self._checked(self._model.call(prompt)), None, False
            except Exception as error:
                message = str(error) or type(error).__name__
                if getattr(error, "is_permanent", False):
                    return None, message, False
                delay = max(
                    self._model.backoff_seconds * 2**attempt,
                    getattr(error, "retry_after_seconds", 0),
                )
        return None, message, True

    def _wait_for_turn(self) -> None:
        if self._spacing:
            with self._turn:
                time.sleep(self._spacing)

    def _checked(self, reply: Any) -> Any:
        """Validate a reply, so that a null or wrongly typed value fails only its prompt, not the whole task."""
        if not pa.scalar(reply, self._reply_type).is_valid:
            raise ValueError("The model gave no reply.")
        return reply
