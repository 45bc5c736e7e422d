"""Repeatable models that need no network, for trying the jobs out and for testing them.

Their replies follow simple rules. They exercise the pipelines, and say nothing about a real model.
"""

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from reviewlake.functions.vectors import EMBEDDING_COL
from reviewlake.models.inference import Model
from reviewlake.operators.matrices import to_vectors
from reviewlake.operators.sizes import ensure_parallelism

NUM_BUCKETS = 256
MAX_DIGEST_PROMPT_LENGTH = 4000

# Counting takes many times a text's size, so it goes by slices of about this many bytes, plus at most one text.
_SLICE_BYTES = 2**20

# A run of Unicode letters and digits.
_WORD_PATTERN = re.compile(r"[^\W_]+")

_CAR_SPECS_PATTERN = re.compile(
    r"Car Type: (.*?), Color.*?Seats: (.*?), Fuel Type: (.*?), Miles", re.DOTALL
)
_FIRST_HIT_PATTERN = re.compile(r"Name: (.*?), List Price: (.*?), Description: (.*)")


def word_counts(rows: DataFrame, text: str) -> DataFrame:
    """An `Embedder` that counts a text's lower-cased words in 256 buckets, by the first byte of their MD5.

    Null and wordless texts get no vector. Built-in functions would hash every word and then scan the
    words once per bucket. A slice of texts is counted at once, and each of its distinct words hashed once.
    """
    return ensure_parallelism(rows).withColumn(
        EMBEDDING_COL, arrow_udf(_count_hashed_words, "array<int>")(text)
    )


def _count_hashed_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        # A row also costs its buckets, so a slice of empty texts is bounded too.
        sizes = (
            pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
            + NUM_BUCKETS
        )
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // _SLICE_BYTES, return_index=True
        )
        for start, end in pairwise([*starts.tolist(), len(texts)]):
            yield _count_in_buckets(texts[start:end])
        # The worker outlives the task, and would otherwise hold its peak through all later stages.
        pa.default_memory_pool().release_unused()


def _count_in_buckets(texts: pa.Array) -> pa.Array:
    chunks = pc.ascii_split_whitespace(texts.fill_null(""))
    distinct = pc.list_flatten(chunks).dictionary_encode()
    buckets = pa.array(
        map(_hash_words_to_buckets, distinct.dictionary.to_pylist()),
        pa.list_(pa.uint8()),
    ).take(distinct.indices)
    row = (
        pc.list_parent_indices(chunks).take(pc.list_parent_indices(buckets)).to_numpy()
    )
    counts = np.bincount(
        row * NUM_BUCKETS + pc.list_flatten(buckets).to_numpy(),
        minlength=len(texts) * NUM_BUCKETS,
    )
    vectors = counts.astype(np.int32).reshape(-1, NUM_BUCKETS)
    return to_vectors(vectors, missing=~vectors.any(axis=1))


def _hash_words_to_buckets(chunk: str) -> list[int]:
    return [
        hashlib.md5(word.lower().encode(), usedforsecurity=False).digest()[0]
        for word in _WORD_PATTERN.findall(chunk)
    ]


def _digest(prompt: str) -> str:
    if not prompt:
        raise ValueError("empty")
    if len(prompt) > MAX_DIGEST_PROMPT_LENGTH:
        raise ValueError("too_long")
    return hashlib.sha256(prompt.encode()).hexdigest()


def _describe_car(request: str) -> str:
    specs = _CAR_SPECS_PATTERN.search(json.loads(request)["messages"][-1]["content"])
    if not specs:
        return "A car worth a test drive."
    body, seats, fuel = specs.groups()
    return f"A {fuel} {body} that suits buyers who need {seats} seats."


def _recommend_car(request: str) -> str:
    """Recommend the first car of the prompt. A word counts as one of the `max_tokens`."""
    body = json.loads(request)
    car = _FIRST_HIT_PATTERN.search(body["messages"][-1]["content"])
    if not car:
        return "A reliable family car within your budget should suit you."
    advice = f"The {car[1]}, listed at {car[2]}, fits best. {car[3]}"
    return " ".join(advice.split(" ")[: body["max_tokens"]])


def _run_assistant_turn(request: str) -> str:
    """Read the buyer's preferences, search with them, ask for alternatives to the best hit, then answer."""
    received = [
        entry["content"]
        for entry in json.loads(request)["messages"]
        if entry["role"] == "user"
    ]
    results = [
        json.loads(text)["tool_result"]
        for text in received
        if text.startswith('{"tool_result"')
    ]
    question = received[-1 - len(results)]
    cars = [car for result in results for car in result.get("cars", [])]
    if not results:
        return json.dumps({"tool": "buyer_preferences"})
    if len(results) == 1:
        return json.dumps(
            {
                "tool": "search_cars",
                "input": f"{question} {results[0].get('preferences', '')}",
            }
        )
    if len(results) == 2 and cars:
        return json.dumps({"tool": "similar_cars", "input": cars[0]["id"]})
    names = ", ".join(dict.fromkeys(car["car_name"] for car in cars))
    return (
        f"Have a look at these cars: {names}."
        if cars
        else "What will you mainly use the car for?"
    )


DIGEST = Model("digest", _digest)
SUMMARISER = Model(
    "hash_summariser", lambda text: hashlib.sha256(text.encode()).hexdigest()
)
SILENT = Model("silent", lambda request: "")
DESCRIBER = Model("rule_describer", _describe_car)
ADVISER = Model("rule_adviser", _recommend_car)
ASSISTANT = Model("rule_assistant", _run_assistant_turn)
