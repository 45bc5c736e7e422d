"""Clients for models served over HTTP using the common chat completion and embedding API formats."""

import hashlib
import json
import os
import re
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, islice
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from reviewlake.models.inference import Embedder, Model, PermanentError, make_embedder
from reviewlake.sources.lake import Lake

# Executors read the bearer token from this environment variable, so it never appears in a query plan or table.
TOKEN_ENV_VAR = "REVIEWLAKE_MODEL_TOKEN"

# These statuses mean the prompt itself was rejected. All others, including auth failures, are retryable.
_NON_RETRYABLE_STATUS_CODES = (400, 413, 422)


@dataclass(frozen=True)
class Endpoint:
    """A model serving endpoint. `model` is sent with each request, for services that host multiple models."""

    url: str
    model: str | None = None
    timeout_seconds: float = 60.0
    max_embedded_chars: int = 1500
    open_url: Callable[..., Any] = urllib.request.urlopen

    def chat(self, request: str) -> str:
        """Send a JSON-encoded chat request and return the text of the first choice."""
        content = self._post(json.loads(request))["choices"][0]["message"]["content"]
        if not content:
            raise ValueError("The reply has no text.")
        return str(content)

    def embed(self, text: str) -> list[float]:
        """Return the embedding of a single text."""
        return self.embed_many([text])[0]

    def embed_many(self, texts: list[str]) -> list[list[float]]:
        """Return the embeddings of a batch of non-empty texts, in input order.

        Models reject or truncate long texts, so these are chunked and get the length-weighted mean of their chunks.
        """
        chunk_size = self.max_embedded_chars
        chunked_texts = [
            [
                text[start : start + chunk_size]
                for start in range(0, len(text), chunk_size)
            ]
            for text in texts
        ]
        results = self._post({"input": list(chain.from_iterable(chunked_texts))})[
            "data"
        ]
        vectors = (
            item["embedding"]
            for item in sorted(results, key=lambda item: item.get("index", 0))
        )
        return [
            np.average(
                list(islice(vectors, len(chunks))),
                axis=0,
                weights=list(map(len, chunks)),
            ).tolist()
            for chunks in chunked_texts
        ]

    def _post(self, body: dict) -> dict:
        data = json.dumps(body | ({"model": self.model} if self.model else {})).encode()
        request = urllib.request.Request(
            self.url, data, {"Content-Type": "application/json"}
        )
        if token := os.environ.get(TOKEN_ENV_VAR):
            # Avoid leaking the token to another host on a redirect.
            request.add_unredirected_header("Authorization", f"Bearer {token}")
        try:
            with self.open_url(request, timeout=self.timeout_seconds) as response:
                return json.load(response)
        except urllib.error.HTTPError as error:
            if error.code in _NON_RETRYABLE_STATUS_CODES:
                raise PermanentError(str(error)) from error
            if (retry_after := error.headers.get("Retry-After", "")).isdecimal():
                error.retry_after_seconds = int(retry_after)
            raise


def get_configured_chat_model(spark: SparkSession) -> Model | None:
    """Return the hosted model that `spark.reviewlake.chat.url` names, if it is set."""
    endpoint = _get_endpoint(spark, "chat")
    return endpoint and Model(
        _derive_model_name(endpoint, "chat"),
        endpoint.chat,
        **_get_request_options(spark, "chat"),
    )


def get_configured_embedder(lake: Lake) -> Embedder | None:
    """Return the hosted embedder that `spark.reviewlake.embedding.url` names, if it is set."""
    endpoint = _get_endpoint(lake.spark, "embedding")
    if not endpoint:
        return None
    name = _derive_model_name(endpoint, "embedding")
    options = _get_request_options(lake.spark, "embedding")
    return make_embedder(
        Model(name, endpoint.embed, "array<float>", endpoint.embed_many, **options),
        lake,
    )


def _get_endpoint(spark: SparkSession, model_type: str) -> Endpoint | None:
    url, model = (
        spark.conf.get(f"spark.reviewlake.{model_type}.{name}", None)
        for name in ("url", "model")
    )
    return Endpoint(url, model) if url else None


def _derive_model_name(endpoint: Endpoint, model_type: str) -> str:
    """Derive a model name from the endpoint, so that different endpoints never share a reply cache."""
    endpoint_hash = hashlib.sha256(
        f"{endpoint.url} {endpoint.model}".encode()
    ).hexdigest()[:8]
    return re.sub(
        r"[^a-z0-9]+",
        "_",
        f"hosted_{endpoint.model or model_type}_{endpoint_hash}".lower(),
    )


def _get_request_options(spark: SparkSession, model_type: str) -> dict[str, float]:
    def get_conf(name: str, default: float) -> str:
        return spark.conf.get(f"spark.reviewlake.{model_type}.{name}", str(default))

    return {
        "batch_size": int(get_conf("batchSize", 64)),
        "attempts": int(get_conf("attempts", 5)),
        "backoff_seconds": float(get_conf("backoffSeconds", 1)),
        "tasks": int(get_conf("tasks", 4)),
        "threads": int(get_conf("threads", 8)),
        "calls_per_second": float(get_conf("callsPerSecond", 10)),
        "instalments": int(get_conf("instalments", 16)),
    }
