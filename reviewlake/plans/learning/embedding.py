"""A text embedding learnt by latent semantic analysis, for use without a hosted embedding model.

Every word is hashed into one of a fixed number of slots, and the model is a table of one vector per slot
in use. A text's embedding is the sum over its distinct slots, scaled to length one.
"""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, arrow_udf, explode, pmod, transform

from reviewlake.functions.text import tokenize_lowercase
from reviewlake.functions.vectors import EMBEDDING_COL
from reviewlake.models.inference import Embedder
from reviewlake.operators.matrices import (
    normalize,
    sum_over_batches,
    to_matrix,
    to_vectors,
)
from reviewlake.operators.sizes import ensure_parallelism
from reviewlake.session import materialize
from reviewlake.sources.tables import TableSpec

WORD_VECTORS = TableSpec(
    "word_vectors",
    "The learnt text embedding: one vector per word slot.",
    key=("slot",),
)

DIMENSIONS = 64

# The co-occurrence matrix has this many rows and columns at most, however many words there are.
WORD_SLOTS = 2048


def fit_word_vectors(rows: DataFrame, text: str) -> DataFrame:
    """Learn (`slot`, `embedding`) from all words of all texts.

    Tasks add up how often the words occur together, weighted by rarity. The leading eigenvectors of
    that matrix are the directions along which the texts differ most.
    """
    texts = materialize(
        ensure_parallelism(rows.select(text)).select(_hash_words(text).alias("words"))
    )
    usage = texts.select(explode("words").alias("slot")).groupBy("slot").count()
    used = usage.orderBy("slot").toArrow()
    vocabulary = used["slot"].combine_chunks()
    size = len(used)
    rarity = 1 + np.log((1 + texts.count()) / (1 + used["count"].to_numpy()))

    def co_occurrence(batch: pa.RecordBatch) -> np.ndarray:
        weighted = _document_term_matrix(
            batch["words"], vocabulary, rarity.astype(np.float32)
        )
        normalize(weighted)
        return weighted.T @ weighted

    vectors = np.zeros((size, DIMENSIONS))
    if size:
        directions = np.linalg.eigh(
            sum_over_batches(texts, co_occurrence, (size, size))
        )[1][:, ::-1][:, :DIMENSIONS]
        vectors[:, : directions.shape[1]] = directions * rarity[:, None]
    return rows.sparkSession.createDataFrame(
        pa.table({"slot": vocabulary, EMBEDDING_COL: to_vectors(vectors)})
    )


def word_vector_embedder(word_vectors: DataFrame) -> Embedder:
    """Embed with a learnt model: null for a text without words, all zero for one without known words."""
    model = word_vectors.toArrow().sort_by("slot")
    # On a binary grid the sums are exact, so equal texts get equal vectors in whatever batch they come.
    vectors = np.rint(to_matrix(model[EMBEDDING_COL]).reshape(-1, DIMENSIONS) * 2**30)
    shared = word_vectors.sparkSession.sparkContext.broadcast(
        (model["slot"].combine_chunks(), vectors)
    )

    @arrow_udf("array<double>")
    def sum_words(texts: pa.Array) -> pa.Array:
        vocabulary, matrix = shared.value
        sums = (
            _document_term_matrix(texts, vocabulary, np.ones(len(vocabulary))) @ matrix
        )
        normalize(sums)
        return to_vectors(
            sums, missing=pc.list_value_length(texts).fill_null(0).to_numpy() == 0
        )

    def embed(rows: DataFrame, text: str) -> DataFrame:
        return ensure_parallelism(rows).withColumn(
            EMBEDDING_COL, sum_words(_hash_words(text))
        )

    embed.__name__ = (
        f"word_vectors_{hashlib.sha256(vectors.tobytes()).hexdigest()[:12]}"
    )
    return embed


def _hash_words(text: str) -> Column:
    return array_distinct(
        transform(tokenize_lowercase(text), lambda word: pmod(F.hash(word), WORD_SLOTS))
    )


def _document_term_matrix(
    texts: pa.Array, vocabulary: pa.Array, weights: np.ndarray
) -> np.ndarray:
    """Return a texts-by-vocabulary matrix that holds a word's weight where the text has the word."""
    column = (
        pc.index_in(pc.list_flatten(texts), value_set=vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(texts).fill_null(0))
    presence = np.zeros((len(texts), len(vocabulary)), weights.dtype)
    known = column >= 0
    presence[row[known], column[known]] = weights[column[known]]
    return presence
