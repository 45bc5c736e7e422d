"""Text quality classifier: a naive Bayes SVM (NBSVM) over n-gram indicator features.

The model is fitted on a bounded sample of the labelled documents. Scoring processes each full text
without a shuffle, using 3 MB of broadcast weights.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size

from reviewlake.llm.batches import map_texts
from reviewlake.llm.frames import (
    bounded_sample,
    column,
    hash_to_unit_interval,
    pack_columns,
    row_key,
    unpack_columns,
)
from reviewlake.llm.quality.ngrams import (
    FEATURE_COUNT,
    normalized_indicator_values,
    extract_ngram_indicators,
)
from reviewlake.llm.quality.svm import Example, fit_log_odds, sigmoid
from reviewlake.session import materialize

THRESHOLD = 0.7


class QualityModel(NamedTuple):
    """A linear model that predicts the log-odds that a text is good from its n-gram indicators."""

    weights: np.ndarray
    bias: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    *,
    max_examples: int = 5000,
    max_indicators: int = 2**23,
    penalty: float = 1.0,
) -> QualityModel:
    """Fit a model on the labelled documents (1 for good, 0 for bad), using only features of the text.

    The training sample is capped at `max_examples` full texts and `max_indicators` n-grams in total, at 8
    bytes each. Null labels and ids are ignored, and an id with conflicting labels is treated as bad. Unless
    both classes are present, the model is constant: every text scores 0 if all labels are 0, and 1 otherwise.
    """
    doc_labels = labels.groupBy(column(id_col).alias("id")).agg(
        F.min(column(label_col).cast("int")).alias("label")
    )
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    doc_labels = materialize(doc_labels.dropna().join(texts, "id", "semi"))
    sampled_labels = broadcast(bounded_sample(doc_labels, col("id"), max_examples))
    examples = _collect_examples(
        texts.join(sampled_labels, "id"), max_examples, max_indicators
    )

    classes = {example.is_good for example in examples}
    if len(classes) < 2:
        return QualityModel(
            np.zeros(FEATURE_COUNT, np.float32),
            -np.inf if classes == {False} else np.inf,
        )
    return QualityModel(*fit_log_odds(examples, FEATURE_COUNT, penalty))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add each text's probability of label 1 as `score_col`, replacing any existing column of that name.

    Null, empty and blank texts have no n-grams and all get the same score. Identical texts get identical scores.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    bias = model.bias

    def score_batch(texts: pa.Array) -> pa.Array:
        rows, features, values = extract_ngram_indicators(texts)
        return pa.array(
            sigmoid(
                np.bincount(rows, weights.value[features] * values, len(texts)) + bias
            )
        )

    return docs.withColumn(score_col, map_texts(text_col, score_batch, "double"))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving the input schema."""
    return unpack_columns(
        score_quality(pack_columns(docs, text=column(text_col)), model).filter(
            col("score") >= threshold
        )
    )


def _collect_examples(
    sample: DataFrame, max_examples: int, max_indicators: int
) -> list[Example]:
    features = map_texts("text", _extract_feature_lists, "array<int>").alias("features")
    vectors = materialize(
        sample.select(
            hash_to_unit_interval(row_key("id", "text")).alias("lot"), features, "label"
        )
    )
    sizes = (
        vectors.select("lot", size("features").alias("size"))
        .distinct()
        .orderBy("lot")
        .limit(max_examples)
    )
    cumulative_size = F.sum("size").over(Window.orderBy("lot"))
    within_budget = sizes.withColumn("fits", cumulative_size <= max_indicators).filter(
        "fits"
    )
    table = (
        vectors.join(broadcast(within_budget), "lot", "semi")
        .dropDuplicates(["lot"])
        .toArrow()
    )
    rows = sorted(
        zip(*(values.to_numpy() for values in table.columns), strict=True),
        key=lambda row: row[0],
    )
    return [
        Example(indices, normalized_indicator_values(indices), bool(label > 0))
        for _, indices, label in rows
    ]


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    rows, features, _ = extract_ngram_indicators(texts)
    row_order = np.argsort(rows, kind="stable")
    offsets = np.searchsorted(rows[row_order], np.arange(len(texts) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, features[row_order].astype(np.int32))
