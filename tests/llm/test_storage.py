"""Tests for saving and loading fitted models."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from reviewlake.llm.pii.network import initialize_weights
from reviewlake.llm.pii.windows import TAG_COUNT
from reviewlake.llm.quality.classifier import QualityModel, score_quality
from reviewlake.llm.quality.ngrams import FEATURE_COUNT
from reviewlake.llm.storage import load_model, save_model
from tests.llm.corpus import make_documents, generate_prose
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("bias", [0.1, -np.inf])
def test_classifier_round_trip_preserves_scores(spark, tmp_path, bias):
    model = QualityModel(
        np.random.default_rng(1).normal(size=FEATURE_COUNT).astype(np.float32), bias
    )
    model_dir = str(tmp_path / "model")
    docs = make_documents(
        spark, [(1, generate_prose(1)), (2, generate_prose(2)), (3, None)]
    )
    save_model(spark, model, model_dir)
    assert collect_sorted_tuples(
        score_quality(docs, load_model(spark, model_dir))
    ) == collect_sorted_tuples(score_quality(docs, model))


def test_tagger_round_trip_is_exact_and_overwrite_is_rejected(spark, tmp_path):
    tagger = initialize_weights(TAG_COUNT, np.random.default_rng(1))
    model_dir = str(tmp_path / "tagger")
    save_model(spark, tagger, model_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, tagger, model_dir)
    for loaded, saved in zip(load_model(spark, model_dir), tagger, strict=True):
        np.testing.assert_array_equal(loaded, saved, strict=True)

    spark.read.parquet(model_dir).filter("name != 'gates'").write.parquet(
        f"{model_dir}_part"
    )
    with pytest.raises(ValueError, match="no whole model"):
        load_model(spark, f"{model_dir}_part")
