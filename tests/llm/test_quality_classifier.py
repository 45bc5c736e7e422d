"""Tests for the document quality classifier."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from reviewlake.llm import queries
from reviewlake.llm.quality.classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from reviewlake.llm.quality.svm import (
    Example,
    dual_coordinate_descent,
    log_count_ratios,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    make_documents,
    generate_prose,
    read_table_rows,
    read_texts_by_id,
    write_tables,
)
from tests.support import physical_plan, records, collect_sorted_tuples


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_scores_every_document(spark, corpus_dir):
    predictions = collect_by_id(queries.quality_scores(spark, corpus_dir))
    assert predictions.keys() == read_texts_by_id(corpus_dir).keys()
    for doc_id, row in predictions.items():
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        assert row["held_out"] == is_held_out(doc_id)


def test_holdout_recall_meets_minimum_for_both_classes(spark, samples):
    sample_dir = str(samples / "sf0.1")
    predictions = collect_by_id(queries.quality_scores(spark, sample_dir))
    for label, min_recall in ((0, 0.97), (1, 0.99)):
        doc_ids = [
            row["doc_id"]
            for row in read_table_rows(sample_dir, "labels")
            if row["quality"] == label
        ]
        assert (
            np.mean(
                [
                    predictions[doc_id]["predicted"] == label
                    for doc_id in doc_ids
                    if is_held_out(doc_id)
                ]
            )
            >= min_recall
        )


def test_scores_are_independent_of_holdout_labels_and_metadata_columns(
    spark, sample_corpus, tmp_path
):
    original_labels = read_table_rows(sample_corpus, "labels")
    labels = [
        (row["doc_id"], row["quality"] ^ is_held_out(row["doc_id"]))
        for row in original_labels
    ]
    docs = [
        (doc_id, text, "xx", "other", 0)
        for doc_id, text in reversed(read_texts_by_id(sample_corpus).items())
    ]
    modified_corpus = write_tables(tmp_path, {"documents": docs, "labels": labels})
    assert collect_sorted_tuples(
        queries.quality_scores(spark, modified_corpus)
    ) == collect_sorted_tuples(queries.quality_scores(spark, sample_corpus))


def test_filter_handles_duplicate_rows_nulls_and_conflicting_columns(spark):
    # Synthetic data: every third text is low quality (uppercase with exclamation marks).
    rows = [
        (
            doc_id,
            (
                generate_prose(doc_id)
                if doc_id % 3
                else generate_prose(doc_id).upper().replace(" ", "!! ")
            ),
        )
        for doc_id in range(90)
    ]
    docs_df = make_documents(
        spark, [*rows, *rows[:6], (None, generate_prose(500))]
    ).withColumn("score", lit(0))
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(60)] + [
        (0, 1),
        (None, 0),
        (61, None),
        (10**9, 1),
    ]
    model = fit_quality_model(
        docs_df,
        spark.createDataFrame(labels, "doc_id long, quality int"),
        max_examples=50,
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and physical_plan(filtered_df).count(") ArrowEvalPython") == 1
    )
    assert_conflicting_columns_preserved(records(filtered_df))
    assert [row["doc_id"] for row in records(filtered_df)] == [
        *(doc_id for doc_id in range(90) if doc_id % 3),
        1,
        2,
        4,
        5,
        None,
    ]


@pytest.mark.parametrize(("label", "score"), [(0, 0.0), (1, 1.0), (None, 1.0)])
def test_single_class_training_data_yields_constant_score(spark, label, score):
    docs_df = make_documents(spark, [(1, "some text"), (2, None)])
    model = fit_quality_model(
        docs_df, spark.createDataFrame([(1, label)], "doc_id long, quality int")
    )
    assert collect_sorted_tuples(score_quality(docs_df, model).select("score")) == [
        (score,),
        (score,),
    ]


def test_log_count_ratios():
    features_by_label = {True: [[0, 1], [0], [0]], False: [[1], [1, 2], [1]]}
    examples = [
        Example(np.array(indices), np.ones(len(indices)), label)
        for label in features_by_label
        for indices in features_by_label[label]
    ]
    assert log_count_ratios(examples, 4) == pytest.approx(
        [np.log((4 / 6) / (1 / 5)), np.log((2 / 6) / (4 / 5)), 0, 0]
    )


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(1)
    features = np.column_stack([rng.normal(size=(60, 3)), np.ones(60)])
    labels = np.sign(features @ [1, -2, 0, 0.5] + rng.normal(size=60))
    examples = [
        Example(np.arange(3), row[:3].astype(np.float32), label > 0)
        for row, label in zip(features, labels)
    ]
    fitted_weights = np.append(
        *dual_coordinate_descent(examples, 3, penalty=0.5, tolerance=1e-4)
    )

    def compute_loss(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + 0.5 * np.maximum(1 - labels * (features @ weights), 0).sum()
        )

    assert all(
        compute_loss(fitted_weights) <= compute_loss(fitted_weights + delta) + 1e-4
        for delta in rng.normal(0, 0.02, (500, 4))
    )
