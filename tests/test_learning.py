"""Tests for the trained models: accuracy on held-out data and invariants on edge cases."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from reviewlake.plans.learning import embedding, queries, taste
from tests.made_up import write_exports
from tests.support import run_sql, collect_sorted_tuples

CURRENT_REVIEWS = "FROM car_reviews QUALIFY row_number() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1"


def error(actual, predicted):
    return np.sqrt(np.mean(np.square(actual.astype(float) - predicted)))


def test_rating_from_text_beats_mean_baseline_on_test_split(spark, samples):
    splits = dict(
        list(
            queries.rating_from_text(spark, str(samples / "sf0.1"))
            .toPandas()
            .groupby("data_split")
        )
    )
    test_pdf = splits["test"]
    train_mean = splits["train"].car_rating.astype(float).mean()
    assert len(test_pdf) >= 1000
    assert error(test_pdf.car_rating, test_pdf.predicted_rating) <= 0.85 * error(
        test_pdf.car_rating, train_mean
    )


def test_rating_from_text_predicts_one_in_range_rating_per_text(spark, data_dir):
    reviews_pdf = (
        run_sql(data_dir, CURRENT_REVIEWS).to_pandas().dropna(subset="review__c")
    )
    result_pdf = queries.rating_from_text(spark, data_dir).toPandas()
    assert sorted(result_pdf.id) == sorted(reviews_pdf.id)
    assert result_pdf.predicted_rating.between(1, 5).all()
    assert (
        (result_pdf.data_split == "unrated")
        != result_pdf.car_rating.astype(float).between(1, 5)
    ).all()
    assert (
        result_pdf.merge(reviews_pdf, on="id")
        .groupby("review__c")
        .predicted_rating.nunique()
        == 1
    ).all()


def test_previous_buyer_model_meets_auc_threshold_on_test_split(spark, samples):
    pdf = (
        queries.previous_buyer_model(spark, str(samples / "sf0.1"))
        .where("data_split = 'test'")
        .toPandas()
    )
    score_diffs = np.subtract.outer(
        *(
            pdf.probability[pdf.previous_buyer == flag].to_numpy()
            for flag in (True, False)
        )
    )
    assert len(pdf) >= 500
    assert np.mean(np.sign(score_diffs) + 1) / 2 >= 0.75


def test_previous_buyer_model_predicts_one_probability_per_preference(spark, data_dir):
    accounts_pdf = run_sql(
        data_dir, "FROM accounts WHERE preferences__c IS NOT NULL"
    ).to_pandas()
    result_pdf = (
        queries.previous_buyer_model(spark, data_dir)
        .toPandas()
        .rename(columns={"account_id": "id"})
    )
    assert sorted(result_pdf.id) == sorted(accounts_pdf.id)
    assert result_pdf.probability.between(0, 1).all()
    assert (
        result_pdf.merge(accounts_pdf, on="id")
        .groupby("preferences__c")
        .probability.nunique()
        == 1
    ).all()


def test_constant_training_labels_produce_constant_predictions(spark, tmp_path):
    timestamps = [datetime(2024, 1, 1), datetime(2024, 1, 2), datetime(2025, 12, 1)]
    tables = {
        "car_reviews": [
            {
                "id": str(ts),
                "review__c": "fine",
                "rating__c": 4 if ts.year < 2025 else 1,
                "createddate": ts,
            }
            for ts in timestamps
        ],
        "accounts": [
            {
                "id": str(ts),
                "preferences__c": "",
                "previous_buyer__c": ts.year < 2025,
                "systemmodstamp": ts,
            }
            for ts in timestamps
        ],
    }
    data_dir = write_exports(tmp_path, tables)
    assert (
        collect_sorted_tuples(
            queries.rating_from_text(spark, data_dir).select("predicted_rating")
        )
        == [(4.0,)] * 3
    )
    assert (
        collect_sorted_tuples(
            queries.previous_buyer_model(spark, data_dir).select("probability")
        )
        == [(1.0,)] * 3
    )


def test_stored_rating_model_beats_mean_baseline_on_test_split(spark, samples, lake):
    predictions_df = queries.buyer_car_rating_model(spark, str(samples / "sf0.1"), lake)
    reviews_pdf = (
        run_sql(samples / "sf0.1", CURRENT_REVIEWS)
        .to_pandas()
        .dropna(subset=["account__c", "car_name__c"])
    )
    valid_pdf = reviews_pdf[reviews_pdf.rating__c.astype(float).between(1, 5)]
    is_train = valid_pdf.createddate < pd.Timestamp(queries.REVIEWS_TEST_FROM)
    train_pdf = valid_pdf[is_train]
    test_pdf = valid_pdf[~is_train]
    warm_start_pdf = test_pdf[
        test_pdf.account__c.isin(train_pdf.account__c)
        & test_pdf.car_name__c.isin(train_pdf.car_name__c)
    ]

    result_pdf = predictions_df.toPandas()
    train_mean = train_pdf.rating__c.astype(float).mean()
    assert sorted(result_pdf.id) == sorted(warm_start_pdf.id)
    assert result_pdf.predicted_rating.between(1, 5).all()
    assert error(result_pdf.car_rating, result_pdf.predicted_rating) <= 0.9 * error(
        result_pdf.car_rating, train_mean
    )
    model_df = spark.table(f"{lake.namespace}.rating_model")
    assert collect_sorted_tuples(
        taste.predict_ratings(predictions_df.drop("predicted_rating"), model_df)
    ) == collect_sorted_tuples(predictions_df)


def test_predicted_rating_depends_only_on_buyer_and_car(spark, data_dir):
    result_pdf = queries.buyer_car_rating_model(
        spark, data_dir, test_from=date(2025, 2, 1)
    ).toPandas()
    assert result_pdf.predicted_rating.between(1, 5).all()
    assert (
        result_pdf.groupby(["account_id", "car_name"]).predicted_rating.nunique() == 1
    ).all()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_learned_embedding_nearest_neighbours_share_car_type(spark, samples, size):
    result_pdf = queries.learned_text_embedding(spark, str(samples / size)).toPandas()
    matrix = np.stack(result_pdf.embedding).astype(np.float32)
    car_codes = result_pdf.car_name.factorize()[0]
    nearest_indices = np.where(
        car_codes[:, None] == car_codes, -2, matrix @ matrix.T
    ).argmax(axis=1)
    is_same_type = (
        result_pdf.car_type == result_pdf.car_type.to_numpy()[nearest_indices]
    ) & matrix.any(axis=1)
    assert is_same_type[result_pdf.car_type.notna()].mean() >= 0.5


def test_identical_descriptions_have_identical_normalized_embeddings(spark, data_dir):
    texts_pdf = run_sql(
        data_dir,
        r"FROM car_features WHERE regexp_matches(automated_description, '[\pL\pN]')",
    ).to_pandas()
    result_pdf = queries.learned_text_embedding(spark, data_dir).toPandas()
    assert sorted(result_pdf.id) == sorted(texts_pdf.id)
    for _, embeddings in (
        result_pdf.merge(texts_pdf, on="id").groupby("automated_description").embedding
    ):
        (vector,) = set(map(tuple, embeddings))
        assert len(vector) == 64
        assert round(np.linalg.norm(vector), 9) in (0, 1)


def test_stored_word_vectors_embed_query_texts(spark, odd_dir, lake):
    queries.learned_text_embedding(spark, odd_dir, lake)
    embedder = embedding.word_vector_embedder(
        spark.table(f"{lake.namespace}.word_vectors")
    )
    df = spark.createDataFrame(
        list(enumerate(["snow tow", "TOW, Snow", "unheard", "?"])),
        "id int, text string",
    )
    lowercase, mixed_case, out_of_vocab, no_tokens = (
        row.embedding for row in embedder(df, "text").orderBy("id").collect()
    )
    assert lowercase == mixed_case and any(lowercase)
    assert (out_of_vocab, no_tokens) == ([0] * 64, None)


def test_texts_differing_only_in_rare_words_have_different_embeddings(spark):
    prefix = " ".join(f"word{i}" for i in range(1100))
    df = spark.createDataFrame(
        [(f"{prefix} {rare_words}",) for rare_words in ("okapi gnu", "zebra yak")],
        "text string",
    )
    embedder = embedding.word_vector_embedder(embedding.fit_word_vectors(df, "text"))
    first_vector, second_vector = (
        row.embedding for row in embedder(df, "text").collect()
    )
    assert not np.allclose(first_vector, second_vector)
