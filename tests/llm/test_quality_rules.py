"""Tests for quality signals and rule cutoffs calibrated to a guaranteed error rate."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from reviewlake.llm import queries
from reviewlake.llm.frames import hash_to_unit_interval
from reviewlake.llm.quality.binomial import max_allowed_errors
from reviewlake.llm.quality.rules import (
    RULES,
    NUM_LEVELS,
    apply_cutoffs,
    screen_by_rules,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    make_documents,
    generate_prose,
    read_table_rows,
    read_texts_by_id,
    split_words,
)
from tests.support import records


def reference_signals(text: str) -> dict:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in text.split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": sum(count - 1 for count in Counter(lines).values()),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_signals_match_brute_force_reference(spark, corpus_dir):
    results = collect_by_id(queries.quality_rules(spark, corpus_dir))
    texts = read_texts_by_id(corpus_dir)
    assert results.keys() == texts.keys()
    for doc_id, row in results.items():
        assert row.items() >= reference_signals(texts[doc_id]).items()
        assert row["kept"] == (not row["base_failed"] and not row["failed_rules"])


def test_rules_separate_low_and_high_quality_unlabelled_documents(spark, samples):
    sample_dir = str(samples / "sf0.1")
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    results = collect_by_id(
        screen_by_rules(docs_df, labels_df.filter("doc_id % 4 > 0")).verdicts.filter(
            "NOT base_failed"
        )
    )
    eval_labels = [
        row
        for row in read_table_rows(sample_dir, "labels")
        if row["doc_id"] % 4 == 0 and row["doc_id"] in results
    ]
    low_quality_passed, high_quality_passed = (
        [
            results[row["doc_id"]]["kept"]
            for row in eval_labels
            if row["quality"] == label
        ]
        for label in (0, 1)
    )
    assert np.mean(low_quality_passed) < 0.03 and np.mean(high_quality_passed) > 0.99


def test_saved_cutoffs_apply_to_new_unlabelled_batch(spark, tmp_path):
    def make_batch(doc_ids: range, strata: list[str | None]) -> list[tuple]:
        # Synthetic data: every fifth text ends with a run of symbols.
        return [
            (
                doc_id,
                generate_prose(doc_id) + "#" * 40 * (doc_id % 5 == 0),
                strata[doc_id % len(strata)],
            )
            for doc_id in doc_ids
        ]

    labelled_df = make_documents(
        spark, make_batch(range(800), ["en", None]), ", lang string"
    )
    labels_df = labelled_df.selectExpr("doc_id", "int(doc_id % 5 > 0) AS quality")
    cutoffs_path = str(tmp_path / "cutoffs")
    screen_by_rules(labelled_df, labels_df).cutoffs.write.parquet(cutoffs_path)

    new_batch = [*make_batch(range(1000, 1060), ["en", None, "new"]), (1, None, "en")]
    results = collect_by_id(
        apply_cutoffs(
            make_documents(spark, new_batch, ", lang string"),
            spark.read.parquet(cutoffs_path),
        )
    )
    assert_conflicting_columns_preserved(list(results.values()))
    expected = {
        doc_id: text is not None and (doc_id % 5 > 0 or stratum == "new")
        for doc_id, text, stratum in new_batch
    }
    assert {doc_id: row["kept"] for doc_id, row in results.items()} == expected


def test_error_rate_bound_holds_per_stratum_with_overlapping_classes(spark):
    rng = random.Random(1)
    # Synthetic strata: (mean symbols in low-quality texts, mean symbols in high-quality texts, texts per class).
    strata = {"prose": (40, 0, 1200), None: (30, 22, 4000), "scarce": (40, 0, 30)}
    examples = [
        (stratum, label, rng.gauss(params[label], 5))
        for stratum, params in strata.items()
        for label in [0, 1] * params[2]
    ]
    rows = [
        (doc_id, generate_prose(doc_id) + "#" * round(num_symbols), stratum)
        for doc_id, (stratum, _, num_symbols) in enumerate(examples)
    ]
    labels = [
        (doc_id, label)
        for doc_id, (_, label, _) in enumerate(examples)
        if doc_id % 4 < 2
    ]
    docs_df = make_documents(
        spark, [*rows, rows[0], (None, None, "unlabelled")], ", lang string"
    )
    labels = spark.createDataFrame(
        [*labels, (None, 1), (3, None)], "doc_id long, quality int"
    )
    screening = screen_by_rules(docs_df, labels)

    results = records(screening.verdicts)
    assert_conflicting_columns_preserved(results)
    assert len(results) == len(rows) + 2
    eval_results = [
        (examples[row["doc_id"]][:2], row["kept"])
        for row in results
        if (row["doc_id"] or 0) % 4 >= 2
    ]
    rejection_rates = {
        group: np.mean(
            [not passed for row_group, passed in eval_results if row_group == group]
        )
        for group in dict(eval_results)
    }
    assert all(rejection_rates[stratum, 1] <= 0.05 for stratum in strata)
    assert rejection_rates["prose", 0] > 0.99 and rejection_rates["scarce", 0] == 0

    cutoffs_by_stratum = collect_by_id(screening.cutoffs, "stratum")
    symbol_cutoffs = {
        stratum: row["cutoffs"]["symbols"]
        for stratum, row in cutoffs_by_stratum.items()
    }
    assert (
        symbol_cutoffs["prose"] < symbol_cutoffs[None]
        and symbol_cutoffs["scarce"] is None
    )

    # Where the classes overlap, the strictest cutoff allowed by the holdout set must be selected and applied.
    holdout = (
        labels.filter(
            (col("quality") == 1) & (hash_to_unit_interval(col("doc_id")) >= 0.3)
        )
        .dropna()
        .collect()
    )
    symbol_ratios = np.array(
        [
            round(examples[doc_id][2]) / 120
            for doc_id, _ in holdout
            if examples[doc_id][0] is None
        ]
    )
    stricter_cutoff = symbol_cutoffs[None] + (RULES[0].strict - RULES[0].loose) / (
        NUM_LEVELS - 1
    )
    max_errors = max_allowed_errors(len(symbol_ratios), 0.05, 0.05 / len(strata))
    assert (
        (symbol_ratios >= symbol_cutoffs[None]).sum()
        <= max_errors
        < (symbol_ratios >= stricter_cutoff).sum()
    )
    overlapping_rows = [row for row in results if row["lang"] is None]
    assert all(
        ("symbols" in row["failed_rules"])
        == (row["n_symbols"] / 120 >= symbol_cutoffs[None])
        for row in overlapping_rows
    )


@pytest.mark.parametrize("trials", [0, 1, 58, 59, 200, 900])
def test_max_allowed_errors_matches_exact_binomial_cdf(trials):
    pmf = [
        math.comb(trials, count) * 0.05**count * 0.95 ** (trials - count)
        for count in range(trials + 1)
    ]
    assert max_allowed_errors(trials, 0.05, 0.05) == (np.cumsum(pmf) <= 0.05).sum() - 1


def test_max_allowed_errors_matches_normal_approximation_for_large_holdout():
    trials = 10**9
    bound = trials * 0.05 - 1.96 * math.sqrt(trials * 0.05 * 0.95)
    assert max_allowed_errors(trials, 0.05, 0.025) == pytest.approx(bound, abs=3)
