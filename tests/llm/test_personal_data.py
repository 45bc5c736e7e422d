"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from reviewlake.llm import queries
from reviewlake.llm.pii import crf, network
from reviewlake.llm.pii.detection import detect_pii, mask_pii
from reviewlake.llm.pii.patterns import find_pattern_spans
from reviewlake.llm.pii.training import train_tagger
from reviewlake.llm.pii.windows import WINDOW_SIZE
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    make_documents,
    generate_prose,
    read_texts_by_id,
)
from tests.support import physical_plan, records

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

OBFUSCATED_PII = [
    ("email", "jane.doe [at] example [dot] org"),
    ("email", "sam42(at)example.com"),
    ("ip", "192[.]0[.]2[.]17"),
    ("card", "4111.1111.1111.1111"),
    ("phone", "(202) 555-0143"),
    ("phone", "202-555-0178"),
]


def is_valid_match(kind: str, matched_text: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in matched_text.split("."))
    if kind == "card":
        luhn_doubled_sum = sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        return (
            14 <= len(digits) <= 19 and (sum(digits[::-2]) + luhn_doubled_sum) % 10 == 0
        )
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark, sample_corpus):
    return train_tagger(queries.read_table(spark, sample_corpus, "documents"))


def test_job_reports_all_regex_matches_and_no_spans_for_clean_text(spark, corpus_dir):
    detections = collect_by_id(queries.personal_data(spark, corpus_dir))
    texts = read_texts_by_id(corpus_dir)
    assert detections.keys() == texts.keys()
    for doc_id, text in texts.items():
        regex_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
        ]
        assert (
            detections[doc_id]["base_sha256"]
            == hashlib.sha256(",".join(regex_spans).encode()).hexdigest()
        )
        assert all(
            detections[doc_id][f"n_{kind}"]
            == sum(span.startswith(kind) for span in regex_spans)
            for kind in REFERENCE_PATTERNS
        )
        assert [
            span
            for span in detections[doc_id]["spans"].split(",")
            if span in regex_spans
        ] == regex_spans
        assert regex_spans or not detections[doc_id]["spans"]


def test_linear_time_patterns_match_reference_patterns():
    rng = random.Random(1)
    fragments = [
        *"ab@@...-+ (_)é00125",
        "255.",
        "256.",
        "0001.",
        "4111 1111 1111 1111",
        "+1 202 555",
        "x.org",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(20_000)]
    assert [find_pattern_spans(text) for text in texts] == [
        reference_spans(text) for text in texts
    ]
    assert {span.kind for text in texts for span in find_pattern_spans(text)} == set(
        REFERENCE_PATTERNS
    )
    assert find_pattern_spans("a" * 10**6 + "@ " + "1" * 10**6 + ".1.1.1") == []


def test_tagger_detects_obfuscated_pii_at_any_window_offset(
    spark, sample_corpus, tagger
):
    clean_texts = [
        text
        for text in read_texts_by_id(sample_corpus).values()
        if re.fullmatch(r"[^\d@#|!]{1000,}", text)
    ]
    cases = list(
        zip(
            range(2 * WINDOW_SIZE),
            itertools.cycle(OBFUSCATED_PII),
            itertools.cycle(clean_texts),
        )
    )
    rows = [
        (offset, f"{text[:offset]} {value} {text[offset:]}")
        for offset, (_, value), text in cases
    ]
    detections = collect_by_id(detect_pii(make_documents(spark, rows), tagger))
    exact_matches = [
        detections[offset]["spans"]
        == [
            {
                "kind": kind,
                "start": offset + 1,
                "end": offset + 1 + len(value),
                "by_pattern": False,
            }
        ]
        for offset, (kind, value), _ in cases
    ]
    assert np.mean(exact_matches) > 0.9


def test_mask_pii_handles_edge_cases(spark, tagger):
    non_pii_text = "on 2024-03-11 at 12:30:05 the v2.10.3 cost $1,299.00 in all"
    texts = [
        None,
        "",
        non_pii_text,
        "é😀 write to jo@example.org or call (202) 555-0143 today",
        "a@b.c",
        "a@b.c",
    ]
    masked_df = mask_pii(
        make_documents(spark, [(None, text) for text in texts]), tagger
    )
    assert "Exchange" not in physical_plan(masked_df)
    assert_conflicting_columns_preserved(records(masked_df))
    expected = [
        "",
        "",
        non_pii_text,
        "é😀 write to [EMAIL] or call [PHONE] today",
        "[EMAIL]",
        "[EMAIL]",
    ]
    assert [row["text"] for row in records(masked_df)] == expected


def test_training_uses_labelled_spans_and_is_independent_of_partitioning(spark):
    rows = [
        (f"{seed:09d} {generate_prose(seed, 30)}", [("phone", 0, 9)])
        for seed in range(40)
    ] + [(None, None)]
    labelled_df = spark.createDataFrame(
        rows, "text string, marked array<struct<kind: string, start: int, end: int>>"
    )
    baseline_tagger, repartitioned_tagger = (
        train_tagger(
            labelled_df.repartition(num_partitions), spans_col="marked", steps=5
        )
        for num_partitions in (1, 3)
    )
    assert all(map(np.array_equal, baseline_tagger, repartitioned_tagger))
    assert not np.array_equal(
        baseline_tagger.gates, train_tagger(labelled_df, steps=5).gates
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = network.initialize_weights(3, rng)
    weights = network.Weights(
        *(param + rng.normal(0, 0.1, param.shape) for param in initial_weights)
    )
    characters = rng.integers(0, 5, (6, 4))
    tags = rng.integers(0, 3, (6, 4))
    _, gradients = network.compute_loss_and_gradients(weights, characters, tags)
    for name, param, gradient in zip(weights._fields, weights, gradients, strict=True):
        delta = rng.normal(0, 1e-7, param.shape)
        perturbed_weights = (
            weights._replace(**{name: param + sign * delta}) for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            network.compute_loss_and_gradients(perturbed, characters, tags)[0]
            for perturbed in perturbed_weights
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_crf_decoding_returns_highest_scoring_path():
    rng = np.random.default_rng(2)
    emissions = rng.normal(0, 1, (5, 3, 200))
    transitions = rng.normal(0, 1, (3, 3))
    emissions[:, crf.OUTSIDE_TAG] += np.linspace(0, 6, 200)
    paths = np.array(list(itertools.product(range(3), repeat=5)))
    path_scores = (
        emissions[np.arange(5), paths].sum(axis=1)
        + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)[:, None]
    )
    assert np.array_equal(
        crf.decode_tags(emissions, transitions).T, paths[path_scores.argmax(axis=0)]
    )
