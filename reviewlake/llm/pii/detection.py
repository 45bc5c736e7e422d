"""Detect and mask PII in full texts, in a single pass with no shuffle."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reviewlake.llm.batches import map_texts
from reviewlake.llm.pii import network
from reviewlake.llm.pii.patterns import (
    ENTITY_DETECTORS,
    PREFILTER_PATTERN,
    Span,
    find_pattern_spans,
    reading_order,
)
from reviewlake.llm.pii.windows import tag_texts

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)


def detect_pii(
    docs: DataFrame,
    tagger: network.Weights,
    text_col: str = "text",
    spans_col: str = "spans",
) -> DataFrame:
    """Add or overwrite `spans_col` with PII spans (kind, start, end, by_pattern), sorted by start and kind.

    All pattern matches are included, even where different kinds overlap. The tagger also scans the full
    text, adding spans that overlap no pattern match and are plausible for their kind. Offsets are in code
    points and end-exclusive. Null and empty texts have no spans, and identical texts have identical spans.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        detections = _detect_spans(texts, tagger)
        return pa.array(
            [
                [(*span, by_pattern) for span, by_pattern in text_spans]
                for text_spans in detections
            ],
            _SPANS_ARROW_TYPE,
        )

    return docs.withColumn(spans_col, map_texts(text_col, detect_batch, _SPANS_TYPE))


def mask_pii(
    docs: DataFrame, tagger: network.Weights, text_col: str = "text"
) -> DataFrame:
    """Replace each `detect_pii` span with a placeholder for its kind, such as `[EMAIL]`. Null text becomes empty."""

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), _detect_spans(texts, tagger)),
            pa.string(),
        )

    return docs.withColumn(text_col, map_texts(text_col, mask_batch, "string"))


def _detect_spans(
    texts: pa.Array, tagger: network.Weights
) -> Iterator[list[tuple[Span, bool]]]:
    strings = texts.to_pylist()
    may_match = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    for text, predicted_spans, is_candidate in zip(
        strings, tag_texts(strings, partial(network.predict, tagger)), may_match
    ):
        pattern_spans = find_pattern_spans(text) if is_candidate else []
        tagger_spans = _drop_overlapping_spans(
            pattern_spans,
            [
                span
                for span in predicted_spans
                if ENTITY_DETECTORS[span.kind].is_plausible(text[span.start : span.end])
            ],
        )
        detections = [(span, True) for span in pattern_spans] + [
            (span, False) for span in tagger_spans
        ]
        yield sorted(detections, key=lambda detection: reading_order(detection[0]))


def _drop_overlapping_spans(
    pattern_spans: list[Span], candidate_spans: list[Span]
) -> list[Span]:
    if not pattern_spans or not candidate_spans:
        return candidate_spans
    is_covered = np.zeros(max(span.end for span in pattern_spans), bool)
    for span in pattern_spans:
        is_covered[span.start : span.end] = True
    return [
        span for span in candidate_spans if not is_covered[span.start : span.end].any()
    ]


def _mask_spans(text: str, found: list[tuple[Span, bool]]) -> str:
    parts, cursor = [], 0
    for (kind, start, end), _ in found:
        if end > cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
            cursor = end
    return "".join(parts) + text[cursor:]
