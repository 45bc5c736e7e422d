"""Training the tagger from labelled spans.

Tasks cut short excerpts out of a bounded sample of documents. While the network learns from them, invented
values are written into their text: personal data in spellings that the labels may lack, and harmless numbers
that look much like it. So even the patterns' own finds can teach the tagger more than the patterns know.
"""

import re
import string
import zlib
from collections.abc import Iterator, Sequence
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, struct
from pyspark.sql.pandas.types import from_arrow_schema

from reviewlake.llm.frames import (
    column,
    hash_to_unit_interval,
    text_or_empty,
    sample_by_hash,
)
from reviewlake.llm.pii import network
from reviewlake.llm.pii.patterns import PREFILTER_PATTERN, Span, find_pattern_spans
from reviewlake.llm.pii.windows import TAG_COUNT, encode_characters, encode_tags

_EXCERPT_LENGTH = 80
_EXCERPTS_PER_TEXT = 8
_BATCH_SIZE = 48
_AUGMENTATION_RATE = 0.85
_PLAIN_EXCERPT_RATE = 0.1

# Spellings of invented values. # is a digit, B a number up to 255, H four hex digits, W a word, T a top-level domain.
_SYNTHETIC_TEMPLATES = {
    "email": (
        "W@W.T",
        "W.W@W.W.T",
        "W_##@W-W.T",
        "W.W [at] W [dot] T",
        "W [at] W [dot] T",
        "W##(at)W.T",
        "W.W (at) W (dot) T",
        "W[at]W[.]T",
        "W.## @ W#.W.T",
        "W @ W.T",
    ),
    "ip": ("B.B.B.B", "1#.B.#.B", "B[.]B[.]B[.]B", "B.B.B[.]B", "H:H:H:H:H:H:H:H"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "### ### ####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
    None: (
        "20##-0#-1#",
        "1#.0#.19##",
        "1#/2#/20##",
        "1#:3#:0#",
        "$#,###.##",
        "##.#%",
        "v#.##.#",
        "#.#.",
        "19##-20##",
        "B",
        "######",
        "#,###,###",
        "HHHH",
        "@W",
        "(W)",
        "[#]",
    ),
}

_EXCERPT_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    }
)


class Excerpt(NamedTuple):
    """A short text and the spans that touch it."""

    text: str
    spans: list[Span]

    def cut(self, start: int) -> "Excerpt":
        """Return the part of one excerpt's length that begins at `start`."""
        near = (
            span
            for span in self.spans
            if span.end > start and span.start < start + _EXCERPT_LENGTH
        )
        moved = [Span(kind, first - start, last - start) for kind, first, last in near]
        return Excerpt(self.text[start : start + _EXCERPT_LENGTH], moved)


def train_tagger(
    docs: DataFrame,
    text_col: str = "text",
    spans_col: str | None = None,
    *,
    sample_documents: int = 20_000,
    max_excerpts: int = 5_000,
    steps: int = 500,
    seed: int = 0,
) -> network.Weights:
    """Train on texts whose `spans_col` is an array of (kind, start, end); without one, the patterns give the labels.

    About `sample_documents` texts are read, and at most `max_excerpts` excerpts of 80 characters are
    collected. Null texts and span lists count as empty. Without any text, the invented values alone are
    learnt. The same rows and `seed` give the same weights, however they are partitioned.
    """
    text = make_valid_utf8(text_or_empty(text_col))
    labels = [column(spans_col).alias("spans")] if spans_col else []
    sample = sample_by_hash(docs, text_or_empty(text_col), sample_documents).select(
        text.alias("text"), *labels
    )
    found = sample.mapInArrow(
        _extract_excerpts, from_arrow_schema(_EXCERPT_SCHEMA)
    ).distinct()
    found = (
        found.orderBy(hash_to_unit_interval(struct("text", "spans")))
        .limit(max_excerpts)
        .collect()
    )
    excerpts = [Excerpt(text, [Span(*span) for span in spans]) for text, spans in found]
    return fit_excerpts(excerpts or [Excerpt("", [])], steps, seed)


def fit_excerpts(excerpts: Sequence[Excerpt], steps: int, seed: int) -> network.Weights:
    """Train a new network for `steps` batches, drawn from the excerpts with invented values in them."""
    random = Random(seed)

    def batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while True:
            drawn = [
                _inject_synthetic_values(random.choice(excerpts), random)
                for _ in range(_BATCH_SIZE)
            ]
            characters = [
                np.frombuffer(encode_characters(text, _EXCERPT_LENGTH), np.uint8)
                for text, _ in drawn
            ]
            yield np.column_stack(characters), np.column_stack(
                [encode_tags(spans, _EXCERPT_LENGTH) for _, spans in drawn]
            )

    return network.fit(
        network.initialize_weights(TAG_COUNT, np.random.default_rng(seed)),
        batches(),
        steps,
    )


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut an excerpt around some of each text's spans and other numbers, and now and then one of plain text."""
    for batch in batches:
        excerpts = []
        for row in batch.to_struct_array():
            text = row["text"].as_py()
            random = Random(zlib.crc32(text.encode()))
            if "spans" in batch.schema.names:
                spans = [
                    Span(span["kind"], span["start"], span["end"])
                    for span in row["spans"].as_py() or []
                ]
            else:
                spans = (
                    find_pattern_spans(text)
                    if re.search(PREFILTER_PATTERN, text)
                    else []
                )
            places = [span.start for span in spans] + [
                match.start() for match in re.finditer(f"{PREFILTER_PATTERN}\\S*", text)
            ]
            places = random.sample(places, min(len(places), _EXCERPTS_PER_TEXT))
            if random.random() < _PLAIN_EXCERPT_RATE:
                places.append(random.randint(0, len(text)))
            excerpts += (
                Excerpt(text, spans).cut(
                    max(at - random.randrange(_EXCERPT_LENGTH * 2 // 3), 0)
                )
                for at in places
            )
        yield pa.record_batch(
            [[text for text, _ in excerpts], [spans for _, spans in excerpts]],
            _EXCERPT_SCHEMA,
        )


def _inject_synthetic_values(excerpt: Excerpt, random: Random) -> Excerpt:
    """Mostly, write one or two values side by side into a gap between words, and cut the excerpt to length again."""
    text, spans = excerpt
    gaps = [
        at
        for at in _word_starts(text)
        if not any(span.start < at < span.end for span in spans)
    ]
    if not gaps or random.random() > _AUGMENTATION_RATE:
        return excerpt
    at, added, new_spans = random.choice(gaps), "", []
    for kind in random.choices(list(_SYNTHETIC_TEMPLATES), k=random.choice((1, 1, 2))):
        value = "".join(
            _fill_placeholder(mark, random)
            for mark in random.choice(_SYNTHETIC_TEMPLATES[kind])
        )
        if kind:
            new_spans.append(Span(kind, at + len(added), at + len(added) + len(value)))
        added += value + random.choice((" ", " ", " ", ", ", ". ", "\n"))
    moved = [
        Span(kind, start + len(added), end + len(added))
        for kind, start, end in spans
        if start >= at
    ]
    spans = [span for span in spans if span.start < at] + new_spans + moved
    start = min(at, max(at + len(added) - _EXCERPT_LENGTH, 0) + random.randrange(16))
    return Excerpt(text[:at] + added + text[at:], spans).cut(start)


def _word_starts(text: str) -> list[int]:
    return [0, *(gap.end() for gap in re.finditer(r"\s", text))]


def _fill_placeholder(mark: str, random: Random) -> str:
    match mark:
        case "#":
            return random.choice(string.digits)
        case "B":
            return str(random.randrange(256))
        case "H":
            return f"{random.randrange(2**16):04x}"
        case "W":
            return "".join(
                random.choices(string.ascii_lowercase, k=random.randint(2, 9))
            )
        case "T":
            return random.choice(("com", "org", "net", "de", "fr", "es", "io", "edu"))
    return mark
