"""Convert between texts with spans and the fixed-size character and tag windows used by the network.

Tags use BIO encoding. Tag 0 is outside. The entity type at index k of `ENTITY_DETECTORS` has tag 2k + 1 for its
first character and 2k + 2 for the rest.
"""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reviewlake.llm.batches import positions_within_runs, find_run_starts
from reviewlake.llm.pii.crf import OUTSIDE_TAG
from reviewlake.llm.pii.patterns import ENTITY_DETECTORS, Span

TAG_COUNT = 1 + 2 * len(ENTITY_DETECTORS)

WINDOW_SIZE = 384
WINDOW_OVERLAP = 48
_STRIDE = WINDOW_SIZE - WINDOW_OVERLAP
_WINDOW_BATCH_SIZE = 512


def encode_characters(text: str, length: int) -> bytes:
    """Encode each code point as one lowercase ASCII byte, or `?` if non-ASCII, and pad to `length` with spaces."""
    return text.encode("ascii", "replace").lower().ljust(length)


def encode_tags(spans: Iterable[Span], length: int) -> np.ndarray:
    """Return the BIO tags for `length` characters. Spans may extend past either end."""
    tags = np.full(length, OUTSIDE_TAG, np.uint8)
    for kind, start, end in spans:
        begin_tag = 2 * list(ENTITY_DETECTORS).index(kind) + 1
        tags[max(start, 0) : max(end, 0)] = begin_tag + 1
        tags[max(start, 0) : max(start + 1, 0)] = begin_tag
    return tags


def tag_texts(
    texts: Sequence[str], predict: Callable[[np.ndarray], np.ndarray]
) -> list[list[Span]]:
    """Split each full text into overlapping windows, decode them, and extract spans from the reconciled tags.

    Windows never cross text boundaries, so a text's spans do not depend on other texts in the batch.
    """
    window_counts = np.array(
        [max(-(-(len(text) - WINDOW_OVERLAP) // _STRIDE), 1) for text in texts]
    )
    padded_lengths = window_counts * _STRIDE + WINDOW_OVERLAP
    text_starts = np.cumsum(padded_lengths) - padded_lengths
    characters = np.frombuffer(
        b"".join(map(encode_characters, texts, padded_lengths)), np.uint8
    )
    window_positions = positions_within_runs(window_counts)
    window_starts = np.repeat(text_starts, window_counts) + window_positions * _STRIDE

    windows = sliding_window_view(characters, WINDOW_SIZE)
    batches = np.array_split(
        window_starts, -(-len(window_starts) // _WINDOW_BATCH_SIZE)
    )
    window_tags = np.concatenate(
        [predict(np.ascontiguousarray(windows[batch].T)).T for batch in batches]
    )
    _reconcile_overlaps(window_tags, np.flatnonzero(window_positions))
    tags = np.empty(len(characters), np.uint8)
    sliding_window_view(tags, WINDOW_SIZE, writeable=True)[window_starts] = window_tags

    spans: list[list[Span]] = [[] for _ in texts]
    for row, kind, start, end in _extract_tagged_spans(tags, text_starts):
        if start < len(texts[row]):
            spans[row].append(
                Span(list(ENTITY_DETECTORS)[kind], start, min(end, len(texts[row])))
            )
    return spans


def _reconcile_overlaps(window_tags: np.ndarray, indices: np.ndarray) -> None:
    """Merge, in place, the overlapping tags of each window in `indices` and the preceding window.

    The merged path switches windows where their tags agree, as close to the middle of the overlap as
    possible, so it uses only transitions that the CRF chose. If no tags agree, it switches in the middle.
    """
    left = window_tags[indices - 1, _STRIDE:]
    right = window_tags[indices, :WINDOW_OVERLAP]
    positions = np.arange(WINDOW_OVERLAP)
    switch_points = (
        np.abs(positions - WINDOW_OVERLAP // 2) + WINDOW_OVERLAP * (left != right)
    ).argmin(axis=1)
    window_tags[indices - 1, _STRIDE:] = window_tags[indices, :WINDOW_OVERLAP] = (
        np.where(positions < switch_points[:, None], left, right)
    )


def _extract_tagged_spans(tags: np.ndarray, text_starts: np.ndarray) -> list[list[int]]:
    """Return (text index, kind index, start, end) for each run of same-kind tags. A begin tag starts a new run."""
    positions = np.flatnonzero(tags)
    rows = np.searchsorted(text_starts, positions, side="right") - 1
    kinds, is_inside = np.divmod(tags[positions] - 1, 2)
    run_starts = find_run_starts(
        rows, kinds, positions - np.arange(len(positions)), np.cumsum(is_inside == 0)
    )
    starts = positions[run_starts] - text_starts[rows[run_starts]]
    ends = starts + np.diff(run_starts, append=len(positions))
    return np.column_stack([rows[run_starts], kinds[run_starts], starts, ends]).tolist()
