"""Helpers for running NumPy code over size-bounded slices of a text column and tokenizing them into word arrays."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from reviewlake.llm.frames import text_or_empty

_SLICE_BYTES = 2**20
# Added to each row's text size, so slices of empty strings are also bounded.
_ROW_OVERHEAD_BYTES = 64


def map_texts(
    text_col: str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply `func` to a text column in slices of about `slice_bytes`. A slice may exceed that by at most one row.

    Before `func` is called, nulls are replaced with empty strings and invalid UTF-8 with U+FFFD.
    """

    @arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, slice_texts(texts, slice_bytes))
            # Python workers are reused across tasks and would otherwise hold their peak memory in all later stages.
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic, or a filter on its result would make Spark evaluate it twice.
    return map_slices.asNondeterministic()(make_valid_utf8(text_or_empty(text_col)))


def slice_texts(texts: pa.Array, slice_bytes: int) -> list[pa.Array]:
    """Split an array of non-null strings into zero-copy slices of about `slice_bytes`."""
    return [
        texts[row_slice]
        for row_slice in slice_by_size(
            pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, slice_bytes
        )
    ]


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices whose total size, excluding each slice's last item, is at most `limit`."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return [
        slice(start, end)
        for start, end in pairwise([*find_run_starts(slice_ids).tolist(), len(sizes)])
    ]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any column changes value, including index 0."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return np.flatnonzero(is_run_start)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each item's zero-based index within its run. For example, lengths [2, 3] give [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened, dictionary-encoded words of a batch of texts. Word i is `vocabulary[codes[i]]`, from text `rows[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    text_count: int

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).dictionary_encode()
        row_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        return cls(words.dictionary, words.indices.to_numpy(), row_indices, len(texts))

    def total(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-word integer `values` by text, or return each text's word count if `values` is None."""
        return np.bincount(self.rows, values, self.text_count).astype(np.int64)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start indices of all n-grams of `length` words that lie within a single text."""
        end_rows = self.rows[length - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)

    def window_counts(self, length: int) -> np.ndarray:
        """For each word, count how often the `length`-word n-gram starting there occurs in its text (0 if none fits)."""
        starts = self.window_starts(length)
        ngram_ids = self.rows[starts]
        for offset in range(length):
            ngram_ids = pd.factorize(
                ngram_ids * len(self.vocabulary) + self.codes[starts + offset]
            )[0]
        counts = np.zeros(len(self.codes), np.int64)
        counts[starts] = np.bincount(ngram_ids)[ngram_ids]
        return counts
