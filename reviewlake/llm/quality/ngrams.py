"""Hashed n-gram indicator features for the quality classifier.

Each text yields three feature groups: n-grams of words, of word shapes, and of phrase repetition counts
within the text. Word n-grams alone would miss low-quality text made of ordinary words, such as one
sentence repeated fifty times.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reviewlake.llm.batches import TokenizedTexts, find_run_starts

# Each feature group hashes its n-grams into a separate index range.
_FEATURE_GROUP_BITS = 18
_MAX_NGRAM_SIZES = (2, 3, 3)
FEATURE_COUNT = len(_MAX_NGRAM_SIZES) << _FEATURE_GROUP_BITS

_PHRASE_WORDS = 4
_MANY_REPEATS = 8
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class IndicatorMatrix(NamedTuple):
    """A sparse matrix in COO format: text `rows[i]` has n-gram `features[i]` with value `values[i]`."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


def extract_ngram_indicators(texts: pa.Array) -> IndicatorMatrix:
    """Return each full text's n-gram indicators. Each feature group has unit L2 norm, regardless of text length."""
    words = TokenizedTexts.of(texts)
    token_groups = (
        _hash_texts(pc.utf8_lower(words.vocabulary))[words.codes],
        _hash_word_shapes(words.vocabulary)[words.codes],
        pd.util.hash_array(
            np.minimum(words.window_counts(_PHRASE_WORDS), _MANY_REPEATS) + 1
        ),
    )
    parts = []
    for group_index, (tokens, max_ngram_size) in enumerate(
        zip(token_groups, _MAX_NGRAM_SIZES, strict=True)
    ):
        rows, features = _distinct_ngrams(words, tokens, max_ngram_size)
        parts.append((rows, features + (group_index << _FEATURE_GROUP_BITS)))
    rows, features = map(np.concatenate, zip(*parts, strict=True))
    return IndicatorMatrix(rows, features, normalized_indicator_values(features, rows))


def normalized_indicator_values(
    features: np.ndarray, rows: np.ndarray | int = 0
) -> np.ndarray:
    """Return indicator values that are L2-normalized per text and feature group."""
    group_ids = rows * len(_MAX_NGRAM_SIZES) + (features >> _FEATURE_GROUP_BITS)
    return 1 / np.sqrt(np.bincount(group_ids).astype(np.float32))[group_ids]


def _distinct_ngrams(
    words: TokenizedTexts, tokens: np.ndarray, max_ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    key_arrays = []
    ngram_hashes = np.zeros_like(tokens)
    for length in range(1, max_ngram_size + 1):
        ngram_hashes = (ngram_hashes ^ np.roll(tokens, 1 - length)) * _HASH_MULTIPLIER
        starts = words.window_starts(length)
        buckets = (ngram_hashes[starts] >> np.uint64(64 - _FEATURE_GROUP_BITS)).astype(
            np.int64
        )
        key_arrays.append(words.rows[starts] << _FEATURE_GROUP_BITS | buckets)
    packed_keys = np.sort(np.concatenate(key_arrays))
    packed_keys = packed_keys[find_run_starts(packed_keys)]
    return packed_keys >> _FEATURE_GROUP_BITS, packed_keys & (
        2**_FEATURE_GROUP_BITS - 1
    )


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's case, bucketed length, and leading and trailing punctuation."""
    edge_chars = (
        pc.utf8_slice_codeunits(words, 0, 1),
        pc.utf8_slice_codeunits(words, -1),
    )
    punctuation = [
        pc.if_else(pc.utf8_is_alnum(chars), "", chars).dictionary_encode()
        for chars in edge_chars
    ]
    shape_features = [
        _hash_texts(encoded.dictionary)[encoded.indices.to_numpy()]
        for encoded in punctuation
    ]
    shape_features += [
        np.asarray(predicate(words))
        for predicate in (pc.utf8_is_upper, pc.utf8_is_lower, pc.utf8_is_digit)
    ]
    shape_features.append(np.log2(pc.utf8_length(words).to_numpy() + 2))
    shape_hashes = np.ones(len(words), np.uint64)
    for feature in shape_features:
        shape_hashes = (shape_hashes ^ feature.astype(np.uint64)) * _HASH_MULTIPLIER
    return pd.util.hash_array(shape_hashes)


def _hash_texts(texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(texts.cast(pa.large_binary()))),
        np.uint64,
        len(texts),
    )
