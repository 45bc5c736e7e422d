"""Byte-level BPE encoding and decoding, without shuffling texts or tokens.

Merges run as Spark expressions (see `fold_merges`) over distinct words. The corpus's most frequent
words are encoded once and broadcast as a cache. Each task splits its texts into words, looks up the
cached ids, and passes each text's distinct uncached words to the same fold. The choice of cached
words affects only performance, not the result.
"""

import base64
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    flatten,
    get,
    length,
    make_valid_utf8,
    raise_error,
    transform,
    when,
)

from reviewlake.gateway import UNKNOWN_SIZE, get_input_bytes
from reviewlake.llm.batches import (
    TokenizedTexts,
    map_texts,
    find_run_starts,
    slice_texts,
)
from reviewlake.llm.frames import (
    let,
    nested_literal,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from reviewlake.llm.tokens.merges import (
    MAX_FOLD_BYTES,
    to_byte_tokens,
    fold_merges,
    merge_by_heap,
)
from reviewlake.llm.tokens.splitting import split_words
from reviewlake.llm.tokens.vocabulary import Vocabulary
from reviewlake.session import materialize

MAX_COMMON_WORDS = 2**20

# Maximum bytes, and therefore ids, per cached word. This caps the broadcast at 170 MB; 35 MB is typical.
_MAX_COMMON_WORD_BYTES = 32
# Word frequencies are estimated from a sample of roughly this many bytes of input files.
_SAMPLED_BYTES = 80 * 2**20
# Much of the work is done once per distinct word in a slice, so slices are larger than usual.
_SLICE_BYTES = 4 * 2**20

_LAYOUT_SCHEMA = (
    "struct<runs: array<array<int>>, rare: array<array<int>>, order: array<int>>"
)


class _WordCache(NamedTuple):
    """Distinct words and their precomputed token ids."""

    words: pa.Array
    ids: pa.Array


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "token_ids",
    *,
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Add each text's token ids as `ids_col`, replacing any existing column of that name.

    Null and empty texts produce no ids. Special tokens are not recognised and are encoded as ordinary
    text. Rows are encoded independently, including duplicates. At most `common_words` words are broadcast.
    """
    cache = _build_word_cache(docs, vocabulary, text_col, common_words)
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (tuple(cache), vocabulary.ranks)
    )
    pattern = vocabulary.pattern

    def compute_layout(texts: pa.Array) -> pa.Array:
        cache_arrays, ranks = broadcast.value
        words = split_words(texts, pattern)
        return _build_layout(
            words,
            _resolve_known_ids(words.vocabulary, _WordCache(*cache_arrays), ranks),
            ranks,
        )

    packed_df = pack_columns(
        docs, layout=map_texts(text_col, compute_layout, _LAYOUT_SCHEMA, _SLICE_BYTES)
    )
    segments = concat("layout.runs", fold_merges(col("layout.rare"), vocabulary.ranks))
    ordered_segments = let(
        segments, lambda bound: transform("layout.order", lambda index: bound[index])
    )
    return unpack_columns(packed_df, **{ids_col: flatten(ordered_segments)})


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. A null array returns null; a null or unknown id raises an error.

    The result is binary because a slice of a text's ids may end in the middle of a character.
    """
    base64_tokens: list[str | None] = [None] * (max(vocabulary.ranks.values()) + 1)
    for token, rank in vocabulary.ranks.items():
        base64_tokens[rank] = base64.b64encode(token).decode()
    lookup = nested_literal(base64_tokens, "array<binary>")
    unknown_id_error = raise_error("A token id is not in the vocabulary.")
    token_bytes = transform(
        ids, lambda token_id: coalesce(get(lookup, token_id), unknown_id_error)
    )
    # Casts between binary and string are lossless, and only strings can be concatenated in linear time.
    return when(
        ids.isNotNull(), concat_ws("", token_bytes.cast("array<string>")).cast("binary")
    )


def _build_word_cache(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str, max_words: int
) -> _WordCache:
    """Precompute ids for the most frequent words. Vocabulary tokens need no merges, so they are all listed first."""
    input_bytes = get_input_bytes(docs)
    pattern = vocabulary.pattern
    ranks = vocabulary.ranks
    texts_df = docs.select(make_valid_utf8(text_or_empty(text_col)))
    sample_df = (
        texts_df.sample(_SAMPLED_BYTES / input_bytes, seed=1)
        if _SAMPLED_BYTES < input_bytes < UNKNOWN_SIZE
        else texts_df
    )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in slice_texts(batch[0], _SLICE_BYTES):
                words = split_words(text_slice, pattern)
                yield pa.record_batch(
                    {"word": words.vocabulary, "uses": np.bincount(words.codes)}
                )

    counts_df = sample_df.mapInArrow(count_words, "word binary, uses long").filter(
        length("word") <= _MAX_COMMON_WORD_BYTES
    )
    counts_df = counts_df.groupBy("word").agg(F.sum("uses").alias("uses"))
    top_words_df = (
        counts_df.orderBy(desc("uses"), length("word")).limit(max_words).select("word")
    )
    # Materialize to keep shuffles out of the fold's plan: Spark would print the whole rank map again after each one.
    top_words_df = materialize(
        top_words_df.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )
    byte_tokens_udf = arrow_udf(
        lambda words: to_byte_tokens(words, ranks), "array<int>"
    )
    encoded = top_words_df.withColumn("bytes", byte_tokens_udf("word")).select(
        "word", fold_merges(array("bytes"), ranks)[0]
    )
    encoded = encoded.toArrow()
    vocab_arrays = pa.array(list(ranks), pa.binary()), pa.array(
        ([rank] for rank in ranks.values()), pa.list_(pa.int32())
    )
    return _WordCache(
        *(
            pa.concat_arrays([base, *extra.cast(base.type).chunks])
            for base, extra in zip(vocab_arrays, encoded.columns)
        )
    )


def _resolve_known_ids(
    distinct_words: pa.Array, cache: _WordCache, ranks: dict[bytes, int]
) -> pa.Array:
    """Return ids for cached words and words over `MAX_FOLD_BYTES`, and null for those left to `fold_merges`."""
    is_present = pc.is_in(cache.words, distinct_words)
    long_words = distinct_words.filter(
        pc.greater(pc.binary_length(distinct_words), MAX_FOLD_BYTES)
    )
    long_ids = pa.array(
        [merge_by_heap(word, ranks) for word in long_words.to_pylist()], cache.ids.type
    )
    indices = pc.index_in(
        distinct_words, pa.concat_arrays([cache.words.filter(is_present), long_words])
    )
    return pa.concat_arrays([cache.ids.filter(is_present), long_ids]).take(indices)


def _build_layout(
    words: TokenizedTexts, known_ids: pa.Array, ranks: dict[bytes, int]
) -> pa.Array:
    """Build a struct per text with the ids of its `runs` of known words, its distinct `rare` words, and their `order`.

    `order` indexes into the text's runs followed by its rare words.
    """
    codes, rows = words.codes, words.rows
    is_rare = np.asarray(known_ids.is_null())[codes]

    def compute_text_offsets(sorted_rows: np.ndarray) -> np.ndarray:
        return np.searchsorted(sorted_rows, np.arange(words.text_count + 1)).astype(
            np.int32
        )

    segment_starts = find_run_starts(rows, np.where(is_rare, np.arange(len(codes)), -1))
    is_run = ~is_rare[segment_starts]
    run_starts = segment_starts[is_run]
    rare_starts = segment_starts[~is_run]

    ids = known_ids.take(codes)
    runs = pa.ListArray.from_arrays(
        ids.offsets.take(np.append(run_starts, len(codes))), ids.values
    )
    run_offsets = compute_text_offsets(rows[run_starts])

    rare_keys, rare_indices = np.unique(
        rows[rare_starts] << 32 | codes[rare_starts], return_inverse=True
    )
    rare_offsets = compute_text_offsets(rare_keys >> 32)

    order = np.empty(len(segment_starts), np.int32)
    order[is_run] = np.arange(len(run_starts)) - run_offsets[rows[run_starts]]
    order[~is_run] = (
        rare_indices
        - rare_offsets[rows[rare_starts]]
        + np.diff(run_offsets)[rows[rare_starts]]
    )
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(run_offsets, runs),
            pa.ListArray.from_arrays(
                rare_offsets,
                to_byte_tokens(words.vocabulary.take(rare_keys & 0xFFFFFFFF), ranks),
            ),
            pa.ListArray.from_arrays(compute_text_offsets(rows[segment_starts]), order),
        ],
        ["runs", "rare", "order"],
    )
