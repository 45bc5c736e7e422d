"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import os
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
import tiktoken
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, lit

from reviewlake.llm import queries
from reviewlake.llm.tokens.bpe import decode, encode
from reviewlake.llm.tokens.merges import (
    MAX_FOLD_BYTES,
    to_byte_tokens,
    fold_merges,
    merge_by_heap,
)
from reviewlake.llm.tokens.splitting import split_words
from reviewlake.llm.tokens.vocabulary import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    read_texts_by_id,
)
from tests.support import physical_plan, records, collect_sorted_tuples


def make_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_job_matches_tiktoken(spark, corpus_dir):
    tokenizer = make_tiktoken_encoding(Vocabulary.load())
    encoded = [
        (doc_id, text, tokenizer.encode_ordinary(text))
        for doc_id, text in read_texts_by_id(corpus_dir).items()
    ]
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, corpus_dir)) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize(
    ("file", "common_words"), [("byte_bpe_50k", 0), ("byte_bpe_multi_50k", 50)]
)
def test_arbitrary_text_matches_tiktoken_regardless_of_common_words(
    spark, file, common_words
):
    vocabulary = Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/{file}.tiktoken")
    rng = random.Random(1)
    alphabet = "aaeeths  \n\t\r\x0b\x1c\x85\xa0 　﻿''09½٣.,!éßжя漢字😀́\x00"
    texts = EDGE_CASE_TEXTS * 2 + [
        "".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(300)
    ]
    texts += [
        f"a{recent_unicode_char}'s 1{recent_unicode_char}'ll"
        for recent_unicode_char in "\u0558\u088f\U00011de0\U000323b0"
    ]
    docs_df = make_documents(spark, [(None, text) for text in texts])
    encoded_df = encode(docs_df, vocabulary, common_words=common_words)
    # Match operator names only: the plan also prints the vocabulary, which contains "Exchange" as a token.
    assert not re.search(
        r"^\(\d+\) \w*Exchange", physical_plan(encoded_df), re.MULTILINE
    )

    rows = records(
        encoded_df.withColumn("decoded", decode(col("token_ids"), vocabulary))
    )
    assert_conflicting_columns_preserved(rows)
    tokenizer = make_tiktoken_encoding(vocabulary)
    assert [row["token_ids"] for row in rows] == [
        tokenizer.encode_ordinary(text or "") for text in texts
    ]
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(kind):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "!".join(characters[start : start + 10_000]) + "!"
        for start in range(0, len(characters), 10_000)
    ]
    # With a byte-only vocabulary, tiktoken returns exactly the bytes that the pattern matches.
    tokenizer = make_tiktoken_encoding(
        Vocabulary({bytes([byte]): byte for byte in range(256)}, kind)
    )
    expected = {
        f"{char}!".encode()
        for text in texts
        for char in bytes(tokenizer.encode_ordinary(text)).decode()
    }
    words = split_words(pa.array(texts), f"{kind}!|(?s:.)").vocabulary.to_pylist()
    assert {word for word in words if word.endswith(b"!")} - {b"!"} == expected


@pytest.mark.parametrize(
    "alphabet", ["a", "acgt", "0123456789", "etaoinshrdlué", "-=.", "漢字の"]
)
def test_heap_merge_matches_tiktoken_on_long_words(alphabet):
    vocabulary = Vocabulary.load()
    word = "".join(random.Random(1).choices(alphabet, k=5001))
    assert merge_by_heap(word.encode(), vocabulary.ranks) == make_tiktoken_encoding(
        vocabulary
    ).encode_ordinary(word)


def test_fold_merges_handles_all_word_lengths_and_breaks_ties_leftmost(spark):
    vocabulary = Vocabulary.load()
    rng = random.Random(1)
    lengths = range(1, MAX_FOLD_BYTES + 1)
    words = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("!", "0", "ab", "etaoinsh")
        for length in lengths
    ]
    words_df = spark.createDataFrame(
        pa.table(
            {"bytes": to_byte_tokens(pa.array(words, pa.binary()), vocabulary.ranks)}
        )
    )
    rows = records(
        words_df.coalesce(1).select(
            fold_merges(array("bytes"), vocabulary.ranks)[0].alias("ids")
        )
    )
    assert [row["ids"] for row in rows] == make_tiktoken_encoding(
        vocabulary
    ).encode_ordinary_batch(words)


def test_decode_preserves_partial_utf8_and_rejects_unknown_ids(spark):
    vocabulary = Vocabulary.load()
    partial_utf8 = decode(
        lit([vocabulary.ranks[b"a"], vocabulary.ranks[b"\xf0"]]), vocabulary
    )
    assert spark.range(1).select(partial_utf8).first()[0] == b"a\xf0"
    with pytest.raises(PySparkException, match="not in the vocabulary"):
        spark.range(1).select(decode(lit([1, 10**6]), vocabulary)).collect()


def test_heap_merge_peak_memory_is_bounded_per_input_byte():
    ranks = Vocabulary.load().ranks
    word = bytes(random.Random(1).choices(b"acgt", k=50_000))
    tracemalloc.start()
    try:
        merge_by_heap(word, ranks)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 80 * len(word)


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
