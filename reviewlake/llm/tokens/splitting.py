"""Pre-tokenization: split texts into words using a tokenizer's regex pattern."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from reviewlake.llm.batches import TokenizedTexts

_SPACE = ord(" ")

# Letters and digits added after Unicode 16. tiktoken follows Unicode 16, so it treats them as symbols.
_POST_UNICODE_16_PATTERN = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
_PLACEHOLDER_BY_BYTE_LENGTH = {len(symbol.encode()): symbol for symbol in "§€𝄞"}


def split_words(texts: pa.Array, pattern: str) -> TokenizedTexts:
    """Return the matches of `pattern` in each text, as binary words.

    A space after a visible character is always a word boundary. Texts are first split there with vectorized
    operations, so the much slower regex processes each distinct chunk only once. Letters and digits
    are classified according to Unicode 16.
    """
    data, text_offsets = _strings_to_buffers(texts)
    is_boundary = _find_safe_word_boundaries(data)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = _strings_from_buffers(data, chunk_offsets).dictionary_encode()

    first_match_indices, matches = _find_matches(chunks.dictionary, pattern)
    encoded = matches.dictionary_encode()
    codes = pa.LargeListArray.from_arrays(first_match_indices, encoded.indices).take(
        chunks.indices
    )
    word_counts = np.diff(
        codes.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets)]
    )
    return TokenizedTexts(
        encoded.dictionary,
        codes.values.to_numpy(),
        np.arange(len(texts)).repeat(word_counts),
        len(texts),
    )


def _find_matches(chunks: pa.Array, pattern: str) -> tuple[np.ndarray, pa.Array]:
    """Return the index of each chunk's first match, and all matches.

    Adjacent chunks separated by a safe word boundary are searched in a single regex call.
    """
    data, offsets = _strings_to_buffers(chunks)
    segments = _mask_post_unicode_16_chars(
        _strings_from_buffers(data, offsets[~_find_safe_word_boundaries(data)[offsets]])
    )
    find_all = regex.compile(pattern).findall
    matches = pa.array(
        [
            match
            for segment in segments
            for match in find_all(segment, concurrent=False)
        ],
        pa.binary(),
    )
    match_offsets = np.append(
        0, np.cumsum(pc.binary_length(matches).to_numpy(), dtype=np.int64)
    )
    if match_offsets[-1] != len(data):
        raise ValueError("The split pattern must match every character of a text.")
    return np.searchsorted(
        match_offsets[1:], offsets, side="right"
    ), _strings_from_buffers(data, match_offsets).cast(pa.binary())


def _mask_post_unicode_16_chars(texts: pa.Array) -> Iterator[str]:
    """Replace each post-Unicode 16 letter or digit with a symbol of the same byte length, preserving offsets."""

    def get_placeholder(match: regex.Match) -> str:
        return _PLACEHOLDER_BY_BYTE_LENGTH[len(match[0].encode())]

    needs_masking = pc.match_substring_regex(
        texts, _POST_UNICODE_16_PATTERN
    ).to_pylist()
    for text, is_affected in zip(texts.to_pylist(), needs_masking, strict=True):
        yield (
            regex.sub(_POST_UNICODE_16_PATTERN, get_placeholder, text)
            if is_affected
            else text
        )


def _find_safe_word_boundaries(data: pa.Buffer) -> np.ndarray:
    # As signed integers, no byte of any whitespace character is greater than the ASCII space.
    signed_bytes = np.frombuffer(data, np.int8)
    is_boundary = np.zeros(len(signed_bytes) + 1, bool)
    is_boundary[1:-1] = (signed_bytes[1:] == _SPACE) & (signed_bytes[:-1] > _SPACE)
    return is_boundary


def _strings_to_buffers(strings: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the data buffer and offsets of a string array; the inverse of `_strings_from_buffers`."""
    strings = strings.cast(pa.large_string())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _strings_from_buffers(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), data
    )
