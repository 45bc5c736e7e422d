"""Document-level text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from reviewlake.llm.batches import TokenizedTexts, map_texts

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3


def text_signals(text_col: str = "text") -> Column:
    """Return a struct of counts, which are all 0 for a null, empty or blank text.

    - `n_words`: words, split on ASCII whitespace. `word_chars`: total code points in those words.
    - `n_symbols`: characters in `#*$%&|<>`. `n_upper_words`: uppercase words.
    - `n_lines`: non-blank lines. `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in a trigram that occurs more than once, including its first occurrence.
    """
    return map_texts(
        text_col,
        _compute_signals,
        f"struct<{', '.join(f'{name}: long' for name in SIGNALS)}>",
    )


def _compute_signals(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)

    def sum_per_text(vocabulary_values: pa.Array) -> np.ndarray:
        return words.total(np.asarray(vocabulary_values)[words.codes])

    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[
        np.flatnonzero(words.window_counts(_WINDOW_WORDS) > 1)[:, None]
        + np.arange(_WINDOW_WORDS)
    ] = True
    lines_per_text = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    counts = {
        "n_words": words.total(),
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN)
        ),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": words.total(is_repeated),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_upper_words": sum_per_text(pc.utf8_is_upper(words.vocabulary)),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in SIGNALS], SIGNALS
    )
