"""Column expressions for tokenizing and normalizing text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    java_method,
    lit,
    lower,
    regexp_extract_all,
)

WORD_PATTERN = r"[\p{L}\p{N}]+"


def words(text: Column | str) -> Column:
    """Split text into runs of Unicode letters and digits, preserving case."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def tokenize_lowercase(text: Column | str) -> Column:
    """Split text into lowercase words."""
    return words(lower(text))


def normalize_text(text: Column | str) -> Column:
    """Normalize text to lowercase Unicode NFC, keeping only letters and digits. Null becomes an empty string."""
    # Spark has no function for Unicode NFC, but it ships the ICU library.
    normalizer = lit("com.ibm.icu.text.Normalizer")
    non_null_text = coalesce(text, lit(""))
    composed = java_method(normalizer, lit("compose"), non_null_text, lit(False))
    return array_join(tokenize_lowercase(composed), "")
