"""Bitmap prefilters that avoid shuffling rows that cannot match a join.

Join keys are hashed into a fixed-size bitmap. Like a Bloom filter, it allows false positives but no false
negatives, so the exact step that follows gives the same result. Inputs should be cheap to reread.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from reviewlake.operators.sizes import is_small

# Maximum number of 64-bit words in the bitmap, which bounds the broadcast size regardless of key count.
_WORDS = 2**20


def split_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `keys_df` and rows that definitely do not.

    Rows with the same key go to the same output, and null is treated like any other key value.
    """
    key_hash = xxhash64(*(col(name).try_cast(df.schema[name].dataType) for name in key))
    word_idx = pmod(key_hash, lit(_WORDS))
    bit_idx = shiftrightunsigned(key_hash, 58).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_idx)
    bitmap = keys_df.groupBy(word_idx.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = df.withColumn("_word", word_idx).join(broadcast(bitmap), "_word", "left")
    may_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(may_match).drop("_word", "_bits"), joined.filter(
        ~may_match
    ).drop("_word", "_bits")


def split_by_shared_key_bitmap(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Like `split_by_key_bitmap`, but build the bitmap only from non-null keys present in both inputs.

    Use this when `df` may contain only a few of the distinct keys in `keys_df`.
    """
    return split_by_key_bitmap(
        df, df.select(*key).distinct().join(keys_df, list(key), "semi"), key
    )


def candidates(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Prefilter a large `df` before a join with the distinct keys in `keys_df`, dropping nearly all unmatched rows."""
    return df if is_small(df) else split_by_shared_key_bitmap(df, keys_df, key)[0]
