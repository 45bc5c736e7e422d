"""Apply deduplication results to the original documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reviewlake.llm.frames import pack_columns, row_key, unpack_columns
from reviewlake.operators.ordered import top_n_per_key


def deduplicate_survivors(
    docs: DataFrame, survivor_keys: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Keep one row for each document whose `row_key` appears in the `key` column of `survivor_keys`.

    Duplicates are reduced before the shuffle, which the join then reuses.
    """
    # A materialized key has nullable fields, and a cast in the join would trigger a second shuffle.
    key = row_key(id_col, text_col).cast(survivor_keys.schema["key"].dataType)
    deduplicated = top_n_per_key(
        pack_columns(docs, key=key), ["key"], [col("key.text_hash")], 1
    )
    return unpack_columns(deduplicated.join(survivor_keys, "key", "semi"))
