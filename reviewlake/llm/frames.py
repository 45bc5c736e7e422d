"""Column helpers shared by all corpus operators."""

import json
from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# ASCII whitespace. A word is a run of any other characters.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_COL = "row"


def column(name: str) -> Column:
    """Return the column with this exact name, even if the name contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def word_count(name: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return regexp_count(text_or_empty(name), lit(WORD_PATTERN)).cast("long")


def row_key(id_col: str, text_col: str) -> Column:
    """Return a compact document join key that handles null ids and ids shared by several texts."""
    return struct(
        column(id_col).alias("id"), xxhash64(text_or_empty(text_col)).alias("text_hash")
    )


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a large nested literal. `F.lit` would need a JVM call and a plan node for each element."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once and appears once in the plan, however often `body` references it."""
    # Aggregating an empty array binds the initial value without copying the result, as `transform` would.
    return aggregate(array().cast("array<int>"), value, lambda acc, _: acc, body)


def pack_columns(
    df: DataFrame, exclude_cols: Collection[str] = (), **working_cols: Column
) -> DataFrame:
    """Nest the input columns in the `row` struct to avoid name collisions with `working_cols`."""
    row_struct = struct(
        *(column(name) for name in df.columns if name not in exclude_cols)
    )
    return df.select(
        row_struct.alias(ROW_COL),
        *(value.alias(name) for name, value in working_cols.items()),
    )


def unpack_columns(df: DataFrame, /, **result_cols: Column) -> DataFrame:
    """Reverse `pack_columns` and add `result_cols`, overwriting input columns of the same names."""
    # Compute the results before unpacking, or Spark could resolve their references to the caller's columns.
    packed = df.select(
        ROW_COL,
        struct(*(value.alias(name) for name, value in result_cols.items())).alias(
            "results"
        ),
    )
    fields = (
        (parent.name, name)
        for parent in packed.schema
        for name in parent.dataType.names
    )
    return packed.select(
        *{
            name.lower(): col(parent).getField(name).alias(name)
            for parent, name in fields
        }.values()
    )


def sample_by_hash(df: DataFrame, key: Column, sample_size: int) -> DataFrame:
    """Sample approximately `sample_size` rows by hashing `key`. The sample is independent of partitioning."""
    return df.filter(hash_to_unit_interval(key) < sample_size / max(df.count(), 1))


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows. Pre-sampling keeps the final sort and limit small for any partition count."""
    return (
        sample_by_hash(df, key, 2 * max_rows + 64)
        .orderBy(hash_to_unit_interval(key))
        .limit(max_rows)
    )


def hash_to_unit_interval(key: Column) -> Column:
    """Hash `key` to a deterministic value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit("lot"), key), 11) / 2**53
