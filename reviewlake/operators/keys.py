"""Primary key validation and key-based lookups. Spark does not enforce primary keys itself."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, col, isnull, lit

from reviewlake.operators.skew import skew_join


class PrimaryKeyError(ValueError):
    """Raised when a table has a null or duplicate primary key."""


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the null or duplicate key values with their row `count`."""
    has_null = array_contains(array(*(isnull(name) for name in key)), True)
    return df.groupBy(*key).count().filter((col("count") > 1) | has_null)


def validate_primary_key(df: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Raise `PrimaryKeyError` with example violations unless `key` is unique and non-null."""
    examples = [row.asDict() for row in find_key_violations(df, key).take(3)]
    if examples:
        raise PrimaryKeyError(
            f"{list(key)} is not a key of {table_name}, for example: {examples}"
        )


def lookup_by_key(df: DataFrame, lookup_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left join `df` to `lookup_df` on `key` and add an `is_found` flag.

    Raises `PrimaryKeyError` if `lookup_df` has null or duplicate keys, which could drop or duplicate rows.
    """
    validate_primary_key(lookup_df, key, "the lookup table")
    joined = skew_join(df, lookup_df.withColumn("is_found", lit(True)), key, "left")
    value_cols = [name for name in lookup_df.columns if name not in key]
    return joined.select(
        *df.columns, col("is_found").isNotNull().alias("is_found"), *value_cols
    )
