"""Strict parsing of raw JSON response bodies from model and search services.

The entire body must be valid JSON, and each field must have the expected JSON type.
`from_json` is too permissive: it returns partial results for a truncated body and coerces 5 to "5".
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    forall,
    lit,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

_END_SENTINEL = "end of body"


def parse_json_body(body: Column | str) -> Column:
    """Parse text into a variant, returning null unless the text is exactly one JSON value."""
    # The parser ignores trailing content. Wrap the body in an array, where trailing content displaces the sentinel.
    wrapped = array(
        try_parse_json(concat(lit("["), body, lit(f', "{_END_SENTINEL}"]')))
    )

    def unwrap(wrapper: Column) -> Column:
        return when(
            try_variant_get(wrapper, "$[1]", "string") == _END_SENTINEL,
            try_variant_get(wrapper, "$[0]", "variant"),
        )

    return transform(wrapped, unwrap)[0]


def _get_typed_field(
    document: Column | str, path: str, json_types: str, result_type: str
) -> Column:
    json_type = schema_of_variant(try_variant_get(document, path, "variant"))
    return when(
        json_type.rlike(f"^({json_types})"),
        try_variant_get(document, path, result_type),
    )


def get_json_string(document: Column | str, path: str) -> Column:
    """Return the JSON string at `path`, or null if it is missing or has another type."""
    return _get_typed_field(document, path, "STRING", "string")


def get_json_integer(document: Column | str, path: str) -> Column:
    """Return the JSON integer at `path`, or null if it is missing or has another type."""
    return _get_typed_field(document, path, "BIGINT", "bigint")


def get_json_number(document: Column | str, path: str) -> Column:
    """Return the JSON number at `path`, or null if it is missing or has another type."""
    return _get_typed_field(document, path, "BIGINT|DECIMAL|DOUBLE", "double")


def parse_search_hits(body: Column | str) -> Column:
    """Parse a search response into (id, score) hits, best first. A malformed response yields an empty array."""
    entries = try_variant_get(
        parse_json_body(body), "$.result.data_array", "array<variant>"
    )

    def parse_hit(entry: Column) -> Column:
        is_pair = try_variant_get(entry, "$[2]", "variant").isNull()
        return struct(
            when(is_pair, get_json_string(entry, "$[0]")).alias("id"),
            get_json_number(entry, "$[1]").alias("score"),
        )

    def all_hits_valid(hits: Column) -> Column:
        return forall(
            hits, lambda hit: hit["id"].isNotNull() & hit["score"].isNotNull()
        )

    return flatten(F.filter(array(transform(entries, parse_hit)), all_hits_valid))
