"""Prompts and chat requests as native expressions, so that rendering them never leaves the JVM."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, struct


def render_template(template: str, values: DataFrame | Mapping[str, Column]) -> Column:
    """Fill each `{name}` in `template` with the column of that name, in any letter case.

    Null reads `None`, decimals keep their scale, and braces inside the values stay as they are.
    A placeholder without a column is refused before any job runs.
    """
    if isinstance(values, DataFrame):
        values = {name: name for name in values.columns}
    columns = {name.lower(): value for name, value in values.items()}
    pieces = []
    for literal, name, format_spec, conversion in Formatter().parse(template):
        if literal:
            pieces.append(lit(literal))
        if name is None:
            continue
        if format_spec or conversion:
            raise ValueError(
                f"The placeholder {{{name}}} has a format; format the column instead."
            )
        if name.lower() not in columns:
            raise ValueError(
                f"No column for the placeholder {{{name}}}; there are {sorted(columns)}."
            )
        value = columns[name.lower()]
        column = col(value) if isinstance(value, str) else value
        pieces.append(coalesce(column.cast("string"), lit("None")))
    return concat(*pieces)


def build_chat_message(role: str, content: Column) -> Column:
    """Build one chat message."""
    return struct(lit(role).alias("role"), content.alias("content"))


def build_chat_request(messages: Column, **settings: float) -> Column:
    """Build the body of a chat completion call from its messages and settings such as `max_tokens`."""
    return struct(
        messages.alias("messages"),
        *(lit(value).alias(name) for name, value in settings.items()),
    )
