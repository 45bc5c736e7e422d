"""Array expressions whose element order is deterministic across shuffles."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    collect_list,
    lit,
    named_struct,
    sort_array,
    when,
)


def collect_ordered_list(value: Column | str, position: Column | str) -> Column:
    """Collect a group's values, including nulls, into an array sorted by ascending `position`."""
    entries = collect_list(named_struct(lit("position"), position, lit("value"), value))
    return sort_array(entries).getField("value")


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def coalesce_to_empty_array(values: Column | str) -> Column:
    """Replace a null array with an empty one."""
    return coalesce(values, array())
