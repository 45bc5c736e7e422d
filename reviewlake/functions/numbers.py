"""Exact arithmetic on ratings and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

RATING_SUM_TYPE = "decimal(20,1)"


def mean_rating_from_totals(total: Column, count: Column) -> Column:
    """Return `total / count` rounded half away from zero to two decimal places, or null if there are no ratings.

    `avg` would first round a decimal mean to five places, and that double rounding turns 3.124996 into 3.13.
    """
    mean = try_divide(total.cast(RATING_SUM_TYPE), count.cast("decimal(18,0)"))
    return F.round(mean, 2).cast("decimal(5,2)")


def average_rating(rating_col: str) -> Column:
    """Aggregate a rating column to its mean using `mean_rating_from_totals`."""
    return mean_rating_from_totals(F.sum(rating_col), F.count(rating_col))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two TIMESTAMP_NTZ values, regardless of the session time zone."""
    return (end - start).cast("decimal(20,6)")
