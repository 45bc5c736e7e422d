"""Column expressions for embedding vectors."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_size,
    col,
    lit,
    rint,
    sqrt,
    transform,
    when,
)

EMBEDDING_COL = "embedding"
HOSTED_DIMENSIONS = 64

# Treat scores equal to nine decimal places as ties, so floating-point error cannot reorder equal vectors.
SCORE_SCALE = 1e9


def is_valid_vector(
    vector: Column | str, dimensions: int = HOSTED_DIMENSIONS
) -> Column:
    """Return whether a vector is nonzero and has exactly `dimensions` elements, all finite."""
    min_value = array_min(vector)
    max_value = array_max(vector)
    # `array_contains` returns null, not false, if the vector has a null element. NaN sorts above infinity.
    is_finite = ~array_contains(vector, lit(-math.inf).cast("float")) & (
        max_value < math.inf
    )
    return (
        (array_size(vector) == dimensions)
        & is_finite
        & ((min_value != 0) | (max_value != 0))
    ).eqNullSafe(True)


def _add_square(total: Column, entry: Column) -> Column:
    return total + entry.cast("double") * entry.cast("double")


def l2_norm(vector: Column | str) -> Column:
    """Return the Euclidean norm in double precision."""
    return sqrt(aggregate(vector, lit(0.0), _add_square))


def l2_normalize(vector: Column | str) -> Column:
    """Scale a vector to unit length, leaving the zero vector unchanged."""

    def scale(sum_of_squares: Column) -> Column:
        return transform(
            vector,
            lambda entry: when(
                sum_of_squares > 0, entry / sqrt(sum_of_squares)
            ).otherwise(0.0),
        )

    return aggregate(vector, lit(0.0), _add_square, scale)


def score_desc_order(score_col: str, tie_breaker: str) -> list[Column]:
    """Return sort expressions for descending score, breaking ties by ascending `tie_breaker`."""
    return [
        rint(col(score_col) * SCORE_SCALE).cast("long").desc(),
        col(tie_breaker).asc(),
    ]
