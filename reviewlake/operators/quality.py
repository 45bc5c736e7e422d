"""Named data quality constraints for filtering invalid rows and reporting violations."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from reviewlake.functions.lists import true_condition_names


@dataclass(frozen=True)
class Constraint:
    """A SQL condition that each row is expected to meet. A null result counts as a failure."""

    name: str
    condition: str

    def fails(self) -> Column:
        """Return a boolean column that is true for rows that violate this constraint."""
        return ~expr(self.condition).eqNullSafe(True)


def constraint_predicate(constraints: Sequence[Constraint]) -> Column:
    """Return a filter for rows that satisfy all constraints, in a form that supports predicate pushdown."""
    return reduce(and_, (expr(constraint.condition) for constraint in constraints))


def violated_constraints(constraints: Sequence[Constraint]) -> Column:
    """Return an array column with the names of the constraints that each row violates."""
    return true_condition_names(
        {constraint.name: constraint.fails() for constraint in constraints}
    )


def enforce_constraints(df: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Drop the rows that violate any constraint."""
    return df.filter(constraint_predicate(constraints))


def constraint_report(
    df: DataFrame, constraints: Sequence[Constraint], weight: Column | None = None
) -> DataFrame:
    """Count the failed rows per constraint in a single pass. The `all` entry counts rows that fail any constraint.

    Each row counts as `weight` rows, so a join's output can be validated without computing the join.
    """
    weight = lit(1) if weight is None else weight
    failures = {constraint.name: constraint.fails() for constraint in constraints}
    failures["all"] = ~constraint_predicate(constraints).eqNullSafe(True)

    def weighted_count(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, weight)), lit(0))

    counts = [
        struct(
            lit(name).alias("constraint_name"),
            weighted_count(is_violated).alias("failed_rows"),
        )
        for name, is_violated in failures.items()
    ]
    totals = df.agg(
        weighted_count(lit(True)).alias("checked_rows"), array(*counts).alias("counts")
    )
    return totals.select("checked_rows", inline("counts")).select(
        "constraint_name",
        "checked_rows",
        "failed_rows",
        (col("checked_rows") - col("failed_rows")).alias("passed_rows"),
        try_divide("failed_rows", "checked_rows").alias("failed_share"),
    )
