"""Arithmetic on fixed-length vector columns.

Expressions are unrolled per component so that Spark can use whole-stage code generation. The higher-order functions
``aggregate`` and ``zip_with`` would be interpreted row by row.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tasteflow.functions.numbers import is_finite


def component_exprs(vector_col: str, rank: int) -> list[str]:
    """Return a SQL expression for each component of a vector column, cast to double."""
    return [f"double(get({vector_col}, {index}))" for index in range(rank)]


def array_from_exprs(exprs: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return F.expr(f"array({', '.join(exprs)})")


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product, summed in component order, or null if either vector is null."""
    return F.expr(
        " + ".join(
            f"{a} * {b}"
            for a, b in zip(component_exprs(left, rank), component_exprs(right, rank))
        )
    )


def distance(left: str, right: str, rank: int) -> Column:
    """Return the Euclidean distance between two vector columns."""
    squared_diffs = (
        f"pow({a} - {b}, 2)"
        for a, b in zip(component_exprs(left, rank), component_exprs(right, rank))
    )
    return F.sqrt(F.expr(" + ".join(squared_diffs)))


def mean_vector(vector_col: str, rank: int) -> Column:
    """Aggregate a group's vectors to their element-wise mean."""
    return array_from_exprs(
        f"avg({component})" for component in component_exprs(vector_col, rank)
    )


def is_valid_vector(vector_col: str, rank: int) -> Column:
    """Check that a vector has exactly ``rank`` components, all finite."""
    return (F.size(vector_col) == rank) & is_finite(
        F.expr(" + ".join(component_exprs(vector_col, rank)))
    )
