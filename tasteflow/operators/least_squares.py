"""A single ridge regression step as a Spark aggregation, fitting one side's vectors with the other side's held fixed.

Spark partially aggregates the moments described in :mod:`tasteflow.functions.regression` before the shuffle, so even a
movie with a billion ratings causes no reducer skew. NumPy is only used to solve the small linear systems.
"""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.arrays import to_list_array, to_matrix
from tasteflow.functions.regression import Ridge
from tasteflow.functions.vectors import component_exprs, array_from_exprs
from tasteflow.operators.lookups import join_lookup_tables


def _upper_triangle_indices(rank: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(rank), 2))


def gram_matrix(vectors: DataFrame, rank: int, weight: str = "1") -> np.ndarray:
    """Return the weighted sum of the outer product of each ``features`` vector with itself."""
    sums = array_from_exprs(
        f"sum({weight} * value * {component})"
        for component in component_exprs("features", rank)
    )
    rows = dict(
        vectors.select("*", F.posexplode("features").alias("row", "value"))
        .groupBy("row")
        .agg(sums)
        .collect()
    )
    return np.array([rows.get(row, np.zeros(rank)) for row in range(rank)])


def moments(ridge: Ridge, fixed_vectors: DataFrame) -> Column:
    """Build the ``moments`` aggregate for :func:`ratings.pair_totals` joined to ``features`` from ``fixed_vectors``."""
    y = component_exprs("features", ridge.rank)
    products = [f"total * {value}" for value in y] + [
        f"n * {y[i]} * {y[j]}" for i, j in _upper_triangle_indices(ridge.rank)
    ]
    sums = [f"sum({term})" for term in ["double(n)", *products]]
    if ridge.background:
        background = ridge.background_moments(gram_matrix(fixed_vectors, ridge.rank))
        sums = [f"{sum_expr} + {value}D" for sum_expr, value in zip(sums, background)]
    return array_from_exprs(sums).alias("moments")


def regularize_towards(
    ridge: Ridge, moments_col: str, prior_col: str, weight: float
) -> Column:
    """Adjust the moments to penalize a solution by ``weight`` times its squared distance from ``prior_col``."""
    n, *values = component_exprs(moments_col, ridge.n_moments)
    rhs = [
        f"{value} + {weight}D * {x}"
        for value, x in zip(values, component_exprs(prior_col, ridge.rank))
    ]
    gram_entries = zip(_upper_triangle_indices(ridge.rank), values[ridge.rank :])
    return array_from_exprs(
        [
            n,
            *rhs,
            *(
                f"{value} + {weight}D" if i == j else value
                for (i, j), value in gram_entries
            ),
        ]
    )


def single_pair_moments(ridge: Ridge, moments_col: str) -> Column:
    """Return the moments as if all ratings were zero except those of the current row's user-movie pair."""
    n, *values = component_exprs(moments_col, ridge.n_moments)
    return array_from_exprs(
        [
            n,
            *(f"total * {y}" for y in component_exprs("features", ridge.rank)),
            *values[ridge.rank :],
        ]
    )


def solve(ridge: Ridge, moments_col: Column | str = "moments") -> Column:
    """Solve the normal equations defined by ``moments_col`` and return the solution as ``features``."""

    @F.arrow_udf("array<double>")
    def solve_normal_equations(packed_moments: pa.Array) -> pa.Array:
        return to_list_array(ridge.solve(to_matrix(packed_moments, ridge.n_moments)))

    return solve_normal_equations(moments_col).alias("features")


def fit_users(ridge: Ridge, totals: DataFrame, movie_vectors: DataFrame) -> DataFrame:
    """Fit each user's ``features`` from their :func:`ratings.pair_totals` and fixed movie vectors.

    Pairs without a movie vector are dropped. ``n_pairs`` and ``n_ratings`` count the data used in each fit.
    """
    # Shuffle rows rather than moments: they are narrower, and each user has at most one row per known movie.
    return (
        join_lookup_tables(
            totals, movie_id=movie_vectors.select("movie_id", "features")
        )
        .repartition("user_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum("n").alias("n_ratings"),
            moments(ridge, movie_vectors),
        )
        .select("user_id", "n_pairs", "n_ratings", solve(ridge))
    )
