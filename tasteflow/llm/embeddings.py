"""Embedding validation and double-precision cosine similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.arrays import ArrowColumn, to_matrix
from tasteflow.functions.numbers import is_finite
from tasteflow.llm.rows import long_id, deduplicate_by_id


class ValidVectors(NamedTuple):
    """``n_rows`` finite, non-zero vectors, all of dimension ``width``."""

    rows: DataFrame
    width: int
    n_rows: int


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return the greatest ``embedding`` for each ``vec_id``, dropping rows with a null id."""
    return deduplicate_by_id(
        vectors.select(long_id("vec_id"), "embedding"), "vec_id", "embedding"
    )


def is_valid_embedding() -> Column:
    """Check that ``embedding`` is non-null, non-zero and has only finite values. Relies on Spark sorting NaN last."""
    max_abs = F.greatest(
        F.abs(F.array_max("embedding")), F.abs(F.array_min("embedding"))
    )
    return (
        (max_abs > 0)
        & is_finite(max_abs)
        & ~F.exists("embedding", lambda value: value.isNull())
    )


def filter_valid_vectors(vectors: DataFrame) -> ValidVectors:
    """Keep the valid vectors that have the most common dimension. Ties go to the largest dimension."""
    valid_df = vectors.where(is_valid_embedding())
    width_counts = valid_df.groupBy(F.size("embedding").alias("width")).count()
    width, n_rows = width_counts.orderBy(F.desc("count"), F.desc("width")).first() or (
        1,
        0,
    )
    return ValidVectors(valid_df.where(F.size("embedding") == width), width, n_rows)


def to_unit_vectors(embeddings: ArrowColumn) -> np.ndarray:
    """L2-normalize one or more valid embeddings into matrix rows. Scaling by a power of two first prevents overflow."""
    matrix = to_matrix(embeddings, pc.list_value_length(embeddings[:1])[0].as_py())
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def row_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise cosine similarity of unit vectors.

    Unlike a matrix product, this always gives identical results for identical rows.
    """
    return (left * right).sum(axis=1)
