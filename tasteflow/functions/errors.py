"""Prediction error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def error() -> Column:
    """Return the residual (rating minus predicted score), or null if the row has no score."""
    return F.col("rating") - F.col("score")


def root_mean_square(values: Column) -> Column:
    """Aggregate values to their root mean square. Empty input yields null, since 0 would suggest a perfect fit."""
    return F.sqrt(F.avg(values * values))
