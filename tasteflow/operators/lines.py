"""Count the lines of text that contain given substrings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_NEEDLES = ("a", "b")


def count_lines(
    lines: DataFrame,
    substrings: Sequence[str] = DEFAULT_NEEDLES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_lines`` and one ``n_with_<substring>`` count per substring in a single pass over a table or stream.

    Matching is case-sensitive and by code point. Without ``by`` the result is one row.
    """
    match_counts = [
        F.count_if(F.col("line_text").contains(substr)).alias(f"n_with_{substr}")
        for substr in substrings
    ]
    return lines.groupBy(*by).agg(F.count("*").alias("n_lines"), *match_counts)
