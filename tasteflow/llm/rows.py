"""Shared helpers for preparing the operators' input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteflow.operators.broadcasts import broadcast_if_small


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def long_id(id_col: str) -> Column:
    """Cast an id column of any integer type to bigint."""
    return F.col(id_col).cast("bigint").alias(id_col)


def deduplicate_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Drop rows with a null id and keep one row per id, choosing the greatest ``content_col`` value.

    The ids are checked for duplicates first, to avoid shuffling the content when they are already unique.
    """
    df = df.where(F.isnotnull(id_col))
    if (
        df.groupBy(id_col).agg(F.count("*").alias("n_rows")).where("n_rows > 1").count()
        == 0
    ):
        return df
    return (
        df.groupBy(id_col)
        .agg(F.max_by(F.struct("*"), F.struct(content_col)).alias("row"))
        .select("row.*")
    )


def with_broadcast_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast join hint to a materialized numeric DataFrame if it is small enough. Triggers a row count."""
    return broadcast_if_small(df, df.count() * len(df.columns))
