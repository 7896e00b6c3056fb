"""Parsers for ``::``-delimited lines and user-entered replies.

The parsers never drop rows. They add typed columns and a ``reason``, which is null for a well-formed row and otherwise
names its first validation error, so that callers can load, quarantine or reject rows in the same pass.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.numbers import is_finite, parse_decimal, parse_integer

SEPARATOR = "::"
RATING_FIELDS = ["user_id", "movie_id", "rating", "ts"]


def _with_fields(
    lines: DataFrame, parse_fields: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Split ``line_text`` into fields and add the columns returned by ``parse_fields``."""
    parsed_struct = F.struct(
        *[column.alias(name) for name, column in parse_fields(F.col("fields")).items()]
    )
    # inline() blocks predicate pushdown. Without it, every filter on a field would split and parse the line again.
    return lines.withColumn("fields", F.split("line_text", SEPARATOR)).select(
        *lines.columns, F.inline(F.array(parsed_struct))
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``user::movie::rating::timestamp``: two 32-bit ids, a finite decimal and a 64-bit integer.

    Further fields are ignored, and neither stars nor clocks get a range check.
    """
    parsed = _with_fields(
        lines,
        lambda fields: {
            "n_fields": F.size(fields),
            "user_id": parse_integer(F.get(fields, 0)),
            "movie_id": parse_integer(F.get(fields, 1)),
            "rating": parse_decimal(F.get(fields, 2)),
            "ts": parse_integer(F.get(fields, 3), must_fit="bigint"),
        },
    )
    reason = (
        F.when(F.col("n_fields") < len(RATING_FIELDS), "too_few_fields")
        .when(F.isnull("user_id"), "bad_user")
        .when(F.isnull("movie_id"), "bad_movie")
        .when(F.isnull("rating") | ~is_finite("rating"), "bad_rating")
        .when(F.isnull("ts"), "bad_ts")
    )
    return parsed.withColumn("reason", reason).drop("n_fields")


def parse_catalogue_lines(lines: DataFrame) -> DataFrame:
    """Parse ``id::title[::genres]``, requiring a 32-bit id and another non-empty field. Text is kept verbatim."""
    parsed = _with_fields(
        lines,
        lambda fields: {
            "movie_id": parse_integer(F.get(fields, 0)),
            "title": F.get(fields, 1),
            "genres": F.nullif(F.get(fields, 2), F.lit("")),
            "n_filled": F.size(F.array_remove(fields, "")),
        },
    )
    reason = F.when(F.isnull("movie_id"), "bad_movie").when(
        F.col("n_filled") < 2, "too_few_fields"
    )
    return parsed.withColumn("reason", reason).drop("n_filled")


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse ``score_text`` into a ``rating`` if it is a 32-bit integer. No range check or trimming is applied."""
    text = F.col("score_text")
    reason = F.when(text.isNull() | (text == ""), "blank").when(
        F.isnull("rating"), "not_integer"
    )
    return replies.withColumn("rating", parse_integer(text).cast("double")).withColumn(
        "reason", reason
    )


def filter_well_formed(parsed: DataFrame) -> DataFrame:
    """Return the rows that parsed without errors."""
    return parsed.where(F.isnull("reason")).drop("reason")


def filter_malformed(parsed: DataFrame, *columns: str) -> DataFrame:
    """Return the malformed rows with the given raw columns and their ``reason``."""
    return parsed.where(F.isnotnull("reason")).select(*columns, "reason")


def replies_to_ratings(replies: DataFrame) -> DataFrame:
    """Convert valid integer replies to ``user_id``, ``movie_id`` and ``rating`` rows."""
    return filter_well_formed(parse_replies(replies)).select(
        "user_id", "movie_id", "rating"
    )
