"""Transformations for movie catalogue entries, titles and genres."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GENRE_SEPARATOR = r"\|"


def get_latest_entries(entries: DataFrame, order_col: str) -> DataFrame:
    """Return each movie's latest ``title`` and ``genres`` by ``order_col``, with its entry count in ``n_lines``."""
    latest = F.max_by(F.struct("title", "genres"), order_col).alias("last")
    return (
        entries.groupBy("movie_id")
        .agg(latest, F.count("*").alias("n_lines"))
        .select("movie_id", "last.*", "n_lines")
    )


def with_titles(
    df: DataFrame, movies: DataFrame, key: str = "movie_id", title: str = "title"
) -> DataFrame:
    """Add a title column right after the movie id column ``key``. Movies not in the catalogue get a null title."""
    insert_index = df.columns.index(key) + 1
    titles = movies.select(F.col("movie_id").alias(key), F.col("title").alias(title))
    return df.join(titles, key, "left").select(
        *df.columns[:insert_index], title, *df.columns[insert_index:]
    )


def filter_to_catalogue(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep rows whose movie is in the catalogue."""
    return df.join(movies, "movie_id", "left_semi")


def parse_genres() -> Column:
    """Parse ``genres`` into an array of distinct, trimmed, lower-case names, which is empty if there are none."""
    names = F.split(F.lower(F.coalesce("genres", F.lit(""))), GENRE_SEPARATOR)
    return F.array_distinct(
        F.array_remove(F.transform(names, lambda name: F.trim(name)), "")
    )


def classify_catalogue_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each incoming entry's ``outcome`` against the existing catalogue: inserted, updated or unchanged."""
    entry = F.struct("title", "genres")
    before = F.col("before")
    outcome = (
        F.when(before.isNull(), "inserted")
        .when(before == entry, "unchanged")
        .otherwise("updated")
    )
    joined = incoming.join(
        existing.select("movie_id", entry.alias("before")), "movie_id", "left"
    )
    return joined.select("movie_id", outcome.alias("outcome"))
