"""Jobs that publish trained models and recommendations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.model import AlsSettings
from tasteflow.operators.catalogue import with_titles
from tasteflow.operators.popularity import rating_counts
from tasteflow.operators.recommend import recommend
from tasteflow.operators.reports import union_users_and_movies, union_all
from tasteflow.operators.training import train_model, train_models
from tasteflow.sources.storage import join_path, write_table
from tasteflow.sources.text import LF, read_lines, write_lines

# Recommendation line format: "<user_id>\t<place>\t<title>: <score>". A missing title is written as 'null'.
FIELD_END = "\t"
TITLE_END = ": "
NO_TITLE = "null"


def publish_models(
    ratings: DataFrame, settings_by_name: Mapping[str, AlsSettings], output: str
) -> DataFrame:
    """Train each model, save it to ``models/<name>``, and return all reloaded factor vectors with ``n_ratings``."""
    paths = [join_path(output, "models", name) for name in settings_by_name]
    vectors = union_all(
        union_users_and_movies(model.users, model.movies).withColumn(
            "model", F.lit(name)
        )
        for name, model in zip(
            settings_by_name,
            train_models(ratings, list(settings_by_name.values()), paths),
        )
    )
    counts = union_users_and_movies(
        rating_counts(ratings, "user_id"), rating_counts(ratings, "movie_id")
    )
    return vectors.join(counts, ["side", "entity_id"]).select(
        "model", "side", "entity_id", "n_ratings", "features"
    )


def publish_recommendations(
    ratings: DataFrame, movies: DataFrame, settings: AlsSettings, output: str
) -> DataFrame:
    """Train on all ratings, save the ``model``, then write and return the ``recommendations`` for every user."""
    model = train_model(ratings, settings, save_to=join_path(output, "model"))
    return write_table(
        with_titles(recommend(model, movies, ratings), movies),
        join_path(output, "recommendations"),
    )


def export_lines(recommendations: DataFrame, output: str) -> None:
    """Write recommendations with titles as text files in ``recommendation_lines``, grouped by user in rank order."""
    title = F.translate(F.coalesce("title", F.lit(NO_TITLE)), "\r\n", "  ")
    user_id, rank, score = (
        F.col(name).cast("string") for name in ("user_id", "place", "score")
    )
    line = F.concat_ws(
        FIELD_END, user_id, rank, F.concat(title, F.lit(TITLE_END), score)
    )
    sorted_df = recommendations.repartition("user_id").sortWithinPartitions(
        "user_id", "place"
    )
    write_lines(
        sorted_df.select(line.alias("line_text")),
        join_path(output, "recommendation_lines"),
    )


def read_recommendation_lines(spark: SparkSession, output: str) -> DataFrame:
    """Parse the files written by :func:`export_lines`. Titles may contain tabs and colons."""
    fields = F.split("line_text", FIELD_END, limit=3)
    score = F.substring_index(fields[2], TITLE_END, -1)
    return read_lines(spark, join_path(output, "recommendation_lines"), LF).select(
        fields[0].cast("bigint").alias("user_id"),
        fields[1].cast("int").alias("place"),
        F.left(fields[2], F.length(fields[2]) - F.length(score) - len(TITLE_END)).alias(
            "title"
        ),
        score.cast("double").alias("score"),
    )
