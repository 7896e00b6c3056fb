"""Model persistence. A saved model consists of user and movie vector tables and a metadata file with its settings."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tasteflow.model import AlsSettings, TrainedModel
from tasteflow.session import run_concurrently
from tasteflow.sources.storage import join_path, read_json, write_json, write_table
from tasteflow.sources.tables import read_table, table_path

DESCRIPTION_FILE = "model.json"


def save_model(model: TrainedModel, path: str) -> TrainedModel:
    """Save a model and return the reloaded copy.

    The vector tables use the same names and schemas as the stored model in a data folder, so they and the metadata file
    can replace it. The metadata is empty while the tables are written, which marks the model as incomplete.
    """
    spark = model.users.sparkSession
    features = F.col("features").cast("array<float>")
    tables = {
        "user_factors": model.users.select("user_id", features),
        "movie_factors": model.movies.select("movie_id", features),
    }
    metadata = {
        "settings": asdict(model.settings),
        "n_ratings": model.n_ratings,
        "mean_rating": model.mean_rating,
    }
    write_json(spark, join_path(path, DESCRIPTION_FILE), {})
    run_concurrently(
        spark,
        [
            partial(write_table, df, table_path(path, name))
            for name, df in tables.items()
        ],
    )
    write_json(spark, join_path(path, DESCRIPTION_FILE), metadata)
    return load_model(spark, path)


def saved_settings(spark: SparkSession, path: str) -> AlsSettings | None:
    """Return the settings of the model at ``path``, or None if its metadata is missing or incomplete."""
    metadata = read_json(spark, join_path(path, DESCRIPTION_FILE))
    return AlsSettings(**metadata["settings"]) if metadata else None


def is_saved_model(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a fully saved model."""
    return bool(read_json(spark, join_path(path, DESCRIPTION_FILE)))


def load_model(spark: SparkSession, path: str) -> TrainedModel:
    """Load a model saved by :func:`save_model`."""
    metadata = read_json(spark, join_path(path, DESCRIPTION_FILE))
    if not metadata:
        raise FileNotFoundError(f"No complete model at {path}")
    settings = AlsSettings(**metadata["settings"])
    users = read_table(spark, path, "user_factors")
    movies = read_table(spark, path, "movie_factors")
    return TrainedModel(
        users,
        movies,
        settings.rank,
        settings,
        metadata["n_ratings"],
        metadata["mean_rating"],
    )
