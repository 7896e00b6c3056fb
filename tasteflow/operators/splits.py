"""Training, validation and test splits, with checks for skew, leakage and cold start."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.splits import HOLDOUT_SPLITS, SPLITS, TRAIN, bucket, is_train
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.operators.ratings import PAIR_KEYS, with_split
from tasteflow.operators.reports import fill_missing_labels
from tasteflow.sources.storage import materialize, materialize_all


def build_splits(
    ratings: DataFrame, personal_ratings: DataFrame, personal_in: Sequence[str] = SPLITS
) -> DataFrame:
    """Assign each rating a ``split_name``, and append each personal rating once to every split in ``personal_in``.

    By default personal ratings are added to all three splits, which makes the held-out error slightly optimistic.
    Pass only ``train`` to exclude them from evaluation.
    """
    columns = ["split_name", *PAIR_KEYS, "rating"]
    personal_by_split = personal_ratings.withColumn(
        "split_name", F.explode(F.lit(list(personal_in)))
    )
    return (
        with_split(ratings)
        .select(*columns, F.lit(False).alias("personal"))
        .unionByName(personal_by_split.select(*columns, F.lit(True).alias("personal")))
    )


def count_splits(splits: DataFrame) -> DataFrame:
    """Count the rows in each of the three splits from :func:`build_splits`, including empty splits."""
    split_counts = splits.groupBy("split_name").agg(
        F.count_if(~F.col("personal")).alias("n_ratings"),
        F.count_if("personal").alias("n_personal"),
        F.count("*").alias("n_rows"),
    )
    return fill_missing_labels(
        split_counts, "split_name", SPLITS, counts=["n_ratings", "n_personal", "n_rows"]
    )


def compute_digit_distribution(ratings: DataFrame) -> DataFrame:
    """Compute the count, share and mean rating for each last digit of the timestamp.

    Timestamps truncated to the minute skew the distribution towards digit 0.
    """
    digit_stats = (
        with_split(ratings)
        .groupBy(bucket().alias("bucket"), "split_name")
        .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    )
    # There are at most 19 signed digits, so it is safe to collect them into one row with the grand total.
    collected = digit_stats.agg(
        F.collect_list(F.struct("*")).alias("digits"), F.sum("n_ratings").alias("n_all")
    )
    return collected.select(F.inline("digits"), "n_all").select(
        "bucket",
        "split_name",
        "n_ratings",
        (F.col("n_ratings") / F.col("n_all")).alias("share"),
        "mean_rating",
    )


def count_held_out_categories(ratings: DataFrame) -> DataFrame:
    """Count held-out rows by category: cold start (user or movie not in training), leaked (pair in it) or clean."""
    train = ratings.where(is_train())
    train_users, train_movies = materialize_all(
        train.select("user_id", F.lit(True).alias("user_trained")).distinct(),
        train.select("movie_id", F.lit(True).alias("movie_trained")).distinct(),
    )
    rows_per_split = [
        F.count_if(F.col("split_name") == name).alias(name) for name in SPLITS
    ]
    held_out_pairs = materialize(
        with_split(ratings)
        .groupBy(PAIR_KEYS)
        .agg(*rows_per_split)
        .unpivot([*PAIR_KEYS, TRAIN], list(HOLDOUT_SPLITS), "split_name", "n_rows")
        .where(F.col("n_rows") > 0)
    )
    is_cold_user = F.isnull("user_trained")
    is_cold_movie = F.isnull("movie_trained")
    category = (
        F.when(is_cold_user & is_cold_movie, "cold_both")
        .when(is_cold_user, "cold_user")
        .when(is_cold_movie, "cold_movie")
        .when(F.col(TRAIN) > 0, "leaked")
        .otherwise("clean")
    )
    return (
        join_lookup_tables(
            held_out_pairs, "left", movie_id=train_movies, user_id=train_users
        )
        .groupBy("split_name", category.alias("kind"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("movie_id").alias("n_movies"),
        )
    )
