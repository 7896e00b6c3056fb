"""Approximate aggregates from mergeable sketches of bounded size. Only sketches are shuffled, never ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasteflow.functions.errors import error
from tasteflow.functions.splits import ALL_SPLITS
from tasteflow.model import FactorModel
from tasteflow.operators.popularity import POPULAR_LIST_LENGTH
from tasteflow.operators.ratings import PAIR_KEYS, with_split
from tasteflow.operators.reports import create_literal_table, top_k_overall
from tasteflow.operators.scoring import score_pairs

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14
# A frequent-items sketch with this many counters overestimates a count by at most 0.022% of all rows.
TRACKED_MOVIES = 10_000
# Approximate percentiles have a relative rank error of at most 1/5,000.
PERCENTILE_ACCURACY = 5_000


def estimate_profile(ratings: DataFrame) -> DataFrame:
    """Return the exact rating count and approximate distinct user, movie and pair counts, per split and overall."""
    inputs = {
        "approx_users": F.col("user_id"),
        "approx_movies": F.col("movie_id"),
        "approx_pairs": F.xxhash64(*PAIR_KEYS),
    }
    sketches = [
        F.hll_sketch_agg(column, HLL_PRECISION).alias(name)
        for name, column in inputs.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in inputs
    ]
    return (
        with_split(ratings)
        .groupBy("split_name")
        .agg(F.count("*").alias("n_ratings"), *sketches)
        .withColumn("split_name", F.explode(F.array("split_name", F.lit(ALL_SPLITS))))
        .groupBy("split_name")
        .agg(F.sum("n_ratings").alias("n_ratings"), *estimates)
    )


def estimate_most_rated(ratings: DataFrame, k: int = POPULAR_LIST_LENGTH) -> DataFrame:
    """Return the top ``k`` movies by ``approx_ratings``, using a fixed-size frequent-items sketch."""
    frequent_items = ratings.agg(
        F.expr(f"approx_top_k(movie_id, {k}, {TRACKED_MOVIES})")
    ).first()[0]
    estimates = create_literal_table(
        ratings.sparkSession, frequent_items, "movie_id bigint, approx_ratings bigint"
    )
    if len(frequent_items) < k:
        # The sketch returns only movies whose counts exceed its error bound, so pad the list with other rated movies.
        other_movies = (
            ratings.select("movie_id")
            .distinct()
            .join(estimates, "movie_id", "left_anti")
        )
        estimates = estimates.unionByName(
            other_movies.withColumn("approx_ratings", F.lit(1))
        )
    return top_k_overall(estimates, "approx_ratings", "movie_id", k)


def sketch_raters(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``raters``, a HyperLogLog sketch of user ids, per movie and ``load_year``."""
    return ratings.groupBy("movie_id", F.year("load_date").alias("load_year")).agg(
        F.count("*").alias("n_ratings"),
        F.hll_sketch_agg("user_id", HLL_PRECISION).alias("raters"),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each movie's yearly and cumulative distinct users from the output of :func:`sketch_raters` alone."""
    cumulative_sketch = F.hll_union_agg("raters").over(
        Window.partitionBy("movie_id").orderBy("load_year")
    )
    return sketches.select(
        "movie_id",
        "load_year",
        "n_ratings",
        F.hll_sketch_estimate("raters").alias("approx_users"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_users_to_date"),
    )


def estimate_error_percentiles(
    ratings: DataFrame, model: FactorModel, percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the model's absolute error, with one row per split and percentile ``pct``."""
    percentiles = F.percentile_approx(
        F.abs(error()), [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    return (
        score_pairs(with_split(ratings), model)
        .groupBy("split_name")
        .agg(
            F.count("*").alias("n_scored"),
            F.lit(list(percents)).alias("pct"),
            percentiles.alias("abs_error"),
        )
        .select("split_name", "n_scored", F.inline(F.arrays_zip("pct", "abs_error")))
        .select("split_name", "pct", "n_scored", "abs_error")
    )
