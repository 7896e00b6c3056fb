"""Refresh a saved model on the current rating history, warm-starting from its movie vectors.

Each iteration checkpoints one row per movie, with its updated vector and its contribution to the error metrics. These
checkpoints are enough to build the error report and to resume the job.
"""

from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tasteflow.functions.regression import Ridge
from tasteflow.functions.splits import TRAIN, VALIDATION, is_train
from tasteflow.model import AlsSettings, TrainedModel
from tasteflow.operators.alternation import prepare_als_solver
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.operators.ratings import with_split
from tasteflow.operators.reports import fill_missing_labels, union_all
from tasteflow.session import run_concurrently
from tasteflow.sources.models import is_saved_model, save_model
from tasteflow.sources.storage import join_path, claim_output, write_if_absent

USED_SPLITS = (TRAIN, VALIDATION)


def _aggregate_rating_totals(ratings: DataFrame) -> Row:
    """Return counts and sums of the training and validation ratings, excluding users with no training ratings."""
    train_rating = F.when(is_train(), F.col("rating"))
    validation_rating = F.when(~is_train(), F.col("rating"))
    aggs = {
        "n_train": F.count(train_rating),
        "train_total": F.sum(train_rating),
        "train_squares": F.sum(train_rating * train_rating),
        "n_scored": F.count(validation_rating),
        "scored_squares": F.sum(validation_rating * validation_rating),
    }
    user_totals = (
        ratings.groupBy("user_id")
        .agg(*[agg.alias(name) for name, agg in aggs.items()])
        .where("n_train > 0")
    )
    return user_totals.selectExpr(
        *[f"coalesce(sum({name}), 0) AS {name}" for name in aggs]
    ).first()


def _build_error_report(checkpoints: list[DataFrame], totals: Row) -> DataFrame:
    def rmse(sum_of_squares: float, explained_col: str, n_rows: int) -> Column:
        return F.sqrt(
            F.try_divide(
                F.greatest(sum_of_squares - F.sum(explained_col), F.lit(0.0)),
                F.lit(n_rows),
            )
        )

    all_iterations = union_all(
        df.withColumn("iteration", F.lit(i)) for i, df in enumerate(checkpoints, 1)
    )
    report = all_iterations.groupBy("iteration").agg(
        rmse(totals.train_squares, "train_explained", totals.n_train).alias(
            "train_rmse"
        ),
        F.lit(totals.n_scored).cast("bigint").alias("n_scored"),
        rmse(totals.scored_squares, "validation_explained", totals.n_scored).alias(
            "validation_rmse"
        ),
    )
    return fill_missing_labels(
        report, "iteration", range(1, len(checkpoints) + 1), counts=["n_scored"]
    )


def refresh_model(
    ratings: DataFrame,
    movie_vectors: DataFrame,
    settings: AlsSettings,
    output: str,
    stop_after: int | None = None,
) -> DataFrame:
    """Run or resume the refresh in ``output``, save the result as ``model``, and return per-iteration error metrics.

    Ratings of movies without a vector are ignored. Each iteration fits all user vectors and then all movie vectors on
    the training split; a movie without training ratings keeps its vector. ``stop_after`` pauses the job after that
    iteration.
    """
    spark = ratings.sparkSession
    model_path = join_path(output, "model")
    train_val_ratings = with_split(ratings).where(
        F.col("split_name").isin(*USED_SPLITS)
    )
    matched_ratings = join_lookup_tables(
        train_val_ratings, "left_semi", movie_id=movie_vectors.select("movie_id")
    )
    totals, n_movies = run_concurrently(
        spark, [partial(_aggregate_rating_totals, matched_ratings), movie_vectors.count]
    )
    claim_output(
        spark,
        output,
        asdict(settings) | {"n_train": totals.n_train, "n_scored": totals.n_scored},
    )
    solver = prepare_als_solver(
        matched_ratings,
        totals.n_train + totals.n_scored,
        n_movies,
        settings.rank,
        USED_SPLITS,
    )

    ridge = Ridge(settings.rank, settings.regularization)
    movies_by_iteration = [movie_vectors]
    for iteration in range(
        1, min(stop_after or settings.iterations, settings.iterations) + 1
    ):
        iterate = partial(
            solver.iterate,
            ridge,
            movies_by_iteration[-1].select("movie_id", "features"),
        )
        movies_by_iteration.append(
            write_if_absent(
                spark, join_path(output, "iterations", str(iteration)), iterate
            )
        )

    if len(movies_by_iteration) > settings.iterations and not is_saved_model(
        spark, model_path
    ):
        user_vectors = solver.fit_users(ridge, movies_by_iteration[-2])
        mean_rating = totals.train_total / totals.n_train if totals.n_train else None
        save_model(
            TrainedModel(
                user_vectors,
                movies_by_iteration[-1],
                settings.rank,
                settings,
                totals.n_train,
                mean_rating,
            ),
            model_path,
        )
    return _build_error_report(movies_by_iteration[1:], totals)
