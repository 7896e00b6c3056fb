"""Train matrix factorization models with alternating least squares (ALS).

Initialization depends only on the seed and the movie ids, and :mod:`alternation` solves each step exactly. The same
ratings and settings therefore produce the same model, up to floating-point error, locally and on a cluster.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.numbers import seeded_uniform
from tasteflow.functions.regression import Ridge
from tasteflow.functions.splits import TRAIN
from tasteflow.model import AlsSettings, TrainedModel
from tasteflow.operators.alternation import (
    AlsSolver,
    in_subset,
    prepare_als_solver,
    prepare_subset_solvers,
)
from tasteflow.operators.ratings import PAIR_KEYS
from tasteflow.session import run_concurrently
from tasteflow.sources.models import save_model
from tasteflow.sources.storage import materialize, create_scratch_folder, scratch_scope

# Subset membership is stored in an integer bitmask, with one bit per subset.
MAX_SUBSETS_PER_BATCH = 31


def _build_objective(settings: AlsSettings) -> Ridge:
    """Build the ridge objective. With implicit feedback, observed pairs have target 1 and extra weight ``confidence``.

    See Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets" (2008).
    """
    if settings.confidence is None:
        return Ridge(settings.rank, settings.regularization)
    return Ridge(
        settings.rank,
        settings.regularization / settings.confidence,
        background=1 / settings.confidence,
    )


def _iter_training_snapshots(
    solver: AlsSolver, movie_ids: DataFrame, schedule: Sequence[AlsSettings]
) -> Iterator[DataFrame]:
    """Yield one run's movie vectors for each ``schedule`` entry. Entries must differ only in iterations, ascending."""
    initial_features = [
        seeded_uniform(schedule[0].seed, "movie_id", F.lit(dim))
        for dim in range(schedule[0].rank)
    ]
    movies = movie_ids.select("movie_id", F.array(initial_features).alias("features"))
    n_completed = 0
    for settings in schedule:
        if settings.iterations > n_completed:
            movies = solver.iterate(
                _build_objective(settings), movies, settings.iterations - n_completed
            )
            n_completed = settings.iterations
        yield movies


def train_models(
    ratings: DataFrame,
    all_settings: Sequence[AlsSettings],
    save_to: Sequence[str] | None = None,
) -> list[TrainedModel]:
    """Train models concurrently on all given ratings, save them (to scratch by default), and return them reloaded.

    User vectors are solved last. Models that differ only in iteration count are snapshots of a single training run. For
    implicit feedback, pass deduplicated user-movie pairs with a rating of 1.
    """
    spark = ratings.sparkSession
    ratings = ratings.select(*PAIR_KEYS, "rating", F.lit(TRAIN).alias("split_name"))
    paths = save_to or [create_scratch_folder(spark) for _ in all_settings]
    runs = defaultdict(dict)
    for settings, path in sorted(
        zip(all_settings, paths, strict=True), key=lambda pair: pair[0].iterations
    ):
        runs[replace(settings, iterations=1)][path] = settings

    with scratch_scope(spark):
        movie_stats = materialize(
            ratings.groupBy("movie_id").agg(
                F.count("*").alias("n"), F.sum("rating").alias("total")
            )
        )
        n_movies, n_ratings, mean = movie_stats.selectExpr(
            "count(*)", "zeroifnull(sum(n))", "sum(total) / sum(n)"
        ).first()
        solver = prepare_als_solver(
            ratings,
            n_ratings,
            n_movies,
            max(settings.rank for settings in all_settings),
        )

        def save_snapshot(
            path: str, settings: AlsSettings, movies: DataFrame
        ) -> tuple[str, TrainedModel]:
            users = solver.fit_users(_build_objective(settings), movies)
            return path, save_model(
                TrainedModel(users, movies, settings.rank, settings, n_ratings, mean),
                path,
            )

        def train(run: dict[str, AlsSettings]) -> list[tuple[str, TrainedModel]]:
            return list(
                map(
                    save_snapshot,
                    run,
                    run.values(),
                    _iter_training_snapshots(solver, movie_stats, list(run.values())),
                )
            )

        results = run_concurrently(
            spark, [partial(train, run) for run in runs.values()]
        )
    models_by_path = dict(entry for run_results in results for entry in run_results)
    return [models_by_path[path] for path in paths]


def train_model(
    ratings: DataFrame, settings: AlsSettings, save_to: str | None = None
) -> TrainedModel:
    """Train a single model. See :func:`train_models`."""
    return train_models(ratings, [settings], [save_to] if save_to else None)[0]


def train_on_subsets(
    ratings: DataFrame, conditions: Sequence[Column], settings: AlsSettings
) -> list[TrainedModel]:
    """Train one model per filter in ``conditions``, like :func:`train_model` but with shared data preparation."""
    if not conditions:
        return []
    spark = ratings.sparkSession
    batch = conditions[:MAX_SUBSETS_PER_BATCH]
    remaining = conditions[MAX_SUBSETS_PER_BATCH:]
    bitmask = sum(
        F.when(condition, 1 << index).otherwise(0)
        for index, condition in enumerate(batch)
    ).alias("subsets")
    batch_ratings = ratings.select(
        *PAIR_KEYS, "rating", F.lit(TRAIN).alias("split_name"), bitmask
    ).where("subsets > 0")
    paths = [create_scratch_folder(spark) for _ in batch]

    with scratch_scope(spark):
        aggregates = F.count("*").alias("n"), F.sum("rating").alias("total")
        movie_stats = materialize(
            batch_ratings.groupBy("movie_id", "subsets").agg(*aggregates)
        )
        n_movies, n_batch_ratings = movie_stats.selectExpr(
            "count(DISTINCT movie_id)", "zeroifnull(sum(n))"
        ).first()
        solvers = prepare_subset_solvers(
            batch_ratings, len(batch), n_batch_ratings, n_movies, settings.rank
        )

        def train_subset(index: int) -> TrainedModel:
            subset_stats = movie_stats.where(in_subset(index))
            n_ratings, mean = subset_stats.selectExpr(
                "zeroifnull(sum(n))", "sum(total) / sum(n)"
            ).first()
            (movies,) = _iter_training_snapshots(
                solvers[index], subset_stats.select("movie_id").distinct(), [settings]
            )
            users = solvers[index].fit_users(_build_objective(settings), movies)
            return save_model(
                TrainedModel(users, movies, settings.rank, settings, n_ratings, mean),
                paths[index],
            )

        models = run_concurrently(
            spark, [partial(train_subset, index) for index in range(len(batch))]
        )
    return models + train_on_subsets(ratings, remaining, settings)
