from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tasteflow.functions.splits import VALIDATION, fold, is_train, split_name
from tasteflow.jobs.publishing import publish_recommendations
from tasteflow.model import IMPLICIT, PRESETS, RANK12, AlsSettings, FactorModel
from tasteflow.operators import alternation, training
from tasteflow.operators.biases import predict_cold_start
from tasteflow.operators.evaluation import compute_accuracy, measure_convergence
from tasteflow.operators.recommend import recommend
from tasteflow.operators.reports import create_literal_table
from tasteflow.operators.selection import (
    evaluate_challenger,
    cross_validate,
    grid_search,
    build_settings_grid,
)
from tasteflow.plans import models, serving
from tasteflow.plans.inputs import read_movies, read_ratings
from tasteflow.sources.models import DESCRIPTION_FILE, load_model
from tasteflow.sources.tables import SCHEMAS, read_table
from tests.support import (
    assert_valid_rankings,
    assert_same_rows,
    brute_force_recommendations,
    to_pandas,
    user_movie_pairs,
    predict_ratings,
    solve_ridge_vectors,
    rmse,
    run_sql,
    read_usable_ratings,
    vectors_by_id,
)

FAST_ALS_SETTINGS = AlsSettings(rank=3, iterations=3, regularization=0.1)


def assert_users_are_optimal(ratings_pdf, users, movies, regularization):
    """Assert that every ID has a vector and the objective's gradient is approximately zero for every user."""
    assert set(users) == set(ratings_pdf.user_id) and set(movies) == set(
        ratings_pdf.movie_id
    )
    residuals = ratings_pdf.rating.to_numpy() - predict_ratings(
        ratings_pdf, users, movies
    )
    neg_loss_grads = (
        pd.DataFrame(residuals[:, None] * np.stack(ratings_pdf.movie_id.map(movies)))
        .groupby(ratings_pdf.user_id.values)
        .mean()
    )
    np.testing.assert_allclose(
        neg_loss_grads,
        [regularization * users[user] for user in neg_loss_grads.index],
        atol=1e-4,
    )


def filter_scorable_rows(ratings_pdf, train):
    return ratings_pdf[
        ratings_pdf.user_id.isin(train.user_id)
        & ratings_pdf.movie_id.isin(train.movie_id)
    ]


def assert_counts_and_baseline(report, train, eval_set):
    scored = filter_scorable_rows(eval_set, train)
    assert (report.n_rows, report.n_scored) == (len(eval_set), len(scored))
    assert report.baseline_rmse == pytest.approx(
        rmse(scored.rating - train.rating.mean())
    )


def test_published_vectors_solve_normal_equations(spark, filled_data):
    train = read_usable_ratings(filled_data).query("split_name == 'train'")
    published = to_pandas(models.train_factor_models(spark, filled_data))
    for name, settings in PRESETS.items():
        factors = {}
        for side, vectors in published[published.model == name].groupby("side"):
            assert (
                dict(zip(vectors.entity_id, vectors.n_ratings))
                == train[f"{side}_id"].value_counts().to_dict()
            )
            assert set(vectors.features.map(len)) == {settings.rank}
            factors[side] = vectors_by_id(vectors[["entity_id", "features"]])
        assert_users_are_optimal(
            train, factors["user"], factors["movie"], settings.regularization
        )
        assert (
            rmse(
                train.rating - predict_ratings(train, factors["user"], factors["movie"])
            )
            < train.rating.std()
        )


def test_seed_determines_vectors_regardless_of_partitioning_and_join_strategy(
    spark, spark_settings, awkward_data, monkeypatch
):
    def train_user_vectors(df, seed):
        return np.stack(
            to_pandas(
                training.train_model(
                    df, replace(FAST_ALS_SETTINGS, seed=seed)
                ).users.orderBy("user_id")
            ).features
        )

    ratings = read_ratings(spark, awkward_data)
    single_task_vectors = train_user_vectors(ratings, seed=1)
    assert np.abs(single_task_vectors - train_user_vectors(ratings, seed=2)).max() > 0.1
    monkeypatch.setattr(alternation, "MAX_RATINGS_PER_TASK", 100)
    monkeypatch.setattr(alternation, "MAX_GATHERED_BYTES", 0)
    np.testing.assert_allclose(
        train_user_vectors(ratings.repartition(7), seed=1),
        single_task_vectors,
        atol=1e-5,
    )
    monkeypatch.setattr(alternation, "MAX_MOMENTS_BYTES", 0)
    with spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
        }
    ):
        np.testing.assert_allclose(
            train_user_vectors(ratings, seed=1), single_task_vectors, atol=1e-5
        )


def test_training_matches_standard_als_updates(
    spark, spark_settings, awkward_data, any_catalogue
):
    with spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        before, after = training.train_models(
            read_ratings(spark, awkward_data),
            [replace(FAST_ALS_SETTINGS, iterations=2), FAST_ALS_SETTINGS],
        )
    ratings_pdf = read_usable_ratings(awkward_data)
    movies = vectors_by_id(after.movies)
    assert_users_are_optimal(
        ratings_pdf,
        vectors_by_id(after.users),
        movies,
        FAST_ALS_SETTINGS.regularization,
    )
    expected = solve_ridge_vectors(
        ratings_pdf, "movie_id", "user_id", vectors_by_id(before.users)
    )
    np.testing.assert_allclose(
        [movies[movie] for movie in expected], list(expected.values()), atol=1e-4
    )


@pytest.mark.parametrize(
    "stars", [3.5, 3.1], ids=["half stars", "stars that need double precision"]
)
def test_ratings_are_partitioned_into_blocks_without_splitting_users(
    spark, spark_settings, monkeypatch, stars
):
    monkeypatch.setattr(alternation, "PAIRS_PER_BLOCK", 40)
    ratings = [
        (user, i * user % 31, stars + i % 2)
        for user in range(60)
        for i in range(user + 1)
    ]
    ratings = pd.DataFrame(ratings, columns=["user_id", "movie_id", "rating"]).assign(
        split_name="train"
    )
    with spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        solver = alternation.prepare_als_solver(
            spark.createDataFrame(ratings), len(ratings), n_movies=31, rank=3
        )
    blocks = to_pandas(solver.blocks)
    assert 10 < len(blocks) < 60 and sorted(np.concatenate(blocks.user_ids)) == list(
        range(60)
    )
    assert sum(
        pq.read_metadata(path).num_row_groups for path in solver.blocks.inputFiles()
    ) == len(blocks)

    vectors = dict(enumerate(np.random.default_rng(0).random((31, 3))))
    movies = spark.createDataFrame(
        [(movie, vector.tolist()) for movie, vector in vectors.items()],
        ["movie_id", "features"],
    )
    expected = solve_ridge_vectors(
        ratings,
        "movie_id",
        "user_id",
        solve_ridge_vectors(ratings, "user_id", "movie_id", vectors),
    )
    actual = vectors_by_id(
        solver.iterate(alternation.Ridge(3), movies).select("movie_id", "features")
    )
    np.testing.assert_allclose(
        [actual[movie] for movie in expected],
        list(expected.values()),
        rtol=0,
        atol=1e-10,
    )


def test_training_tolerates_extreme_outlier_rating(spark, awkward_data):
    ratings = read_ratings(spark, awkward_data).select("user_id", "movie_id", "rating")
    with_outlier = ratings.union(
        create_literal_table(
            spark, [(1, 9_999, 2e9)], "user_id bigint, movie_id bigint, rating double"
        )
    )
    model = training.train_model(with_outlier, FAST_ALS_SETTINGS)
    users = vectors_by_id(model.users)
    movies = vectors_by_id(model.movies)
    assert np.isfinite([*users.values(), *movies.values()]).all()
    for user, expected in solve_ridge_vectors(
        to_pandas(with_outlier), "user_id", "movie_id", movies
    ).items():
        assert np.linalg.norm(users[user] - expected) <= 1e-3 * np.linalg.norm(expected)


def assert_implicit_objective_is_minimised(ratings):
    settings = replace(IMPLICIT, rank=3, iterations=2)
    interactions = ratings.select(
        "user_id", "movie_id", F.lit(1.0).alias("rating")
    ).distinct()
    before, after = training.train_models(
        interactions, [replace(settings, iterations=1), settings]
    )
    observed = (
        to_pandas(interactions)
        .pivot(index="user_id", columns="movie_id")
        .notna()
        .to_numpy()
    )

    def assert_optimal(solved, fixed, observed):
        x, y = (
            np.stack(to_pandas(factors.orderBy(factors.columns[0])).features)
            for factors in (solved, fixed)
        )
        neg_loss_grads = (
            (1 + settings.confidence * observed) * (observed - x @ y.T)
        ) @ y
        np.testing.assert_allclose(
            neg_loss_grads,
            settings.regularization * observed.sum(axis=1, keepdims=True) * x,
            atol=1e-3,
        )

    assert_optimal(after.movies, before.users, observed.T)
    assert_optimal(after.users, after.movies, observed)


def test_implicit_als_minimises_objective(spark, awkward_data, any_catalogue):
    assert_implicit_objective_is_minimised(read_ratings(spark, awkward_data))


def test_load_model_restores_settings_and_rejects_incomplete_save(
    spark, awkward_data, output
):
    training.train_model(
        read_ratings(spark, awkward_data), FAST_ALS_SETTINGS, save_to=output
    )
    loaded = load_model(spark, output)
    ratings_pdf = read_usable_ratings(awkward_data)
    assert (loaded.settings, loaded.n_ratings) == (FAST_ALS_SETTINGS, len(ratings_pdf))
    assert loaded.mean_rating == pytest.approx(ratings_pdf.rating.mean())
    Path(output, DESCRIPTION_FILE).unlink()
    with pytest.raises(FileNotFoundError):
        load_model(spark, output)


def test_settings_must_be_positive():
    with pytest.raises(ValueError, match="must be positive"):
        AlsSettings(rank=8, iterations=10, regularization=0)


def test_both_models_beat_mean_baseline_on_every_split(spark, sample_data):
    splits = dict(list(read_usable_ratings(sample_data).groupby("split_name")))
    report = to_pandas(models.evaluate_factor_models(spark, sample_data))
    assert len(report) == 6
    for row in report.itertuples():
        assert_counts_and_baseline(row, splits["train"], splits[row.split_name])
        assert row.rmse < {"rank8": 1.0, "rank12": 0.8}[row.model] * row.baseline_rmse
    assert set(report.loc[report.groupby("model").rmse.idxmin()].split_name) == {
        "train"
    }


def test_convergence_report_matches_gradient_norms(spark, awkward_data):
    ratings = read_ratings(spark, awkward_data)
    ratings_pdf = read_usable_ratings(awkward_data)
    model = training.train_model(ratings, FAST_ALS_SETTINGS)
    users = vectors_by_id(model.users)
    movies = vectors_by_id(model.movies)
    residuals = ratings_pdf.rating.to_numpy() - predict_ratings(
        ratings_pdf, users, movies
    )
    neg_loss_grads = (
        pd.DataFrame(residuals[:, None] * np.stack(ratings_pdf.user_id.map(users)))
        .groupby(ratings_pdf.movie_id.values)
        .mean()
    )
    grad_norms = (
        (
            neg_loss_grads
            - FAST_ALS_SETTINGS.regularization
            * np.stack(neg_loss_grads.index.map(movies))
        )
        .abs()
        .max(axis=1)
    )
    expected = [
        (
            "movie",
            len(movies),
            (grad_norms > 0.001).sum(),
            grad_norms.mean(),
            grad_norms.max(),
        ),
        ("user", len(users), 0, 0, 0),
    ]
    report = measure_convergence(ratings, model)
    assert_same_rows(
        report, pd.DataFrame(expected, columns=report.columns), tolerance=1e-5
    )


def test_user_vectors_converge_for_both_models(spark, sample_data):
    report = to_pandas(models.check_model_convergence(spark, sample_data))
    assert len(report) == 4 and list(report[report.side == "user"].n_unsettled) == [
        0,
        0,
    ]


def test_challenger_is_evaluated_by_mean_gain_per_user(spark):
    def make_model(*scores):
        users = create_literal_table(
            spark,
            [(user, [score]) for user, score in enumerate(scores)],
            SCHEMAS["user_factors"],
        )
        return FactorModel(
            users,
            create_literal_table(spark, [(1, [1.0])], SCHEMAS["movie_factors"]),
            rank=1,
        )

    # Predictions improve for only one heavy user. Movie 2 is in neither model, and user 3 is only in the challenger.
    rows = [(0, 1, 5.0)] * 97 + [
        (1, 1, 3.0),
        (1, 1, 3.0),
        (2, 1, 3.0),
        (2, 2, 1.0),
        (3, 1, 1.0),
    ]
    ratings = create_literal_table(
        spark, rows, "user_id bigint, movie_id bigint, rating double"
    )
    *metrics, promote = evaluate_challenger(
        ratings, make_model(3.0, 3.0, 3.0), make_model(5.0, 4.0, 2.0, 1.0)
    ).first()
    assert (
        metrics == pytest.approx([3, 100, 3.88**0.5, 0.03**0.5, 2 / 3, 5 / 3])
        and not promote
    )


def test_retrained_model_beats_stored_model_and_can_be_promoted(
    spark, sample_data, output
):
    result = models.challenge_stored_model(spark, sample_data, output).first()
    assert result.promote and result.challenger_rmse < result.champion_rmse

    challenger_dir = f"{output}/challenger"
    for table_name in ("ratings", "movies"):
        Path(challenger_dir, f"{table_name}.parquet").symlink_to(
            Path(sample_data, f"{table_name}.parquet")
        )
    expected = recommend(
        load_model(spark, challenger_dir),
        read_movies(spark, challenger_dir),
        read_ratings(spark, challenger_dir),
    )
    recs = to_pandas(serving.stored_model_top50(spark, challenger_dir).drop("title"))
    assert len(recs) > 0
    assert_same_rows(recs, expected)


def test_held_out_predictions_cover_scorable_rows_and_beat_mean_baseline(
    spark, sample_data
):
    ratings_pdf = read_usable_ratings(sample_data)
    train = ratings_pdf.query("split_name == 'train'")
    predictions = to_pandas(models.predict_held_out_ratings(spark, sample_data))
    inputs = predictions.drop(columns="prediction")
    assert_same_rows(
        inputs,
        filter_scorable_rows(ratings_pdf.drop(train.index), train)[inputs.columns],
    )
    assert predictions.groupby(["user_id", "movie_id"]).prediction.nunique().max() == 1
    for _, split in predictions.groupby("split_name"):
        assert rmse(split.rating - split.prediction) < 0.8 * rmse(
            split.rating - train.rating.mean()
        )


def test_grid_search_selects_by_validation_rmse_and_tests_only_best_model(
    spark, sample_data
):
    report = to_pandas(models.select_factor_model(spark, sample_data))
    best = report[report.chosen].squeeze()
    assert len(report.drop_duplicates(["n_factors", "n_iterations", "reg"])) == 8
    assert best.validation_rmse == report.validation_rmse.min()
    assert list(report.test_rmse.notna()) == list(report.chosen)
    assert (report.validation_rmse < report.baseline_rmse).all()
    assert max(best.validation_rmse, best.test_rmse) < 0.8 * best.baseline_rmse


def test_grid_search_reuses_iterations_and_matches_independent_runs(
    spark, awkward_data, monkeypatch
):
    def spy_iterate(solver, ridge, movies, times):
        iterations.append(times)
        return original_iterate(solver, ridge, movies, times)

    ratings = read_ratings(spark, awkward_data)
    grid = build_settings_grid([AlsSettings(2, 1, 0.5), AlsSettings(3, 2, 0.1)])
    train = ratings.where(is_train())
    validation = ratings.where(split_name() == VALIDATION)
    expected = [
        compute_accuracy(validation, training.train_model(train, settings)).first()[1:]
        for settings in grid
    ]
    iterations = []
    original_iterate = alternation.BroadcastAlternation.iterate
    monkeypatch.setattr(alternation.BroadcastAlternation, "iterate", spy_iterate)
    report = grid_search(ratings, grid)[1].select(
        "n_scored", "baseline_rmse", "validation_rmse"
    )
    np.testing.assert_allclose(report.collect(), expected)
    assert len(grid) == 8 and sum(iterations) == 4 * 2


def test_cross_validation_prepares_folds_once_and_matches_independent_runs(
    spark, awkward_data, monkeypatch
):
    def spy_pair_totals(*args):
        calls.append(args)
        return original_pair_totals(*args)

    ratings = read_ratings(spark, awkward_data)
    settings = replace(FAST_ALS_SETTINGS, iterations=2)
    calls = []
    original_pair_totals = alternation.pair_totals
    monkeypatch.setattr(alternation, "pair_totals", spy_pair_totals)
    report = cross_validate(ratings, settings).orderBy("fold").collect()
    assert len(calls) == 1
    for fold_id in (0, 4):
        model = training.train_model(ratings.where(fold() != fold_id), settings)
        expected = compute_accuracy(ratings.where(fold() == fold_id), model).first()
        np.testing.assert_allclose(
            report[fold_id], (fold_id, model.n_ratings, *expected)
        )


def test_cross_validation_holds_out_each_fold(spark, sample_data):
    ratings_pdf = read_usable_ratings(sample_data)
    folds = np.fmod(ratings_pdf.ts, 10).clip(lower=0) // 2
    report = models.cross_validate_factor_model(spark, sample_data).collect()
    assert sorted(row.fold for row in report) == [0, 1, 2, 3, 4]
    for row in report:
        assert row.n_train == (folds != row.fold).sum()
        assert_counts_and_baseline(
            row, ratings_pdf[folds != row.fold], ratings_pdf[folds == row.fold]
        )
        assert 0 < row.rmse < 0.8 * row.baseline_rmse


def test_backtest_trains_only_on_ratings_loaded_before_test_year(spark, sample_data):
    ratings_pdf = read_usable_ratings(sample_data)
    years = pd.to_datetime(ratings_pdf.load_date).dt.year
    report = models.backtest_yearly_retraining(spark, sample_data).collect()
    assert sorted(row.test_year for row in report) == [2021, 2022, 2023]
    for row in report:
        assert row.n_train == (years < row.test_year).sum()
        assert_counts_and_baseline(
            row, ratings_pdf[years < row.test_year], ratings_pdf[years == row.test_year]
        )
        assert 0 < row.rmse < row.baseline_rmse


def test_published_recommendations_match_brute_force_on_saved_model(
    spark, filled_data, output
):
    movies = read_movies(spark, filled_data)
    recs = publish_recommendations(
        read_ratings(spark, filled_data), movies, RANK12, output
    )
    model = load_model(spark, f"{output}/model")
    candidates = vectors_by_id(model.movies.join(movies, "movie_id", "left_semi"))
    expected = brute_force_recommendations(
        vectors_by_id(model.users),
        candidates,
        user_movie_pairs(read_usable_ratings(filled_data)),
    )
    assert_same_rows(recs, expected.merge(to_pandas(movies))[recs.columns])


def test_recommendations_cover_all_users_and_favour_highly_rated_movies(
    spark, sample_data
):
    ratings_pdf = read_usable_ratings(sample_data)
    recs = to_pandas(models.recommend_all_users(spark, sample_data))
    assert recs.user_id.value_counts().to_dict() == dict.fromkeys(
        ratings_pdf.user_id, 50
    )
    assert (
        recs.movie_id.map(ratings_pdf.groupby("movie_id").rating.mean()).mean()
        > ratings_pdf.rating.mean()
    )


def test_implicit_feedback_recall_beats_popularity_baseline(spark, sample_data):
    ratings_pdf = read_usable_ratings(sample_data)
    train = ratings_pdf.query("split_name == 'train'")
    held_out = user_movie_pairs(ratings_pdf.drop(train.index))
    popularity = {
        movie: np.array([float(n)])
        for movie, n in train.groupby("movie_id").user_id.nunique().items()
    }
    baseline = brute_force_recommendations(
        dict.fromkeys(train.user_id, np.ones(1)), popularity, user_movie_pairs(train)
    )
    recs = to_pandas(models.recommend_from_implicit_feedback(spark, sample_data))
    assert_valid_rankings(recs, "user_id", "score", "movie_id")
    assert len(recs) == len(baseline) and not user_movie_pairs(recs) & user_movie_pairs(
        train
    )
    assert len(user_movie_pairs(recs) & held_out) > len(
        user_movie_pairs(baseline) & held_out
    )


def cold_start_movie_ids(data_dir):
    return run_sql(
        data_dir,
        "SELECT movie_id FROM movies EXCEPT SELECT movie_id FROM movie_factors",
    ).movie_id.tolist()


def test_cold_start_predictions_beat_user_mean_baseline(spark, sample_data):
    ratings_pdf = read_usable_ratings(sample_data)
    is_cold_start = ratings_pdf.movie_id.isin(cold_start_movie_ids(sample_data))
    train = ratings_pdf[~is_cold_start]
    cold_start = ratings_pdf[is_cold_start].merge(
        to_pandas(models.predict_cold_movies(spark, sample_data)), how="left"
    )
    user_means = cold_start.user_id.map(train.groupby("user_id").rating.mean()).fillna(
        train.rating.mean()
    )
    assert rmse(cold_start.rating - cold_start.prediction) < 0.95 * rmse(
        cold_start.rating - user_means
    )


def test_cold_start_predictions_cover_all_pairs_without_label_leakage(
    spark, awkward_data
):
    cold_start_ids = cold_start_movie_ids(awkward_data)
    ratings_pdf = read_usable_ratings(awkward_data)
    predictions = to_pandas(models.predict_cold_movies(spark, awkward_data))
    assert sorted(zip(predictions.user_id, predictions.movie_id)) == sorted(
        user_movie_pairs(ratings_pdf[ratings_pdf.movie_id.isin(cold_start_ids)])
    )
    assert np.isfinite(predictions.prediction).all()
    perturbed_rating_col = F.when(
        F.col("movie_id").isin(cold_start_ids), 99.0
    ).otherwise(F.col("rating"))
    perturbed_ratings = read_ratings(spark, awkward_data).withColumn(
        "rating", perturbed_rating_col
    )
    movie_factors = read_table(spark, awkward_data, "movie_factors")
    assert_same_rows(
        predict_cold_start(
            perturbed_ratings, read_movies(spark, awkward_data), movie_factors
        ),
        predictions,
    )
