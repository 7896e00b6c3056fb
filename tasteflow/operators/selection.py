"""Model selection: grid search, cross-validation, backtesting and champion/challenger evaluation."""

import math
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.errors import error
from tasteflow.functions.splits import (
    N_FOLDS,
    TEST,
    VALIDATION,
    fold,
    is_train,
    split_name,
)
from tasteflow.model import AlsSettings, FactorModel, TrainedModel
from tasteflow.operators.evaluation import (
    compute_accuracy_per_model,
    compute_accuracy,
    compute_accuracy_by_split,
)
from tasteflow.operators.ratings import PAIR_KEYS
from tasteflow.operators.reports import create_literal_table, union_all
from tasteflow.operators.scoring import score_pairs
from tasteflow.operators.training import train_models, train_on_subsets
from tasteflow.sources.storage import materialize

SEARCH_SCHEMA = (
    "n_factors int, n_iterations int, reg double, n_scored bigint, baseline_rmse double, validation_rmse double, "
    "chosen boolean, test_rmse double"
)


def compare_models(
    ratings: DataFrame, settings_by_name: Mapping[str, AlsSettings]
) -> DataFrame:
    """Train each named ``model`` on the training split, and report its accuracy on every split."""
    models = train_models(ratings.where(is_train()), list(settings_by_name.values()))
    return union_all(
        compute_accuracy_by_split(ratings, model).select(
            F.lit(name).alias("model"), "*"
        )
        for name, model in zip(settings_by_name, models)
    )


def build_settings_grid(base_settings: Sequence[AlsSettings]) -> list[AlsSettings]:
    """Return every combination of the ranks, iterations and regularizations in ``base_settings``, sorted ascending."""
    param_values = zip(
        *[
            (settings.rank, settings.iterations, settings.regularization)
            for settings in base_settings
        ]
    )
    return [
        AlsSettings(*params, seed=base_settings[0].seed)
        for params in sorted(set(product(*param_values)))
    ]


def grid_search(
    ratings: DataFrame, grid: Sequence[AlsSettings]
) -> tuple[TrainedModel, DataFrame]:
    """Return the model with the lowest validation RMSE and a report on all candidates. Ties follow ``grid`` order.

    Only the best model is evaluated on the test split, so that its test error is an unbiased estimate.
    """
    spark = ratings.sparkSession
    models = train_models(ratings.where(is_train()), grid)
    n_scored, baseline_rmse, rmses = compute_accuracy_per_model(
        ratings.where(split_name() == VALIDATION), models
    ).first()
    validation_errors = [math.inf if rmse is None else rmse for rmse in rmses]
    best_model = models[validation_errors.index(min(validation_errors))]
    test_rmse = (
        compute_accuracy(ratings.where(split_name() == TEST), best_model).first().rmse
    )
    report_rows = [
        (
            *(model.rank, model.settings.iterations, model.settings.regularization),
            *(n_scored, baseline_rmse, rmse),
            *((True, test_rmse) if model is best_model else (False, None)),
        )
        for model, rmse in zip(models, rmses)
    ]
    return best_model, create_literal_table(spark, report_rows, SEARCH_SCHEMA)


def _run_trials(
    ratings: DataFrame,
    settings: AlsSettings,
    trial_col: str,
    trials: Mapping[int, tuple[Column, Column]],
) -> DataFrame:
    """For each trial's ``(train_filter, test_filter)`` pair, train a model and report :func:`compute_accuracy`."""
    models = train_on_subsets(
        ratings, [train_filter for train_filter, _ in trials.values()], settings
    )
    return union_all(
        compute_accuracy(ratings.where(test_filter), model).select(
            F.lit(trial_id).alias(trial_col),
            F.lit(model.n_ratings).cast("bigint").alias("n_train"),
            "*",
        )
        for (trial_id, (_, test_filter)), model in zip(trials.items(), models)
    )


def cross_validate(ratings: DataFrame, settings: AlsSettings) -> DataFrame:
    """For each ``fold``, assigned by timestamp digit, report the accuracy of a model trained on all other folds."""
    trials = {
        fold_id: (fold() != fold_id, fold() == fold_id) for fold_id in range(N_FOLDS)
    }
    return _run_trials(ratings, settings, "fold", trials)


def backtest(
    ratings: DataFrame, settings: AlsSettings, years: Sequence[int]
) -> DataFrame:
    """For each ``test_year``, report the accuracy of a model trained on the ratings loaded before that year."""

    def is_loaded_before(year: int) -> Column:
        return F.col("load_date") < F.make_date(F.lit(year), F.lit(1), F.lit(1))

    trials = {
        year: (
            is_loaded_before(year),
            is_loaded_before(year + 1) & ~is_loaded_before(year),
        )
        for year in years
    }
    return _run_trials(ratings, settings, "test_year", trials)


def evaluate_challenger(
    ratings: DataFrame,
    champion: FactorModel,
    challenger: FactorModel,
    margin: float = 2.0,
) -> DataFrame:
    """Compare two models on the ``ratings`` that both can score, and return one row with a ``promote`` decision.

    ``mean_gain`` is the challenger's average reduction in per-user mean squared error. Users are weighted equally, so
    that highly active accounts cannot dominate. Promotion requires ``mean_gain`` to exceed ``margin`` standard errors.
    """
    baseline = materialize(
        score_pairs(ratings, champion).select(
            *PAIR_KEYS, "rating", (error() ** 2).alias("old")
        )
    )
    user_errors = (
        score_pairs(baseline, challenger)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n"),
            F.sum("old").alias("old"),
            F.sum(error() ** 2).alias("new"),
        )
    )
    gain = (F.col("old") - F.col("new")) / F.col("n")
    report = user_errors.agg(
        F.count("*").alias("n_users"),
        F.zeroifnull(F.sum("n")).alias("n_scored"),
        F.sqrt(F.sum("old") / F.sum("n")).alias("champion_rmse"),
        F.sqrt(F.sum("new") / F.sum("n")).alias("challenger_rmse"),
        F.avg(gain).alias("mean_gain"),
        (F.stddev_samp(gain) / F.sqrt(F.count("*"))).alias("standard_error"),
    )
    return report.withColumn(
        "promote",
        F.coalesce(F.col("mean_gain") > margin * F.col("standard_error"), F.lit(False)),
    )
