"""Evaluation metrics for rating prediction and movie ranking."""

import math
from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.errors import error, root_mean_square
from tasteflow.functions.splits import (
    HOLDOUT_SPLITS,
    SPLITS,
    TEST,
    VALIDATION,
    is_train,
    split_name,
)
from tasteflow.functions.vectors import component_exprs, array_from_exprs
from tasteflow.model import FactorModel, TrainedModel
from tasteflow.operators.catalogue import filter_to_catalogue
from tasteflow.operators.groups import Groups
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.operators.popularity import rating_counts
from tasteflow.operators.ratings import (
    HIGHEST_STARS,
    MIN_LIKED_RATING,
    LOWEST_STARS,
    PAIR_KEYS,
    with_split,
)
from tasteflow.operators.recommend import filter_model_to_users, recommend
from tasteflow.operators.reports import (
    fill_missing_labels,
    union_users_and_movies,
    union_all,
)
from tasteflow.operators.scoring import score_pairs, with_vectors
from tasteflow.sources.storage import materialize, materialize_all


def compute_accuracy(
    ratings: DataFrame, model: FactorModel, *group_cols: str
) -> DataFrame:
    """Compute ``n_rows``, ``n_scored`` and ``rmse`` per group, weighting all scored rows equally.

    The two counts show how many ratings the model cannot score, which the RMSE alone would hide. For a trained model,
    ``baseline_rmse`` is the error of predicting its mean training rating for the same rows.
    """
    metrics = {"n_rows": F.count("*"), "n_scored": F.count("score")}
    if isinstance(model, TrainedModel):
        baseline_error = F.col("rating") - F.lit(model.mean_rating).cast("double")
        metrics["baseline_rmse"] = root_mean_square(
            F.when(F.isnotnull("score"), baseline_error)
        )
    metrics["rmse"] = root_mean_square(error())
    scored = score_pairs(ratings, model, keep_unknown=True)
    return scored.groupBy(*group_cols).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )


def compute_accuracy_by_split(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Run :func:`compute_accuracy` on each of the three splits, including empty ones."""
    report = compute_accuracy(with_split(ratings), model, "split_name")
    return fill_missing_labels(
        report, "split_name", SPLITS, counts=["n_rows", "n_scored"]
    )


def compute_accuracy_per_model(
    ratings: DataFrame, models: Sequence[TrainedModel]
) -> DataFrame:
    """Evaluate several models trained on the same ratings in a single pass.

    Similar to :func:`compute_accuracy`, but ``rmses`` holds one value per model.
    """

    def concat_features(key: str, factor_tables: list[DataFrame]) -> DataFrame:
        """Concatenate each key's vectors from all models, in model order."""
        indexed = union_all(
            factors.withColumn("model", F.lit(i))
            for i, factors in enumerate(factor_tables)
        )
        sorted_vectors = F.sort_array(F.collect_list(F.struct("model", "features")))
        return indexed.groupBy(key).agg(
            F.flatten(sorted_vectors.features).alias(f"by_{key}")
        )

    users, movies = materialize_all(
        concat_features("user_id", [model.users for model in models]),
        concat_features("movie_id", [model.movies for model in models]),
    )
    offsets = list(accumulate((model.rank for model in models), initial=0))
    products = list(
        map(
            "{} * {}".format,
            component_exprs("by_user_id", offsets[-1]),
            component_exprs("by_movie_id", offsets[-1]),
        )
    )
    errors = [
        F.expr(f"rating - ({' + '.join(products[start:end])})")
        for start, end in pairwise(offsets)
    ]
    has_vectors = F.isnotnull("by_user_id") & F.isnotnull("by_movie_id")
    baseline_error = F.col("rating") - F.lit(models[0].mean_rating).cast("double")
    return join_lookup_tables(ratings, "left", user_id=users, movie_id=movies).agg(
        F.count_if(has_vectors).alias("n_scored"),
        root_mean_square(F.when(has_vectors, baseline_error)).alias("baseline_rmse"),
        F.array(*map(root_mean_square, errors)).alias("rmses"),
    )


def compute_fanout_rmse(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Compute the RMSE per ``split_name`` as if ratings were joined to their predictions on user and movie.

    That join fans out a pair rated m times into m^2 rows. The same result is derived here from each pair's count and
    sum of squared errors, so a heavily duplicated pair needs only one row.
    """
    pair_count = F.col("m")
    report = (
        Groups.of(ratings, ["split_name", *PAIR_KEYS])
        .aggregate(
            score_pairs(ratings, model),
            F.count("*").alias("m"),
            F.sum(error() * error()).alias("squares"),
        )
        .groupBy("split_name")
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum(pair_count * pair_count).alias("n_compared"),
            F.sqrt(
                F.sum(pair_count * F.col("squares")) / F.sum(pair_count * pair_count)
            ).alias("rmse"),
        )
    )
    return fill_missing_labels(
        report, "split_name", SPLITS, counts=["n_pairs", "n_compared"]
    )


def evaluate_mean_baselines(ratings: DataFrame) -> DataFrame:
    """Compute the holdout RMSE of predicting the global, per-movie or per-user mean training rating."""
    train = ratings.where(is_train())
    user_means, movie_means = materialize_all(
        train.groupBy("user_id").agg(F.avg("rating").alias("user_mean")),
        train.groupBy("movie_id").agg(
            F.avg("rating").alias("movie_mean"), F.count("*").alias("n")
        ),
    )
    predictors = ["global_mean", "movie_mean", "user_mean"]
    global_mean = movie_means.agg(
        F.sum(F.col("movie_mean") * F.col("n")) / F.sum("n")
    ).scalar()
    metrics = [
        F.struct(
            F.count(name).alias("n"),
            root_mean_square(F.col("rating") - F.col(name)).alias("rmse"),
        ).alias(name)
        for name in predictors
    ]
    report = (
        join_lookup_tables(
            with_split(ratings.where(~is_train())),
            "left",
            user_id=user_means,
            movie_id=movie_means,
        )
        .withColumn("global_mean", global_mean)
        .groupBy("split_name")
        .agg(F.count("*").alias("n_rows"), *metrics)
    )
    return (
        fill_missing_labels(report, "split_name", HOLDOUT_SPLITS, counts=["n_rows"])
        .unpivot(["split_name", "n_rows"], predictors, "predictor", "scored")
        .selectExpr(
            "predictor",
            "split_name",
            "n_rows",
            "coalesce(scored.n, 0) AS n_scored",
            "scored.rmse",
        )
    )


def _activity_bucket(n_ratings: Column) -> Column:
    return (
        F.when(n_ratings >= 100, "many")
        .when(n_ratings >= 10, "some")
        .when(n_ratings >= 1, "few")
        .otherwise("none")
    )


def compute_errors_by_activity(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Compute validation errors, bucketed by the user's and movie's training rating counts: none, few, some or many."""
    train = ratings.where(is_train())
    bucket = _activity_bucket(F.col("n_ratings"))
    users, movies = materialize_all(
        *[
            vectors.join(rating_counts(train, key), key, "left").select(
                key, "features", bucket.alias(name)
            )
            for vectors, key, name in (
                (model.users, "user_id", "user_band"),
                (model.movies, "movie_id", "movie_band"),
            )
        ]
    )
    return (
        score_pairs(
            ratings.where(split_name() == VALIDATION),
            FactorModel(users, movies, model.rank),
        )
        .groupBy("user_band", "movie_band")
        .agg(
            F.count("*").alias("n_scored"),
            root_mean_square(error()).alias("rmse"),
            F.avg(F.abs(error())).alias("mae"),
            F.avg(error()).alias("mean_error"),
        )
    )


def compute_calibration(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Summarize actual ratings by predicted ``stars``: the score clipped to the scale and rounded to a half star."""
    clipped_score = F.least(
        F.greatest("score", F.lit(LOWEST_STARS)), F.lit(HIGHEST_STARS)
    )
    return (
        score_pairs(ratings, model)
        .groupBy((F.floor(2 * clipped_score + 0.5) / 2).alias("stars"))
        .agg(
            F.count("*").alias("n_scored"),
            F.avg("score").alias("mean_score"),
            F.avg("rating").alias("mean_rating"),
            F.avg((F.col("rating") >= MIN_LIKED_RATING).cast("int")).alias(
                "liked_share"
            ),
        )
    )


def measure_convergence(
    ratings: DataFrame, model: TrainedModel, tolerance: float = 0.001
) -> DataFrame:
    """Measure per ``side`` how far the vectors are from optimal for the training ``ratings``, given the other side.

    At the optimum, the mean of the error times the other side's vector equals the regularization times the vector
    itself. A vector's gap is the largest absolute difference between the two in any component.
    """
    scored = with_vectors(ratings, model)
    regularization = model.settings.regularization

    def compute_gaps(key: str, vector_col: str, fixed_col: str) -> DataFrame:
        components = zip(
            component_exprs(vector_col, model.rank),
            component_exprs(fixed_col, model.rank),
        )
        abs_gradient = array_from_exprs(
            f"abs(avg((rating - score) * {y} - {regularization}D * {x}))"
            for x, y in components
        )
        return scored.groupBy(key).agg(F.array_max(abs_gradient).alias("gap"))

    gaps = union_users_and_movies(
        compute_gaps("user_id", "user_vector", "movie_vector"),
        compute_gaps("movie_id", "movie_vector", "user_vector"),
    )
    return gaps.groupBy("side").agg(
        F.count("*").alias("n_vectors"),
        F.count_if(F.col("gap") > tolerance).alias("n_unsettled"),
        F.avg("gap").alias("mean_gap"),
        F.max("gap").alias("max_gap"),
    )


def compute_ranking_metrics(
    ratings: DataFrame,
    model: FactorModel,
    movies: DataFrame,
    ks: Sequence[int] = (10, 50),
) -> DataFrame:
    """Compute the mean precision, recall and NDCG of the model's recommendations at each cutoff in ``ks``.

    Recommendations exclude movies that the user rated in training or validation. A remaining candidate is relevant if
    the user liked it in the test split. Only users with at least one relevant candidate are evaluated.
    """
    is_test = split_name() == TEST
    seen = ratings.where(~is_test)
    seen_or_liked = ratings.where(~is_test | (F.col("rating") >= MIN_LIKED_RATING))
    liked = (
        seen_or_liked.groupBy(PAIR_KEYS)
        .agg(F.bool_and(is_test).alias("unseen"))
        .where("unseen")
        .select(PAIR_KEYS)
    )
    relevant = materialize(
        filter_to_catalogue(liked, filter_to_catalogue(model.movies, movies))
    )
    recommendations = recommend(
        filter_model_to_users(model, relevant), movies, seen, max(ks)
    )

    is_hit = F.col("place") <= F.col("k")
    per_user = (
        relevant.join(recommendations, PAIR_KEYS, "left")
        .join(model.users, "user_id", "left_semi")
        .withColumn("k", F.explode(F.lit(list(ks))))
        .groupBy("user_id", "k")
        .agg(
            F.count("*").alias("n_relevant"),
            F.count_if(is_hit).alias("n_hits"),
            F.sum(F.when(is_hit, 1 / F.log2(F.col("place") + 1)).otherwise(0.0)).alias(
                "gain"
            ),
        )
    )
    ideal_dcg = F.lit(
        list(
            accumulate(
                1 / math.log2(position + 1) for position in range(1, max(ks) + 1)
            )
        )
    )
    report = per_user.groupBy("k").agg(
        F.count("*").alias("n_users"),
        F.avg(F.col("n_hits") / F.col("k")).alias("precision_at_k"),
        F.avg(F.col("n_hits") / F.col("n_relevant")).alias("recall_at_k"),
        F.avg(
            F.col("gain")
            / F.element_at(ideal_dcg, F.least("k", "n_relevant").cast("int"))
        ).alias("ndcg_at_k"),
    )
    return fill_missing_labels(report, "k", ks, counts=["n_users"])
