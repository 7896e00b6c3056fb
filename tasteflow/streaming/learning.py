"""Online learning jobs: refresh recommendations from personal ratings, and update the model from new ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.functions.regression import Ridge
from tasteflow.functions.vectors import component_exprs, array_from_exprs
from tasteflow.model import OTHER_KEY, FactorModel, TrainedModel
from tasteflow.operators import least_squares
from tasteflow.operators.catalogue import filter_to_catalogue, with_titles
from tasteflow.operators.evaluation import compute_accuracy
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.operators.matching import TopKSearch, find_top_matches
from tasteflow.operators.ratings import PAIR_KEYS, repartition_by_user, pair_totals
from tasteflow.operators.recommend import LIST_LENGTH
from tasteflow.operators.reports import union_users_and_movies
from tasteflow.sources.storage import join_path, materialize, materialize_all
from tasteflow.sources.upserts import UpsertTable, appended, newest_by, summed_by
from tasteflow.streaming.runner import for_each_batch

REPLY_SCHEMA = "user_id bigint, movie_id bigint, n bigint, total double"
RECOMMENDATIONS_SCHEMA = (
    "user_id bigint, entries array<struct<place: int, movie_id: bigint, score: double>>"
)
SCORE_DECIMALS = 6

PROGRESS_SCHEMA = "batch string, n_rows bigint, n_scored bigint, rmse double"
# Strength of the regularization towards the previous vector.
PRIOR_WEIGHT = 1.0


def recommendations_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the output table of :func:`refresh_personal_recommendations`."""
    return UpsertTable(
        spark, join_path(output, "lists"), RECOMMENDATIONS_SCHEMA, newest_by("user_id")
    )


def vectors_table(spark: SparkSession, output: str, key: str) -> UpsertTable:
    """Return the vector table maintained by :func:`train_online`, keyed by ``user_id`` or ``movie_id``."""
    schema = f"{key} bigint, n_ratings bigint, features array<double>, evidence array<double>"
    return UpsertTable(
        spark, join_path(output, f"vectors_by_{key}"), schema, newest_by(key)
    )


def refresh_personal_recommendations(
    personal_ratings: DataFrame,
    movie_vectors: DataFrame,
    rank: int,
    movies: DataFrame,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each user's recommendations in ``lists``, from a stream of personal ratings and fixed movie vectors.

    Each micro-batch refits only the users it contains, using all their personal ratings so far. A user's
    recommendations are stored as one row, so an upsert replaces the entire list.
    """
    spark = personal_ratings.sparkSession
    rating_totals = UpsertTable(
        spark, join_path(output, "replies"), REPLY_SCHEMA, summed_by(*PAIR_KEYS)
    )
    recommendations = recommendations_table(spark, output)
    search = TopKSearch("user_id", "movie_id", rank, LIST_LENGTH, SCORE_DECIMALS)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        rating_totals.upsert(pair_totals(batch_df), label)
        batch_users = rating_totals.batch(label).select("user_id").distinct()
        user_history = materialize(rating_totals.read(keys=batch_users))
        user_vectors = least_squares.fit_users(Ridge(rank), user_history, movie_vectors)
        top_matches = find_top_matches(
            user_vectors,
            filter_to_catalogue(movie_vectors, movies),
            user_history,
            search,
        )
        user_entries = top_matches.groupBy("user_id").agg(
            F.collect_list(F.struct("place", "movie_id", "score")).alias("entries")
        )
        recommendations.upsert(batch_users.join(user_entries, "user_id", "left"), label)

    for_each_batch(personal_ratings, process_batch, output, interval)
    return with_titles(
        recommendations.read().select("user_id", F.inline("entries")), movies
    )


def _compute_moment_updates(
    ridge: Ridge, totals: DataFrame, key: str, fixed_factors: DataFrame
) -> DataFrame:
    """Compute the rating count (``n_gained``) and moments (``gained``) to add per ``key``, given ``fixed_factors``."""
    other_key = OTHER_KEY[key]
    return (
        join_lookup_tables(
            totals, **{other_key: fixed_factors.select(other_key, "features")}
        )
        .groupBy(key)
        .agg(
            F.sum("n").alias("n_gained"),
            least_squares.moments(ridge, fixed_factors).alias("gained"),
        )
    )


class _OnlineFactors:
    """The user or movie vectors of an online model, stored with their moments (sufficient statistics)."""

    def __init__(
        self,
        output: str,
        key: str,
        start: FactorModel,
        history: DataFrame | None,
        ridge: Ridge,
    ):
        self._key, self._ridge = key, ridge
        factors, fixed_factors = (
            (start.users, start.movies)
            if key == "user_id"
            else (start.movies, start.users)
        )
        self.table = vectors_table(factors.sparkSession, output, key)
        if not self.table.holds("start"):
            if history is None:
                factors = factors.withColumn(
                    "gained", F.lit(None).cast("array<double>")
                )
            else:
                history_totals = history.selectExpr(
                    *PAIR_KEYS, "1L AS n", "rating AS total"
                )
                factors = factors.join(
                    _compute_moment_updates(ridge, history_totals, key, fixed_factors),
                    key,
                    "left",
                )
            columns = [
                key,
                "0L AS n_ratings",
                "CAST(features AS array<double>)",
                "gained AS evidence",
            ]
            self.table.upsert(factors.selectExpr(*columns), "start")
        # Initialize unseen ids with the mean vector, or with a constant vector if the initial model is empty.
        mean_exprs = [
            f"coalesce(avg({x}), {1 / axis}D)"
            for axis, x in enumerate(component_exprs("features", ridge.rank), 1)
        ]
        self._newcomer = (
            self.table.batch("start").agg(array_from_exprs(mean_exprs)).first()[0]
        )

    def state_of(self, totals: DataFrame) -> DataFrame:
        """Return the stored rows for the ids in a batch. Unseen ids get the default vector and a null ``n_ratings``."""
        ids = totals.select(self._key).distinct()
        state = ids.join(self.table.read(keys=ids), self._key, "left")
        return state.withColumn(
            "features", F.coalesce("features", F.lit(self._newcomer))
        )

    def learn(
        self,
        totals: DataFrame,
        factors: DataFrame,
        fixed_factors: DataFrame,
        label: str,
    ) -> DataFrame:
        """Refit ``factors`` with a batch, holding ``fixed_factors`` constant. Upsert and return the updated rows."""
        summed_moments = F.zip_with("evidence", "gained", lambda old, new: old + new)
        regularized_moments = least_squares.regularize_towards(
            self._ridge, "evidence", "features", PRIOR_WEIGHT
        )
        updated_factors = (
            _compute_moment_updates(self._ridge, totals, self._key, fixed_factors)
            .join(factors, self._key)
            .withColumn("n_ratings", F.zeroifnull("n_ratings") + F.col("n_gained"))
            .withColumn("evidence", F.coalesce(summed_moments, "gained"))
            .withColumn(
                "features", least_squares.solve(self._ridge, regularized_moments)
            )
        )
        self.table.upsert(updated_factors, label)
        return self.table.batch(label)


def training_progress_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table where :func:`train_online` logs its accuracy on each batch, measured before training on it."""
    return UpsertTable(spark, join_path(output, "progress"), PROGRESS_SCHEMA, appended)


def train_online(
    ratings: DataFrame,
    start: FactorModel,
    output: str,
    interval: str | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Update a model between full retrainings. Return its vectors with their streamed rating counts (``n_ratings``).

    Each micro-batch runs one alternating least squares step, first for its users and then for its movies, including
    unseen ones. Earlier ratings keep their full weight through each vector's stored moments, regardless of batch
    boundaries, and are never reread.

    ``history`` contains the ratings that ``start`` was trained on and that the stream does not replay. It is read once
    to initialize the moments, so that a few new ratings cannot outweigh hundreds of historical ones.
    """
    ridge = Ridge(start.rank)
    if isinstance(start, TrainedModel):
        if history is None:
            raise ValueError(
                "A trained model needs its history, or it forgets it. Pass no rows if the stream has it."
            )
        ridge = Ridge(start.rank, start.settings.regularization)
    users, movies = (
        _OnlineFactors(output, key, start, history, ridge) for key in PAIR_KEYS
    )
    progress = training_progress_table(ratings.sparkSession, output)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        totals = materialize(repartition_by_user(pair_totals(batch_df)))
        user_state, movie_state = materialize_all(
            users.state_of(totals), movies.state_of(totals)
        )
        known_factors = (
            df.where(F.isnotnull("n_ratings")).drop("n_ratings", "evidence")
            for df in (user_state, movie_state)
        )
        progress.upsert(
            compute_accuracy(
                batch_df, FactorModel(*known_factors, start.rank)
            ).withColumn("batch", F.lit(label)),
            label,
        )
        updated_users = users.learn(totals, user_state, movie_state, label)
        movies.learn(totals, movie_state, updated_users, label)

    for_each_batch(
        ratings.select(*PAIR_KEYS, "rating"), process_batch, output, interval
    )
    vectors = union_users_and_movies(users.table.read(), movies.table.read())
    return vectors.select(
        "side", "entity_id", "n_ratings", F.col("features").cast("array<float>")
    )
