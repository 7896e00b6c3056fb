"""Cold-start questionnaire for new users: question sampling, reply validation and offline evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.errors import error, root_mean_square
from tasteflow.functions.numbers import seeded_uniform
from tasteflow.functions.regression import Ridge
from tasteflow.functions.splits import is_train
from tasteflow.model import DEFAULT_SEED, FactorModel
from tasteflow.operators.catalogue import with_titles
from tasteflow.operators.least_squares import fit_users
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.operators.popularity import POPULAR_LIST_LENGTH, rating_counts
from tasteflow.operators.ratings import pair_totals
from tasteflow.operators.reports import top_k_overall
from tasteflow.operators.scoring import score_pairs
from tasteflow.sources.storage import materialize

QUESTION_SAMPLE_FRACTION = 0.2
REPLY_SCALE = (1, 5)


def sample_questions(
    pool: DataFrame,
    users: DataFrame,
    seed: int = DEFAULT_SEED,
    fraction: float = QUESTION_SAMPLE_FRACTION,
) -> DataFrame:
    """For each distinct user, sample each row of ``pool``, a small top-k list, with probability ``fraction``.

    Sampling is deterministic for a given seed, user and movie.
    """
    questions = pool.agg(F.collect_list(F.struct("*"))).scalar()
    candidates = (
        users.select("user_id")
        .distinct()
        .withColumn("pool", questions)
        .select("user_id", F.inline("pool"))
    )
    return candidates.where(seeded_uniform(seed, "user_id", "movie_id") < fraction)


def validate_replies(
    replies: DataFrame,
    movies: DataFrame,
    history: DataFrame,
    scale: tuple[int, int] = REPLY_SCALE,
) -> DataFrame:
    """Add the movie title, a ``status`` and warning flags to each parsed reply.

    ``off_scale`` flags accepted ratings outside ``scale``. ``id_taken`` flags respondents whose id already exists in
    the history, since their replies would be merged with that user's ratings.
    """
    known_users = materialize(
        history.select("user_id", F.lit(True).alias("known")).distinct()
    )
    return with_titles(
        join_lookup_tables(replies, "left", user_id=known_users), movies
    ).select(
        "reply_id",
        "user_id",
        "movie_id",
        "title",
        F.coalesce("reason", F.lit("accepted")).alias("status"),
        "rating",
        F.coalesce(~F.col("rating").between(*scale), F.lit(False)).alias("off_scale"),
        F.isnotnull("known").alias("id_taken"),
    )


def fold_in(ratings: DataFrame, movie_vectors: DataFrame, rank: int) -> DataFrame:
    """Fit vectors for the users in ``ratings`` against fixed movie vectors, without retraining the model."""
    return fit_users(Ridge(rank), pair_totals(ratings), movie_vectors)


def simulate_questionnaire(
    ratings: DataFrame, movie_vectors: DataFrame, rank: int
) -> DataFrame:
    """Compute the RMSE of questionnaire-only predictions by ``n_answered``, the number of questions answered.

    Each user's training ratings of the most rated movies serve as simulated answers. The user vectors folded in from
    these answers are evaluated on held-out ratings of all other movies.
    """
    pool = F.broadcast(
        materialize(
            top_k_overall(
                rating_counts(ratings), "n_ratings", "movie_id", POPULAR_LIST_LENGTH
            )
        )
    )
    answers = ratings.where(is_train()).join(pool, "movie_id", "left_semi")
    held_out = ratings.where(~is_train()).join(pool, "movie_id", "left_anti")
    model = FactorModel(
        materialize(fold_in(answers, movie_vectors, rank)), movie_vectors, rank
    )
    return (
        score_pairs(held_out, model)
        .groupBy(F.col("n_pairs").cast("int").alias("n_answered"))
        .agg(
            F.count_distinct("user_id").alias("n_users"),
            F.count("*").alias("n_scored"),
            root_mean_square(error()).alias("rmse"),
        )
    )
