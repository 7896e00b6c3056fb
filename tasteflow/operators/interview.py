"""An adaptive cold-start questionnaire: a decision tree that picks each question based on the previous answers.

Existing users serve as proxies for new ones. Their answer for a movie is liked (L), disliked (D) or unseen (U), and
each node is identified by the ``path`` of answers that leads to it. Each node splits on the popular movie that best
separates its users' preferences. The approach follows Golbandi, Koren and Lempel, "Adaptive Bootstrapping of
Recommender Systems Using Decision Trees" (2011). Here preferences are latent factor vectors (``taste``), so growing the
tree by one level takes one aggregation over the users and none over the ratings.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.errors import root_mean_square
from tasteflow.functions.splits import is_train
from tasteflow.functions.vectors import component_exprs, dot, array_from_exprs
from tasteflow.model import RANK12, AlsSettings, FactorModel
from tasteflow.operators.catalogue import filter_to_catalogue, with_titles
from tasteflow.operators.least_squares import gram_matrix
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.operators.popularity import POPULAR_LIST_LENGTH, rating_counts
from tasteflow.operators.ratings import MIN_LIKED_RATING, current_ratings
from tasteflow.operators.recommend import recommend
from tasteflow.operators.reports import create_literal_table, top_k_overall
from tasteflow.operators.training import train_model
from tasteflow.sources.storage import materialize

LIKED, DISLIKED, UNSEEN = "L", "D", "U"
# The tree is built on the driver from collected sums and then broadcast. Its size triples with every question.
MAX_QUESTIONS = 6
# Each node's taste vector is shrunk towards its parent's, which is weighted as this many ratings.
PARENT_WEIGHT = 200.0
SUGGESTIONS_PER_NODE = 10
TREE_SCHEMA = "node_id bigint, path string, n_users bigint, ask_id bigint, asked array<bigint>, taste array<double>"


@dataclass
class _Node:
    """A tree node. ``sums`` holds its user count, rating count and sum of user vectors weighted by rating count."""

    sums: np.ndarray
    taste: np.ndarray
    asked: tuple[int, ...] = ()
    question: int | None = None

    def children(
        self, movie_id: int, sums_by_answer: dict[str, np.ndarray]
    ) -> dict[str, "_Node"]:
        """Return the child nodes from splitting on a movie, given the sums for the users who like or dislike it."""
        child_sums = {
            answer: sums_by_answer.get(answer, np.zeros_like(self.sums))
            for answer in (LIKED, DISLIKED)
        }
        child_sums[UNSEEN] = self.sums - child_sums[LIKED] - child_sums[DISLIKED]
        return {
            answer: _Node(
                sums,
                (sums[2:] + PARENT_WEIGHT * self.taste) / (sums[1] + PARENT_WEIGHT),
                (*self.asked, movie_id),
            )
            for answer, sums in child_sums.items()
        }

    def explained(self, gram: np.ndarray) -> float:
        """Return how much the node's taste vector reduces the squared error against its users' predicted ratings."""
        return self.taste @ gram @ (2 * self.sums[2:] - self.sums[1] * self.taste)


def _build_user_answers(
    ratings: DataFrame, model: FactorModel, question_pool: DataFrame
) -> DataFrame:
    """Return one row per user with their vector, rating count and ``answers`` for the movies in the question pool."""
    answer = F.struct(
        "movie_id",
        F.when(F.col("rating") >= MIN_LIKED_RATING, LIKED).otherwise(DISLIKED),
    )
    answers = F.map_from_entries(F.collect_list(F.when(F.isnotnull("place"), answer)))
    return (
        ratings.join(question_pool.select("movie_id", "place"), "movie_id", "left")
        .groupBy("user_id")
        .agg(F.count("*").alias("weight"), answers.alias("answers"))
        .join(model.users, "user_id")
    )


def _grow_tree(
    users: DataFrame, gram: np.ndarray, n_questions: int
) -> tuple[dict[str, _Node], DataFrame]:
    """Grow the tree level by level. Return its nodes keyed by path, and the users with their answer ``path``."""
    weighted_sums = [
        f"sum(weight * {component})"
        for component in component_exprs("features", len(gram))
    ]
    sums = array_from_exprs(["double(count(*))", "double(sum(weight))", *weighted_sums])
    root_sums = np.array(users.agg(sums).first()[0], dtype=np.float64)
    users = users.withColumn("path", F.lit(""))
    tree = {"": _Node(root_sums, root_sums[2:] / root_sums[1])} if root_sums[0] else {}

    for depth in range(n_questions):
        answers = users.where(F.length("path") == depth).select(
            "*", F.explode("answers").alias("movie_id", "answer")
        )
        candidates = defaultdict(lambda: defaultdict(dict))
        for path, movie_id, answer, values in (
            answers.groupBy("path", "movie_id", "answer").agg(sums).collect()
        ):
            if movie_id not in tree[path].asked:
                candidates[path][movie_id][answer] = np.array(values)
        for path, by_movie in candidates.items():
            splits = {
                movie_id: tree[path].children(movie_id, by_movie[movie_id])
                for movie_id in sorted(by_movie)
            }
            best_id = max(
                splits,
                key=lambda movie_id: sum(
                    node.explained(gram) for node in splits[movie_id].values()
                ),
            )
            tree[path].question = best_id
            tree.update(
                {path + answer: node for answer, node in splits[best_id].items()}
            )
        questions = create_literal_table(
            users.sparkSession,
            [(p, tree[p].question) for p in candidates],
            "path string, ask_id bigint",
        )
        user_answer = F.when(
            F.isnotnull("ask_id"),
            F.coalesce(F.try_element_at("answers", "ask_id"), F.lit(UNSEEN)),
        )
        users = users.join(F.broadcast(questions), "path", "left")
        users = users.withColumn("path", F.concat_ws("", "path", user_answer)).drop(
            "ask_id"
        )
    return tree, users


def _recommend_per_node(
    nodes: DataFrame, model: FactorModel, movies: DataFrame
) -> DataFrame:
    """Return the top movies for each node, excluding those already asked about on its path."""
    pseudo_users = nodes.select(
        F.col("node_id").alias("user_id"), F.col("taste").alias("features"), "asked"
    )
    asked = pseudo_users.select("user_id", F.explode("asked").alias("movie_id"))
    suggestions = recommend(
        FactorModel(pseudo_users, model.movies, model.rank),
        movies,
        asked,
        SUGGESTIONS_PER_NODE,
    )
    ranked_ids = F.sort_array(F.collect_list(F.struct("place", "movie_id")))["movie_id"]
    return suggestions.groupBy(F.col("user_id").alias("node_id")).agg(
        ranked_ids.alias("suggested_ids")
    )


def _compute_node_errors(
    nodes: DataFrame, users: DataFrame, holdout: DataFrame, model: FactorModel
) -> DataFrame:
    """Compute the RMSE of each node's taste vector on the holdout ratings of the users who reach that node."""
    return (
        join_lookup_tables(
            holdout,
            user_id=materialize(users.select("user_id", "path")),
            movie_id=model.movies,
        )
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.length("path"))))
        .withColumn("path", F.left("path", "depth"))
        .join(F.broadcast(nodes), "path")
        .withColumn("error", F.col("rating") - dot("taste", "features", model.rank))
        .groupBy("node_id")
        .agg(
            F.count("*").alias("n_scored"),
            root_mean_square(F.col("error")).alias("rmse"),
        )
    )


def train_interview_tree(
    ratings: DataFrame,
    movies: DataFrame,
    n_questions: int = 5,
    settings: AlsSettings = RANK12,
) -> DataFrame:
    """Fit the tree on the training split and return one row per node.

    To run an interview, look up the ``path`` of the answers so far, starting from the empty path. Then ask about
    ``ask_id``, or stop and recommend ``suggested_ids``. ``rmse`` is the error when stopping at that node, measured on
    ``n_scored`` holdout ratings of movies outside the question pool.
    """
    if not 1 <= n_questions <= MAX_QUESTIONS:
        raise ValueError(
            f"An interview has 1 to {MAX_QUESTIONS} questions, not {n_questions}."
        )
    train = materialize(current_ratings(ratings.where(is_train())))
    model = train_model(train, settings)
    counts = materialize(filter_to_catalogue(rating_counts(train), movies))
    question_pool = F.broadcast(
        top_k_overall(counts, "n_ratings", "movie_id", POPULAR_LIST_LENGTH)
    )
    # Measure the distance between taste vectors by their predictions, weighting each movie by its rating count.
    gram = gram_matrix(
        model.movies.join(counts, "movie_id"), model.rank, weight="n_ratings"
    )

    tree, users = _grow_tree(
        materialize(_build_user_answers(train, model, question_pool)), gram, n_questions
    )
    rows = [
        (
            node_id,
            path,
            int(node.sums[0]),
            node.question,
            list(node.asked),
            node.taste.tolist(),
        )
        for node_id, (path, node) in enumerate(tree.items())
    ]
    nodes = create_literal_table(ratings.sparkSession, rows, TREE_SCHEMA)
    holdout = ratings.where(~is_train()).join(question_pool, "movie_id", "left_anti")
    report = (
        nodes.join(_recommend_per_node(nodes, model, movies), "node_id", "left")
        .join(_compute_node_errors(nodes, users, holdout, model), "node_id", "left")
        .select(
            "path",
            F.length("path").alias("n_answers"),
            "n_users",
            "ask_id",
            "suggested_ids",
            "n_scored",
            "rmse",
        )
    )
    return with_titles(
        report.fillna(0, ["n_scored"]), movies, key="ask_id", title="ask_title"
    )
