"""Association rule mining over liked movies: users who liked a set of movies also liked another.

Frequent itemsets grow by one movie per pass over the users' baskets. Each task counts its own users and emits only
partial counts, so baskets are never reshuffled, however popular a movie is. This is the Count Distribution algorithm
from Agrawal and Shafer, "Parallel mining of association rules" (1996).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.arrays import to_list_array, to_ragged
from tasteflow.functions.numbers import hash_block
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.operators.ratings import MIN_LIKED_RATING, PAIR_KEYS, current_ratings
from tasteflow.operators.reports import union_all
from tasteflow.sources.storage import materialize

# Candidates are split across passes to limit each pass to about this many counters, which also bounds its broadcast.
COUNTERS_PER_PASS = 4_000_000


def _count_extensions(
    baskets: DataFrame, prefix_groups: list[tuple[list[int], list[int]]]
) -> DataFrame:
    """Count the per-partition support (``n_users``) of each itemset made of a group's prefix and two of its suffixes.

    All prefixes must have the same length.
    """
    broadcast_groups = baskets.sparkSession.sparkContext.broadcast(prefix_groups)

    def count_support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        movie_ids = np.unique(
            [
                movie_id
                for prefix, suffixes in broadcast_groups.value
                for movie_id in prefix + suffixes
            ]
        )
        group_indices = [
            tuple(np.searchsorted(movie_ids, ids) for ids in group)
            for group in broadcast_groups.value
        ]
        counters = [
            np.zeros((len(suffixes), len(suffixes)), np.int64)
            for _, suffixes in group_indices
        ]
        for batch in batches:
            (sizes, liked_ids), like_matrix = to_ragged(batch["liked"]), np.zeros(
                (len(movie_ids), len(batch)), bool
            )
            is_candidate = np.isin(liked_ids, movie_ids)
            like_matrix[
                np.searchsorted(movie_ids, liked_ids[is_candidate]),
                np.repeat(np.arange(len(batch)), sizes)[is_candidate],
            ] = True
            for (prefix, suffixes), counter in zip(group_indices, counters):
                suffix_likes = like_matrix[
                    np.ix_(suffixes, like_matrix[prefix].all(axis=0))
                ].astype(np.float32)
                counter += (suffix_likes @ suffix_likes.T).astype(np.int64)
        itemsets, n_users = [], []
        for (prefix, suffixes), counter in zip(group_indices, counters):
            pairs = np.argwhere(np.triu(counter, 1))
            itemsets.append(
                movie_ids[
                    np.hstack([np.tile(prefix, (len(pairs), 1)), suffixes[pairs]])
                ]
            )
            n_users.append(counter[*pairs.T])
        yield pa.record_batch(
            {
                "ids": to_list_array(np.vstack(itemsets)),
                "n_users": np.concatenate(n_users),
            }
        )

    return baskets.mapInArrow(count_support, "ids array<bigint>, n_users bigint")


def _find_frequent_itemsets(likes: DataFrame, min_users: int) -> DataFrame:
    """Return every set of movies liked by at least ``min_users``, as sorted ``ids`` with its support in ``n_users``.

    Baskets contain only movies that are frequent on their own, which bounds their size. Itemsets that differ only in
    their last movie form a prefix group, and each pair in a group generates a candidate that is one movie larger.
    """
    is_frequent = F.col("n_users") >= min_users
    frequent_movies = materialize(
        likes.groupBy("movie_id").agg(F.count("*").alias("n_users")).where(is_frequent)
    )
    by_user = join_lookup_tables(likes, "left_semi", movie_id=frequent_movies).groupBy(
        "user_id"
    )
    baskets = materialize(
        by_user.agg(F.collect_list("movie_id").alias("liked")).select("liked")
    )
    levels = [frequent_movies.select(F.array("movie_id").alias("ids"), "n_users")]
    while True:
        by_prefix = levels[-1].groupBy(
            F.slice("ids", 1, len(levels) - 1).alias("prefix")
        )
        suffixes = F.sort_array(F.collect_list(F.element_at("ids", -1))).alias(
            "endings"
        )
        prefix_groups = materialize(by_prefix.agg(suffixes).where("size(endings) > 1"))
        (n_passes,) = prefix_groups.agg(
            F.ceil(F.sum(F.size("endings") ** 2) / COUNTERS_PER_PASS)
        ).first()
        if not n_passes:
            return union_all(levels)
        eligible_baskets = baskets.where(F.size("liked") > len(levels))
        buckets = (
            prefix_groups.where(hash_block("prefix", n_passes) == index).collect()
            for index in range(n_passes)
        )
        counts = (
            _count_extensions(eligible_baskets, list(map(tuple, bucket))).groupBy("ids")
            for bucket in buckets
            if bucket
        )
        frequent_itemsets = (
            grouped.agg(F.sum("n_users").alias("n_users")).where(is_frequent)
            for grouped in counts
        )
        levels.append(union_all(map(materialize, frequent_itemsets)))


def association_rules(
    ratings: DataFrame,
    min_users: int = 10,
    min_percent: int = 1,
    min_confidence: float = 0.5,
) -> DataFrame:
    """The rules from a set of movies, ``liked_ids``, to one more ``movie_id``, by the users' current ratings.

    ``n_users`` like all of them, and must be ``min_users`` and ``min_percent`` of the users who like anything.
    ``confidence`` is their share of those who like the set, and ``lift`` compares that with the movie's share of all.
    """
    likes = materialize(
        current_ratings(ratings)
        .where(F.col("rating") >= MIN_LIKED_RATING)
        .select(PAIR_KEYS)
    )
    n_users_with_likes = likes.select("user_id").distinct().count()
    itemsets = _find_frequent_itemsets(
        likes, max(min_users, math.ceil(n_users_with_likes * min_percent / 100))
    )

    def build_antecedent_expr(ids_expr: str) -> str:
        return f"array_join(CAST({ids_expr} AS array<string>), ',') AS liked_ids"

    exploded = itemsets.where("size(ids) > 1").withColumn("movie_id", F.explode("ids"))
    rules = join_lookup_tables(
        exploded.selectExpr(
            build_antecedent_expr("array_remove(ids, movie_id)"), "movie_id", "n_users"
        ),
        liked_ids=itemsets.selectExpr(
            build_antecedent_expr("ids"), "n_users AS n_liking_set"
        ),
        movie_id=itemsets.where("size(ids) = 1").selectExpr(
            "ids[0] AS movie_id", "n_users AS n_liking_movie"
        ),
    )
    confidence = F.col("n_users") / F.col("n_liking_set")
    lift = confidence * n_users_with_likes / F.col("n_liking_movie")
    return rules.where(confidence >= min_confidence).select(
        "liked_ids",
        "movie_id",
        "n_users",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )
