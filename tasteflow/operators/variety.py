"""Rerank recommendation lists for genre diversity."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.operators.catalogue import parse_genres

RERANK_BATCH_SIZE = 256


def _compute_diversified_ranks(entries: pa.ListArray, per_genre: int) -> np.ndarray:
    """Compute the new rank of each entry by greedy selection, vectorized across all lists."""
    lengths = np.asarray(entries.value_lengths())
    genres = entries.flatten().field("genres")
    valid_mask = np.arange(lengths.max()) < lengths[:, None]
    genre_codes = np.asarray(genres.flatten().dictionary_encode().indices)
    genre_mask = np.zeros((*valid_mask.shape, genre_codes.max(initial=0) + 2), bool)
    genre_mask[
        *(
            np.repeat(indices, genres.value_lengths())
            for indices in np.nonzero(valid_mask)
        ),
        genre_codes,
    ] = True
    genre_mask[..., -1] = ~genre_mask.any(axis=2)

    list_indices = np.arange(len(lengths))
    ranks = np.zeros(valid_mask.shape, np.int32)
    genre_counts = np.zeros((len(lengths), 1, genre_mask.shape[2]), np.int16)
    for rank in range(1, valid_mask.shape[1] + 1):
        penalties = (genre_mask * (genre_counts // per_genre)).max(axis=2)
        selected = np.where(
            ranks > 0, np.inf, np.where(valid_mask, penalties, rank)
        ).argmin(axis=1)
        ranks[list_indices, selected] = rank
        genre_counts[:, 0] += genre_mask[list_indices, selected]
    return ranks[valid_mask]


def _rerank_batches(
    per_genre: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), RERANK_BATCH_SIZE):
            user_ids, entries = batch.slice(start, RERANK_BATCH_SIZE).columns
            row_user_ids = np.repeat(np.asarray(user_ids), entries.value_lengths())
            rows = pa.RecordBatch.from_struct_array(entries.flatten())
            yield rows.append_column("user_id", row_user_ids).append_column(
                "place", _compute_diversified_ranks(entries, per_genre)
            )


def diversify_by_genre(
    recommendations: DataFrame, movies: DataFrame, per_genre: int = 2
) -> DataFrame:
    """Rerank each user's recommendations, penalizing a genre once for every ``per_genre`` of its movies selected.

    A movie counts towards all its ``genres`` and takes their highest penalty; movies with no genre form one extra genre.
    Each position goes to the best remaining movie with the lowest penalty. ``model_place`` holds the original rank.
    """
    entry = F.struct(
        F.col("place").alias("model_place"),
        "movie_id",
        "score",
        parse_genres().alias("genres"),
    )
    schema = "model_place int, movie_id bigint, score double, genres array<string>, user_id bigint, place int"
    return (
        recommendations.join(movies.select("movie_id", "genres"), "movie_id", "left")
        .repartition("user_id")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .mapInArrow(partial(_rerank_batches, per_genre), schema)
        .select(
            "user_id",
            "place",
            "movie_id",
            F.array_join("genres", "|").alias("genres"),
            "score",
            "model_place",
        )
    )
