"""Tests for user indexing, medians and splits, using more partitions than small inputs would get by default."""

import numpy as np
import pandas as pd
import pytest

from tasteflow.functions.splits import TRAIN
from tasteflow.operators import numbering
from tasteflow.operators.medians import exact_medians
from tasteflow.operators.reports import create_literal_table
from tasteflow.operators.splits import count_splits, build_splits
from tasteflow.operators.summaries import summarise_movies
from tests.support import assert_same_rows, to_sorted_tuples

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"


@pytest.fixture
def many_partitions(spark_settings):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "23",
    }
    with spark_settings(settings):
        yield


def users(spark, user_ids):
    return create_literal_table(spark, [(user,) for user in user_ids], "user_id bigint")


def test_user_index_is_contiguous_with_known_users_first(spark, many_partitions):
    known_ids = [2**40, *range(0, 600, 2)]
    incoming_ids = [None, -(2**40), *range(500), *range(500)]
    expected = sorted(known_ids) + sorted(set(incoming_ids) - set(known_ids) - {None})
    index = numbering.index_users(users(spark, known_ids), users(spark, incoming_ids))
    assert to_sorted_tuples(index) == sorted(
        (user, i, user not in known_ids) for i, user in enumerate(expected)
    )


def test_user_index_overflow_raises_descriptive_error(spark, monkeypatch):
    monkeypatch.setattr(numbering, "MAX_NUMBERS", 3)
    with pytest.raises(
        numbering.TooManyIdsError, match="4 ids do not fit into 32-bit numbers"
    ):
        numbering.index_users(users(spark, [1, 2]), users(spark, [2, 3, 4]))


def test_medians_are_exact_for_groups_that_span_partitions(spark, many_partitions):
    rng = np.random.default_rng(5)
    groups = [rng.normal(size=size) for size in (1, 2, 3, 2_000, 2_001)]
    groups += [rng.integers(1, 6, size=size) for size in (4, 10, 501)] + [
        [1] * 300 + [5] * 300
    ]
    pdf = pd.DataFrame(
        [(key, float(x)) for key, group in enumerate(groups) for x in group],
        columns=["key", "value"],
    )
    expected = pdf.groupby("key").value.median().rename("median").reset_index()
    assert_same_rows(
        exact_medians(spark.createDataFrame(pdf), "key", "value"), expected
    )


def test_median_interpolates_across_partition_boundary(spark, many_partitions):
    df = create_literal_table(
        spark, [(1, value) for value in (1.0, 2.0, 4.0, 8.0)], "key int, value double"
    )
    assert to_sorted_tuples(exact_medians(df, "key", "value")) == [(1, 3.0)]


def test_median_is_weighted_by_frequency_column(spark, many_partitions):
    df = create_literal_table(
        spark, [(1, 1.0, 5), (1, 2.0, 1), (1, 9.0, 4)], "key int, value double, n int"
    )
    assert to_sorted_tuples(exact_medians(df, "key", "value", frequency="n")) == [
        (1, 1.5)
    ]


def test_summarise_movies_scans_ratings_once(spark):
    rating_rows = [(1, 7, 5.0, 0)] * 4 + [
        (2, 7, 0.0, 0),
        (1, 8, 1e9 + 1, 0),
        (2, 8, 1e9 + 3, 0),
    ]
    n_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    ratings = create_literal_table(spark, rating_rows, RATINGS_SCHEMA).mapInArrow(
        count_reads, RATINGS_SCHEMA
    )
    movies = create_literal_table(
        spark, [(7, "Rated"), (9, "Unrated")], "movie_id bigint, title string"
    )
    assert sorted(map(tuple, summarise_movies(ratings, movies).collect())) == [
        (7, True, "Rated", 5, 2, 4.0, 2.0, 5.0, 2.5),
        (8, False, None, 2, 2, 1e9 + 2, 1.0, 1e9 + 2, 1e9 + 2),
        (9, True, "Unrated", 0, 0, None, None, None, None),
    ]
    assert n_read.value == len(rating_rows)


def test_personal_ratings_can_be_excluded_from_held_out_splits(spark):
    ratings = create_literal_table(
        spark, [(1, 1, 3.0, ts) for ts in (-17, 0, 5, 6, 7)], RATINGS_SCHEMA
    )
    personal_ratings = create_literal_table(spark, [(0, 1, 4.0, None)], RATINGS_SCHEMA)
    assert to_sorted_tuples(
        count_splits(build_splits(ratings, personal_ratings, personal_in=[TRAIN]))
    ) == [
        ("test", 0, 0, 0),
        ("train", 3, 1, 4),
        ("validation", 2, 0, 2),
    ]
