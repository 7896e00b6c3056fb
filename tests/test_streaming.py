"""Streaming tests: each job processes several batches of shuffled rows, restarts between them and replays one batch."""

import random
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tasteflow.functions.splits import is_train
from tasteflow.model import AlsSettings
from tasteflow.operators.parsing import replies_to_ratings
from tasteflow.operators.ratings import filter_valid_ratings
from tasteflow.operators.training import train_model
from tasteflow.plans import streams
from tasteflow.plans.inputs import read_movies, read_ratings, read_stored_model
from tasteflow.session import task_count
from tasteflow.sources.tables import stream_table
from tasteflow.sources.text import stream_lines
from tasteflow.streaming import counts, learning, loading, requests, runner
from tasteflow.streaming.runner import (
    STATE_SETTINGS,
    deduplicate_stream,
    for_each_batch,
)
from tests.awkward import EPOCH, WEEK, make_edge_case_tables
from tests.support import (
    assert_same_rows,
    brute_force_recommendations,
    read_catalogue_vectors,
    get_executed_plan,
    to_pandas,
    user_movie_pairs,
    read_personal_ratings,
    predict_ratings,
    solve_ridge_vectors,
    rmse,
    run_sql,
    read_stored_vectors,
    to_sorted_tuples,
    read_usable_ratings,
    vectors_by_id,
    write_rows,
)

N_BATCHES = 3


def delete_last_commit(output):
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before Spark commits it."""
    last_commit = max(
        Path(output, "_checkpoint", "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


class IncrementalSource:
    """A landing directory that receives the edge-case tables one batch at a time."""

    def __init__(self, spark, awkward_data, folder):
        self.spark, self.folder = spark, str(folder)
        self.model = read_stored_model(spark, awkward_data)
        self.movies = read_movies(spark, awkward_data)

    def stream(self, table_name):
        return stream_table(self.spark, self.folder, table_name)

    @property
    def ratings(self):
        return filter_valid_ratings(self.stream("ratings"))

    def run(self, job, output, crash=True):
        tables = make_edge_case_tables()
        for batch_id in range(N_BATCHES):
            for table_name in (
                "ratings",
                "score_requests",
                "personal_scores",
                "log_lines",
            ):
                shuffled = random.Random(0).sample(
                    tables[table_name], len(tables[table_name])
                )
                write_rows(self.folder, table_name, shuffled[batch_id::N_BATCHES])
            result = job(self, output)
            if crash and batch_id == 1:
                delete_last_commit(output)
        return result


@pytest.fixture
def feed(spark, awkward_data, tmp_path):
    return IncrementalSource(spark, awkward_data, tmp_path / "landing")


JOBS = {
    "current ratings": (
        lambda feed, output: loading.track_current_ratings(feed.ratings, output),
        streams.CURRENT_RATINGS_SQL,
    ),
    "line counts": (
        lambda feed, output: counts.track_line_counts(feed.stream("log_lines"), output),
        streams.LINES_PER_FILE_SQL,
    ),
    "split profile": (
        lambda feed, output: counts.track_split_profile(feed.ratings, output),
        streams.SPLIT_PROFILE_SQL,
    ),
    "most rated": (
        lambda feed, output: counts.track_most_rated(feed.ratings, feed.movies, output),
        streams.MOST_RATED_DEDUPLICATED_SQL,
    ),
    "trending": (
        lambda feed, output: counts.track_trending(feed.ratings, output),
        streams.TRENDING_SQL,
    ),
    "error monitor": (
        lambda feed, output: counts.monitor_errors(feed.ratings, feed.model, output),
        streams.MONTHLY_ERRORS_SQL,
    ),
    "responses": (
        lambda feed, output: requests.serve_requests(
            feed.stream("score_requests"), feed.model, output
        ),
        streams.RESPONSES_SQL,
    ),
    "outcomes": (
        lambda feed, output: requests.track_outcomes(
            feed.stream("score_requests"), feed.ratings, output
        ),
        streams.OUTCOMES_SQL,
    ),
}


@pytest.mark.parametrize(("job", "sql"), JOBS.values(), ids=JOBS)
def test_restarts_and_replays_do_not_change_results(
    spark, awkward_data, feed, output, job, sql
):
    assert_same_rows(feed.run(job, output), run_sql(awkward_data, sql))
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_counts_are_exact_with_non_monotonic_batch_times(
    awkward_data, feed, output, monkeypatch
):
    batch_times = iter([3_000, 1_000, 2_000])
    monkeypatch.setattr(
        counts,
        "with_batch_time",
        lambda stream: stream.withColumn("batch_time", F.lit(next(batch_times))),
    )
    job, sql = JOBS["split profile"]
    assert_same_rows(feed.run(job, output, crash=False), run_sql(awkward_data, sql))
    assert len(list(Path(output, "report").glob("edition=*/_SUCCESS"))) == N_BATCHES


def read_stream_state(spark, output):
    return spark.read.format("statestore").load(f"{output}/_checkpoint")


def test_high_volume_hour_is_balanced_over_one_state_row_per_task(spark, feed, output):
    write_rows(
        feed.folder,
        "ratings",
        [(1, 7, 4.0, ts, None) for ts in range(3_600, 7_200)] * 2,
    )
    assert to_sorted_tuples(
        counts.track_most_rated(feed.ratings, feed.movies, output).select("n_ratings")
    ) == [(3_600,)]
    buffer_sizes = to_pandas(
        read_stream_state(spark, output).select(F.length("value.buf").alias("n"))
    ).n
    assert (
        len(buffer_sizes) == task_count(spark)
        and buffer_sizes.max() < 2 * buffer_sizes.mean()
    )


def test_ratings_with_zero_timestamp_are_bucketed_by_user(spark, feed, output):
    write_rows(
        feed.folder,
        "ratings",
        [
            (user, 7, rating, 0, None)
            for user in range(100)
            for rating in (3.0, 4.0, 4.0)
        ],
    )
    assert to_sorted_tuples(
        counts.track_most_rated(feed.ratings, feed.movies, output).select("n_ratings")
    ) == [(200,)]
    assert read_stream_state(spark, output).count() == 100


@pytest.mark.parametrize(
    ("setting", "value", "n_state_rows"),
    [("runner.task_count", 3, 3), ("counts.pool_count", None, 100)],
    ids=["other number of tasks", "no pools"],
)
def test_checkpoint_retains_initial_state_bucketing(
    spark, feed, output, setting, value, n_state_rows
):
    rows = [(user, 7, 4.0, 5, None) for user in range(100)]
    write_rows(feed.folder, "ratings", rows[:60])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(f"tasteflow.streaming.{setting}", lambda *_: value)
        counts.track_most_rated(feed.ratings, feed.movies, output)
    write_rows(feed.folder, "ratings", rows)
    assert to_sorted_tuples(
        counts.track_most_rated(feed.ratings, feed.movies, output).select("n_ratings")
    ) == [(100,)]
    assert read_stream_state(spark, output).count() == n_state_rows


def test_state_bucket_deduplicates_ratings_across_batches(
    spark, feed, output, monkeypatch
):
    monkeypatch.setattr(runner, "task_count", lambda _: 1)
    # Synthetic rows that bypass validation: nulls, signed zeros, signed NaNs and boundary timestamps.
    edge_cases = [
        (None, 1, 3.0, 5),
        (1, None, 3.0, 5),
        (1, 1, None, 5),
        (1, 1, 3.0, None),
        (None, None, None, None),
    ]
    edge_cases += [(1, 2, rating, 5) for rating in (0.0, -0.0, np.nan, -np.nan)]
    edge_cases += [(1, 3, 3.0, ts) for ts in (-(2**63), -1, 0, 3_599, 3_600, 2**63 - 1)]
    batches = {
        3_000: [*edge_cases, (1, 4, 0.0, 7), (1, 5, 2.0, 8)],
        1_000: [
            *edge_cases,
            (1, 4, -0.0, 7),
            (1, 4, 1.0, 7),
            (1, 4, 1.0, 7),
            (1, 6, 2.0, 9),
            (1, None, None, None),
        ],
        2_000: [
            (1, 4, 0.0, 7),
            (1, 4, 0.0, 8),
            (1, 5, 2.0, 8),
            (1, 6, 2.0, 9),
            (1, 7, 0.0, 9),
            (1, 7, -0.0, 9),
        ],
    }
    for batch_time, rows in batches.items():
        monkeypatch.setattr(
            runner,
            "with_batch_time",
            lambda stream, t=batch_time: stream.withColumn("batch_time", F.lit(t)),
        )
        write_rows(feed.folder, "ratings", [(*row, None) for row in rows])
        most_rated = counts.track_most_rated(
            feed.stream("ratings"), feed.movies, output
        )
        distinct = spark.read.parquet(f"{feed.folder}/ratings.parquet").distinct()
        assert to_sorted_tuples(
            most_rated.select("movie_id", "n_ratings")
        ) == to_sorted_tuples(distinct.groupBy("movie_id").count())


def test_outcomes_prune_week_partitions_per_batch(spark, tmp_path, output, monkeypatch):
    def spy_logged_near(log, arrived, step):
        df = original_logged_near(log, arrived, step)
        weeks_read.append({row.week for row in df.collect()})
        assert "PartitionFilters: [week" in get_executed_plan(df)
        return df

    weeks_read = []
    original_logged_near = requests._logged_near
    landing_dir = tmp_path / "landing"
    monkeypatch.setattr(requests, "_logged_near", spy_logged_near)
    write_rows(
        landing_dir,
        "score_requests",
        [(0, 2_620, 1, EPOCH), (1, 2_620, 2, EPOCH + timedelta(weeks=400_000))],
    )
    for week in (2_600, 2_610, 2_620):
        movie_timestamps = [
            (1, week * WEEK + 5),
            (1, 0),
            (1, week * WEEK * 1_000),
            (2, 400_000 * WEEK + 7),
        ]
        write_rows(
            landing_dir,
            "ratings",
            [(week, movie, 4.0, ts, None) for movie, ts in movie_timestamps],
        )
        write_rows(
            landing_dir,
            "score_requests",
            [(week, week, 1, EPOCH + timedelta(weeks=week, seconds=-5))],
        )
        outcomes = streams.stream_request_outcomes(spark, str(landing_dir), output)

    assert weeks_read[-2:] == [{2_620}, {0, 2_619, requests.LAST_WEEK}]
    assert [row[0] for row in to_sorted_tuples(outcomes)] == [0, 1, 2_600, 2_610, 2_620]
    assert_same_rows(outcomes, run_sql(landing_dir, streams.OUTCOMES_SQL))


def test_stateful_stream_batches_use_adaptive_query_execution(
    spark, awkward_data, output
):
    plans = []
    deduplicated = deduplicate_stream(
        stream_table(spark, awkward_data, "score_requests"), "request_id", "user_id"
    )
    for_each_batch(
        deduplicated,
        lambda batch, _: plans.append(
            get_executed_plan(batch.groupBy("user_id").count())
        ),
        output,
        None,
    )
    assert len(plans) == 1 and "AdaptiveSparkPlan" in plans[0]


def test_landing_files_are_ingested_exactly_once(spark, tmp_path, output):
    def write_and_ingest(file_name, text):
        (tmp_path / "landing" / file_name).write_text(text)
        return to_sorted_tuples(
            loading.ingest_rating_lines(
                stream_lines(spark, str(tmp_path / "landing")), output
            )
        )

    (tmp_path / "landing").mkdir()
    first_report = write_and_ingest(
        "a.dat", "1::2::4::10\n1::2::4::10\r\n\n1::3::2.5::-19\n1::4::1::16\n"
    )
    assert first_report == [
        ("a.dat", "quarantine", 1, None),
        ("a.dat", "train", 3, 10.5),
        ("a.dat", "validation", 1, 1.0),
    ]
    delete_last_commit(output)
    assert write_and_ingest("b.dat", "2::2::5::19\n") == [
        *first_report,
        ("b.dat", "test", 1, 5.0),
    ]


def expected_personal_recommendations(data_dir):
    ratings = read_personal_ratings(data_dir)
    user_vectors = solve_ridge_vectors(
        ratings, "user_id", "movie_id", read_stored_vectors(data_dir, "movie")
    )
    recs = brute_force_recommendations(
        user_vectors,
        read_catalogue_vectors(data_dir),
        user_movie_pairs(ratings),
        decimals=6,
    )
    return recs.merge(run_sql(data_dir, "SELECT * FROM movies"))[
        ["user_id", "place", "movie_id", "title", "score"]
    ]


def test_personal_recommendations_match_brute_force(spark, sample_data):
    assert_same_rows(
        streams.stream_personal_recommendations(spark, sample_data),
        expected_personal_recommendations(sample_data),
    )


def test_new_replies_replace_recommendations_even_with_empty_result(
    awkward_data, feed, output
):
    def refresh(feed, output):
        ratings = replies_to_ratings(feed.stream("personal_scores"))
        return learning.refresh_personal_recommendations(
            ratings, feed.model.movies, feed.model.rank, feed.movies, output
        )

    assert_same_rows(
        feed.run(refresh, output), expected_personal_recommendations(awkward_data)
    )


def test_online_training_is_idempotent_on_batch_replay(spark, awkward_data, tmp_path):
    def run_online_training(run_name, crash):
        feed = IncrementalSource(spark, awkward_data, tmp_path / run_name / "landing")
        output = str(tmp_path / run_name)
        vectors = feed.run(
            lambda *_: learning.train_online(feed.ratings, feed.model, output),
            output,
            crash,
        )
        return to_pandas(
            vectors.selectExpr("side", "entity_id", "n_ratings", "posexplode(features)")
        )

    assert_same_rows(
        run_online_training("crashed", crash=True),
        run_online_training("unbroken", crash=False),
        tolerance=1e-5,
    )


def split_user_movie_vectors(vectors):
    vectors = to_pandas(vectors)
    return [
        vectors_by_id(vectors[vectors.side == side].drop(columns="side"))
        for side in ("user", "movie")
    ]


def test_online_training_reduces_held_out_rmse_over_batches(
    spark, sample_data, tmp_path, output
):
    stored_model = read_stored_model(spark, sample_data)
    for batch in (
        read_ratings(spark, sample_data)
        .where(is_train())
        .randomSplit([1.0] * N_BATCHES, seed=1)
    ):
        batch.write.mode("append").parquet(str(tmp_path / "ratings.parquet"))
        vectors = learning.train_online(
            stream_table(spark, str(tmp_path), "ratings"), stored_model, output
        )

    before = read_stored_vectors(sample_data, "user"), read_stored_vectors(
        sample_data, "movie"
    )
    held_out = read_usable_ratings(sample_data).query("split_name != 'train'")
    held_out = held_out[
        held_out.user_id.isin(before[0]) & held_out.movie_id.isin(before[1])
    ]
    rmse_before, rmse_after = (
        rmse(held_out.rating - predict_ratings(held_out, *model))
        for model in (before, split_user_movie_vectors(vectors))
    )
    assert rmse_after < 0.85 * rmse_before
    progress = to_pandas(
        learning.training_progress_table(spark, output).read()
    ).sort_values("batch")
    assert len(progress) == N_BATCHES and progress.rmse.is_monotonic_decreasing


@pytest.mark.parametrize("n_batches", [1, 6])
def test_online_training_improves_pretrained_model(
    spark, sample_data, tmp_path, output, n_batches
):
    train = read_ratings(spark, sample_data).where(is_train())
    is_new = F.col("load_date") >= date(2023, 12, 1)
    base_model = train_model(
        train.where(~is_new), AlsSettings(rank=8, iterations=10, regularization=0.1)
    )
    for batch_id in range(n_batches):
        batch = train.where(
            is_new & (F.floor(F.dayofmonth("load_date") * n_batches / 32) == batch_id)
        )
        batch.write.mode("append").parquet(str(tmp_path / "ratings.parquet"))
        stream = stream_table(spark, str(tmp_path), "ratings")
        vectors = learning.train_online(
            stream, base_model, output, history=train.where(~is_new)
        )
    with pytest.raises(ValueError, match="needs its history"):
        learning.train_online(stream, base_model, output)

    before = (vectors_by_id(base_model.users), vectors_by_id(base_model.movies))
    after = split_user_movie_vectors(vectors)
    held_out = read_usable_ratings(sample_data).query("split_name != 'train'")
    held_out = held_out[
        held_out.user_id.isin(before[0]) & held_out.movie_id.isin(before[1])
    ]
    for subset in (held_out, held_out[held_out.load_date >= date(2023, 12, 1)]):
        assert rmse(subset.rating - predict_ratings(subset, *after)) < rmse(
            subset.rating - predict_ratings(subset, *before)
        )


def test_online_training_streams_only_ratings_loaded_since_cutoff(spark, awkward_data):
    since = date(2023, 1, 1)
    ratings_pdf = read_usable_ratings(awkward_data)
    vectors = to_pandas(
        streams.stream_online_training(spark, awkward_data, since=since)
    )
    assert (
        list(vectors.groupby("side").n_ratings.sum())
        == [(ratings_pdf.load_date >= since).sum()] * 2
    )


def test_online_training_adds_vectors_for_new_ids_and_preserves_inactive_ones(
    spark, awkward_data
):
    vectors = to_pandas(streams.stream_online_training(spark, awkward_data))
    ratings_pdf = read_usable_ratings(awkward_data)
    for side, learned in zip(("user", "movie"), split_user_movie_vectors(vectors)):
        stored, rating_counts = (
            read_stored_vectors(awkward_data, side),
            ratings_pdf[f"{side}_id"].value_counts().to_dict(),
        )
        actual_counts = vectors[vectors.side == side].set_index("entity_id").n_ratings
        assert actual_counts.to_dict() == dict.fromkeys(stored, 0) | rating_counts
        assert np.isfinite(list(learned.values())).all()
        assert all(
            np.array_equal(learned[key], stored[key])
            for key in set(stored) - set(rating_counts)
        )
