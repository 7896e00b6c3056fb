"""End-to-end tests for the recommender job, from raw files to recommendations."""

from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from tasteflow.jobs import recommender
from tasteflow.jobs.loading import read_quarantined_lines
from tasteflow.jobs.recommender import (
    MalformedInputError,
    RecommenderConfig,
    run_recommender,
)
from tasteflow.model import PRESETS, RANK8, AlsSettings
from tasteflow.plans import files
from tasteflow.plans.inputs import CATALOGUE_LINES_CTE, RATING_LINES_CTE
from tasteflow.sources.models import load_model
from tests.support import (
    assert_valid_rankings,
    assert_same_rows,
    brute_force_recommendations,
    to_pandas,
    user_movie_pairs,
    read_personal_ratings,
    predict_ratings,
    rmse,
    run_sql,
    vectors_by_id,
)


def prepare_run_config(data_dir, input_dir, settings):
    """Write the dataset's raw rating and movie lines to text files and return a config that reads them."""
    for name in ("rating_lines", "movie_lines"):
        lines = run_sql(
            data_dir, f"SELECT line_text FROM {name} ORDER BY line_id"
        ).line_text
        (input_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    paths = (
        str(input_dir / "rating_lines"),
        str(input_dir / "movie_lines"),
        f"{data_dir}/personal_scores.parquet",
    )
    return RecommenderConfig(*paths, settings, line_end="\n")


@pytest.fixture
def config(awkward_data, tmp_path):
    return prepare_run_config(
        awkward_data, tmp_path, AlsSettings(rank=4, iterations=3, regularization=0.1)
    )


class ExpectedResults:
    """Expected results of a run on a dataset, independent of the learned factor vectors."""

    def __init__(self, data_dir):
        self.ratings = run_sql(
            data_dir,
            f"WITH {RATING_LINES_CTE} SELECT *, ts % 10 AS bucket FROM good_lines",
        )
        self.catalogue = run_sql(
            data_dir,
            f"WITH {CATALOGUE_LINES_CTE} SELECT movie_id, title FROM last_entries",
        )
        self.personal = read_personal_ratings(data_dir)
        self.train, validation, test = (
            pd.concat(
                [
                    self.ratings[self.ratings.bucket.between(*bucket_range)],
                    self.personal,
                ]
            )
            for bucket_range in ((-9, 5), (6, 7), (8, 9))
        )
        is_scorable = validation.user_id.isin(
            self.train.user_id
        ) & validation.movie_id.isin(self.train.movie_id)
        self.scored = validation[is_scorable]
        self.candidates = set(self.catalogue.movie_id) & set(self.train.movie_id)
        rated_by_user = self.personal.groupby("user_id").movie_id.agg(set)
        self.counts = {
            "n_ratings": len(self.ratings),
            "n_users": self.ratings.user_id.nunique(),
            "n_movies": self.ratings.movie_id.nunique(),
            "n_train": len(self.train),
            "n_validation": len(validation),
            "n_test": len(test),
            "n_scored": len(self.scored),
            "n_recommendations": sum(
                min(50, len(self.candidates - movies)) for movies in rated_by_user
            ),
        }


def assert_run_matches_expected(run, data_dir):
    expected = ExpectedResults(data_dir)
    model = load_model(run.spark, f"{run.output}/model")
    users = vectors_by_id(model.users)
    movies = vectors_by_id(model.movies)
    expected_rmse = rmse(
        expected.scored.rating - predict_ratings(expected.scored, users, movies)
    )
    assert [row.asDict() for row in run.table("report").collect()] == [
        expected.counts | {"rmse": pytest.approx(expected_rmse)}
    ]
    expected_recs = brute_force_recommendations(
        {user: users[user] for user in expected.personal.user_id},
        {movie: movies[movie] for movie in expected.candidates},
        user_movie_pairs(expected.personal),
    )
    recs = run.table("recommendations")
    assert_same_rows(recs, expected_recs.merge(expected.catalogue)[recs.columns])


def test_uninterrupted_run_produces_expected_outputs(
    spark, awkward_data, config, output
):
    run = run_recommender(spark, config, output)
    assert_run_matches_expected(run, awkward_data)

    malformed = run_sql(awkward_data, files.MALFORMED_LINES_SQL)[
        ["line_text", "reason"]
    ]
    assert_same_rows(read_quarantined_lines(spark, output).drop("file_name"), malformed)
    assert (
        run.table("catalogue_quarantine").count() == 6
        and run.table("reply_quarantine").count() == 10
    )
    counts = (
        ExpectedResults(awkward_data)
        .ratings.movie_id.value_counts()
        .sort_index()
        .nlargest(50)
    )
    pool = to_pandas(run.table("most_rated").orderBy("place"))
    assert list(zip(pool.movie_id, pool.n_ratings)) == list(counts.items())
    questions = to_pandas(run.table("questionnaires"))
    assert (
        set(questions.movie_id) <= set(pool.movie_id)
        and questions.user_id.nunique() == 9
    )


def test_restart_skips_completed_stages(spark, awkward_data, config, output):
    partial_run = run_recommender(spark, config, output, stop_after="splits")
    assert partial_run.figures("splits") and partial_run.figures("model") is None
    files_after_stop = set(Path(output).rglob("part-*"))

    assert_run_matches_expected(run_recommender(spark, config, output), awkward_data)
    files_after_resume = set(Path(output).rglob("part-*"))
    run_recommender(spark, config, output)
    assert files_after_stop < files_after_resume == set(Path(output).rglob("part-*"))


def test_restart_reruns_partially_written_stage(
    spark, awkward_data, config, output, monkeypatch
):
    def fail_after_partial_write(df, *args):
        original_store(df.limit(5), *args)
        raise OSError("disk full")

    original_store = recommender.store_split_rows
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(recommender, "store_split_rows", fail_after_partial_write)
        run_recommender(spark, config, output)
    Path(output, "_stages", "splits.json").write_text('{"n_ratings": 4')
    assert_run_matches_expected(run_recommender(spark, config, output), awkward_data)


def test_resume_rejects_changed_config(spark, config, output):
    run_recommender(spark, config, output, stop_after="load")
    with pytest.raises(ValueError, match="other inputs or settings"):
        run_recommender(spark, replace(config, list_length=10), output)


@pytest.mark.parametrize("changed", ["ratings", "replies"])
def test_resume_rejects_changed_input_file(spark, config, tmp_path, output, changed):
    replies_path = tmp_path / "replies.csv"
    replies_path.write_text("user_id,movie_id,score_text\n0,1,4\n")
    config = replace(config, replies_path=str(replies_path))
    run_recommender(spark, config, output, stop_after="load")
    path = Path(getattr(config, f"{changed}_path"))
    path.write_bytes(path.read_bytes().replace(b"4", b"5"))
    with pytest.raises(ValueError, match="input_files"):
        run_recommender(spark, config, output)


def test_strict_mode_fails_on_malformed_input(spark, config, output):
    with pytest.raises(MalformedInputError, match="rating_lines"):
        run_recommender(spark, replace(config, strict=True), output)
    assert not Path(output, "splits").exists()


def test_empty_input_reports_zero_counts_and_null_rmse(
    spark, empty_data, tmp_path, output
):
    run = run_recommender(
        spark, prepare_run_config(empty_data, tmp_path, RANK8), output
    )
    assert run.table("report").collect() == [(0, 0, 0, 0, 0, 0, 0, None, 0)]


def assert_well_liked_and_unseen(recs, expected):
    assert_valid_rankings(recs, "user_id", "score", "movie_id")
    assert (
        len(recs)
        == len(recs.merge(expected.catalogue))
        == expected.counts["n_recommendations"]
    )
    assert set(recs.movie_id) <= expected.candidates and not user_movie_pairs(
        recs
    ) & user_movie_pairs(expected.personal)
    assert (
        recs.movie_id.map(expected.train.groupby("movie_id").rating.mean()).mean()
        > expected.train.rating.mean()
    )


@pytest.mark.parametrize(
    ("preset", "share_of_baseline"), [("rank8", 1.0), ("rank12", 0.8)]
)
def test_presets_outperform_global_mean_baseline(
    spark, sample_data, tmp_path, output, preset, share_of_baseline
):
    run = run_recommender(
        spark, prepare_run_config(sample_data, tmp_path, PRESETS[preset]), output
    )
    expected = ExpectedResults(sample_data)
    report = run.table("report").first().asDict()
    assert_well_liked_and_unseen(to_pandas(run.table("recommendations")), expected)
    assert report.pop("rmse") < share_of_baseline * rmse(
        expected.scored.rating - expected.train.rating.mean()
    )
    assert report == expected.counts
