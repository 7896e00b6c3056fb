"""The main job: from raw rating and catalogue files and questionnaire replies to each respondent's best movies.

The job runs in stages. A stage reads only what earlier stages have stored, and is marked as finished after all of its
tables are committed. A restart in the same output folder skips the finished stages and redoes a half-written one.
It is refused if a setting or an input file has changed since, as the finished stages would then be stale.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.functions.splits import SPLITS, TEST, TRAIN, VALIDATION
from tasteflow.jobs.loading import (
    load_catalogue,
    load_ratings,
    load_replies,
    read_accepted_ratings,
    read_quarantined_lines,
)
from tasteflow.model import RANK8, AlsSettings
from tasteflow.operators.catalogue import with_titles
from tasteflow.operators.evaluation import compute_accuracy
from tasteflow.operators.popularity import most_rated, rating_counts
from tasteflow.operators.profile import profile_history
from tasteflow.operators.questionnaire import sample_questions
from tasteflow.operators.recommend import LIST_LENGTH, filter_model_to_users, recommend
from tasteflow.operators.reports import create_literal_table
from tasteflow.operators.splits import count_splits, build_splits
from tasteflow.operators.training import train_model
from tasteflow.session import run_concurrently
from tasteflow.sources.models import load_model
from tasteflow.sources.storage import (
    join_path,
    claim_output,
    fingerprint_files,
    read_json,
    write_json,
    write_table,
)
from tasteflow.sources.tables import read_replies
from tasteflow.sources.text import read_lines

TABLES = {
    "catalogue": "movie_id bigint, title string",
    "catalogue_quarantine": "file_name string, line_text string, reason string",
    "personal_ratings": "user_id bigint, movie_id bigint, rating double",
    "reply_quarantine": "user_id bigint, movie_id bigint, score_text string, reason string",
    "most_rated": "place int, movie_id bigint, title string, n_ratings bigint",
    "questionnaires": "user_id bigint, movie_id bigint, title string",
    "splits": "user_id bigint, movie_id bigint, rating double, personal boolean, split_name string",
    "recommendations": "user_id bigint, place int, movie_id bigint, title string, score double",
    "report": (
        "n_ratings bigint, n_users bigint, n_movies bigint, n_train bigint, n_validation bigint, n_test bigint, "
        "n_scored bigint, rmse double, n_recommendations bigint"
    ),
}


class MalformedInputError(ValueError):
    """A strict run has met a line or reply that it cannot parse."""


@dataclass(frozen=True)
class RecommenderConfig:
    """What a run reads and how it trains.

    ``ratings_path`` and ``catalogue_path`` are text files or folders of them, and ``replies_path`` is a table of
    replies. The seed in ``settings`` also draws the questionnaires. A ``strict`` run fails on malformed input where
    others quarantine it. ``personal_in`` names the splits that the replies join, and ``split_partitions`` spreads each
    stored split evenly over that many files.
    """

    ratings_path: str
    catalogue_path: str
    replies_path: str
    settings: AlsSettings = RANK8
    list_length: int = LIST_LENGTH
    personal_in: tuple[str, ...] = SPLITS
    strict: bool = False
    split_partitions: int | None = None
    line_end: str | None = None


@dataclass(frozen=True)
class RecommenderRun:
    """A run and its output folder."""

    spark: SparkSession
    config: RecommenderConfig
    output: str

    def table(self, name: str) -> DataFrame:
        """One of the run's ``TABLES``."""
        return self.spark.read.schema(TABLES[name]).parquet(
            join_path(self.output, name)
        )

    def split(self, name: str) -> DataFrame:
        """One of the stored splits. The others are not read."""
        return self.table("splits").where(F.col("split_name") == name)

    def figures(self, stage: str) -> dict | None:
        """What a stage has counted or measured, or None if it has not finished."""
        return read_json(self.spark, self._marker(stage))

    def finish(self, stage: str, figures: dict) -> None:
        """Mark a stage as finished."""
        write_json(self.spark, self._marker(stage), figures)

    def _marker(self, stage: str) -> str:
        return join_path(self.output, "_stages", f"{stage}.json")


def _load_inputs(run: RecommenderRun) -> dict:
    """Parse and store the three inputs."""
    spark, config = run.spark, run.config
    run_concurrently(
        spark,
        [
            lambda: load_ratings(
                read_lines(spark, config.ratings_path, config.line_end), run.output
            ),
            lambda: load_catalogue(
                read_lines(spark, config.catalogue_path, config.line_end), run.output
            ),
            lambda: load_replies(read_replies(spark, config.replies_path), run.output),
        ],
    )
    if config.strict:
        quarantines = [
            run.table(name) for name in ("catalogue_quarantine", "reply_quarantine")
        ]
        for faults in (read_quarantined_lines(spark, run.output), *quarantines):
            if fault := faults.first():
                raise MalformedInputError(
                    f"Malformed input: {fault.asDict()}. See the quarantines in {run.output}."
                )
    return {}


def _split_ratings(run: RecommenderRun) -> dict:
    """Describe the ratings, draw the questionnaires, and store the splits with the replies added."""
    ratings = read_accepted_ratings(run.spark, run.output)
    personal = run.table("personal_ratings")

    def store_splits() -> dict:
        rows = build_splits(ratings, personal, run.config.personal_in)
        sizes = count_splits(
            store_split_rows(rows, run.output, run.config.split_partitions)
        )
        return {f"n_{size.split_name}": size.n_rows for size in sizes.collect()}

    def store_questionnaires() -> None:
        pool = write_table(
            most_rated(rating_counts(ratings), run.table("catalogue")),
            join_path(run.output, "most_rated"),
        )
        respondents = personal.select("user_id").union(
            run.table("reply_quarantine").select("user_id")
        )
        questions = sample_questions(
            pool.select("movie_id", "title"), respondents, run.config.settings.seed
        )
        write_table(questions, join_path(run.output, "questionnaires"))

    counts, sizes, _ = run_concurrently(
        run.spark, [profile_history(ratings).first, store_splits, store_questionnaires]
    )
    return counts.asDict() | sizes


def _train_model(run: RecommenderRun) -> dict:
    """Train and save the model."""
    train_model(
        run.split(TRAIN), run.config.settings, save_to=join_path(run.output, "model")
    )
    return {}


def _generate_recommendations(run: RecommenderRun) -> dict:
    """Measure the model on the held-out splits, and store each respondent's best movies among those not replied to."""
    model = load_model(run.spark, join_path(run.output, "model"))
    personal = run.table("personal_ratings")
    catalogue = run.table("catalogue")

    def store_lists() -> int:
        lists = recommend(
            filter_model_to_users(model, personal),
            catalogue,
            personal,
            run.config.list_length,
        )
        return write_table(
            with_titles(lists, catalogue), join_path(run.output, "recommendations")
        ).count()

    measures = [
        compute_accuracy(run.split(name), model).first for name in (VALIDATION, TEST)
    ]
    n_recommendations, validation, test = run_concurrently(
        run.spark, [store_lists, *measures]
    )
    return validation.asDict() | {
        "test_rmse": test.rmse,
        "n_recommendations": n_recommendations,
    }


def _write_report(run: RecommenderRun) -> dict:
    """Store the figures of the run as a table of one row."""
    figures = run.figures("splits") | run.figures("recommendations")
    row = [figures[column.split()[0]] for column in TABLES["report"].split(",")]
    write_table(
        create_literal_table(run.spark, [row], TABLES["report"]),
        join_path(run.output, "report"),
    )
    return {}


STAGES: dict[str, Callable[[RecommenderRun], dict]] = {
    "load": _load_inputs,
    "splits": _split_ratings,
    "model": _train_model,
    "recommendations": _generate_recommendations,
    "report": _write_report,
}


def store_split_rows(
    splits: DataFrame, output: str, n_partitions: int | None = None
) -> DataFrame:
    """Write ``splits/split_name=<split>``, so that each split can be read alone, in at most ``n_partitions`` files."""
    spread = splits.repartition(n_partitions) if n_partitions else splits
    return write_table(spread, join_path(output, "splits"), partition_by=["split_name"])


def run_recommender(
    spark: SparkSession,
    config: RecommenderConfig,
    output: str,
    stop_after: str | None = None,
) -> RecommenderRun:
    """Run or resume the job in ``output``, to its end or until the stage ``stop_after`` has finished."""
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(
            f"Unknown stage {stop_after!r}; the stages are {', '.join(STAGES)}."
        )
    input_files = fingerprint_files(
        spark, config.ratings_path, config.catalogue_path, config.replies_path
    )
    claim_output(spark, output, asdict(config) | {"input_files": input_files})
    run = RecommenderRun(spark, config, output)
    for stage, do_stage in STAGES.items():
        if run.figures(stage) is None:
            run.finish(stage, do_stage(run))
        if stage == stop_after:
            break
    return run
