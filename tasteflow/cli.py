"""Command-line interface."""

import argparse
import csv
import inspect
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from tasteflow.functions.splits import SPLITS
from tasteflow.jobs.loading import (
    load_catalogue,
    load_clean_files,
    load_ratings,
    read_quarantined_lines,
)
from tasteflow.jobs.recommender import (
    STAGES,
    RecommenderConfig,
    RecommenderRun,
    run_recommender,
)
from tasteflow.model import DEFAULT_SEED, PRESETS
from tasteflow.operators.catalogue import get_latest_entries
from tasteflow.operators.lines import DEFAULT_NEEDLES, count_lines
from tasteflow.operators.parsing import (
    parse_catalogue_lines,
    parse_rating_lines,
    filter_well_formed,
)
from tasteflow.operators.popularity import (
    POPULAR_LIST_LENGTH,
    most_rated,
    rating_counts,
)
from tasteflow.operators.questionnaire import sample_questions
from tasteflow.operators.recommend import LIST_LENGTH
from tasteflow.operators.reports import create_literal_table
from tasteflow.plans import named_queries
from tasteflow.session import build_session
from tasteflow.sources.text import (
    read_lines,
    read_numbered_lines,
    stream_lines,
    stream_multipart_lines,
)
from tasteflow.streaming.loading import ingest_rating_lines

MAX_DISPLAY_ROWS = 50
MAX_COLUMN_WIDTH = 80


def _questionnaire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print one user's questionnaire as CSV. Fill in score_text and pass the file to 'recommend' as --replies."""
    ratings = filter_well_formed(parse_rating_lines(read_lines(spark, args.ratings)))
    catalogue = get_latest_entries(
        filter_well_formed(parse_catalogue_lines(read_lines(spark, args.catalogue))),
        "position",
    )
    user = create_literal_table(spark, [(args.user,)], "user_id bigint")
    questions = sample_questions(
        most_rated(rating_counts(ratings), catalogue), user, args.seed
    ).orderBy("place")
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(["user_id", "movie_id", "title", "score_text"])
    writer.writerows(
        [row.user_id, row.movie_id, row.title, ""] for row in questions.collect()
    )


def _print_run_summary(run: RecommenderRun) -> None:
    if metrics := run.figures("splits"):
        print(
            "{n_ratings} ratings by {n_users} users of {n_movies} movies. The most rated:".format(
                **metrics
            )
        )
        run.table("most_rated").orderBy("place").show(
            POPULAR_LIST_LENGTH, MAX_COLUMN_WIDTH
        )
        print("Questionnaires:")
        run.table("questionnaires").orderBy("user_id", "movie_id").show(
            truncate=MAX_COLUMN_WIDTH
        )
        print(
            "Split sizes: train {n_train}, validation {n_validation}, test {n_test}".format(
                **metrics
            )
        )
    if metrics := run.figures("recommendations"):
        print(
            "Validation RMSE: {rmse} over {n_scored} of {n_rows} rows. Test RMSE: {test_rmse}".format(
                **metrics
            )
        )
        print("The first of {n_recommendations} recommendations:".format(**metrics))
        for row in (
            run.table("recommendations")
            .orderBy("user_id", "place")
            .take(run.config.list_length)
        ):
            print(f"{row.user_id}\t{row.place}\t{row.title}: {row.score}")


def _recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on rating files plus respondents' replies, and write each respondent's best unseen movies."""
    overrides = {
        name: getattr(args, name)
        for name in ("rank", "iterations", "regularization", "seed")
    }
    settings = replace(
        PRESETS[args.preset],
        **{name: value for name, value in overrides.items() if value is not None},
    )
    config = RecommenderConfig(
        args.ratings,
        args.catalogue,
        args.replies,
        settings,
        list_length=args.top,
        personal_in=tuple(args.personal_in),
        strict=args.strict,
        split_partitions=args.partitions,
    )
    _print_run_summary(run_recommender(spark, config, args.output, args.stop_after))


def _count_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count all lines in a text file or directory, and the lines containing each given substring."""
    n_lines, *match_counts = count_lines(
        read_lines(spark, args.path), args.contains
    ).first()
    print(f"Lines: {n_lines}")
    for substring, count in zip(args.contains, match_counts):
        print(f"Lines with {substring}: {count}")


def _load_ratings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load '::' rating files into a typed table. Quarantine malformed lines, or reject the whole file with --strict."""
    if args.strict:
        report = load_clean_files(read_numbered_lines(spark, args.path), args.output)
        report.orderBy("status", "file_name").show(MAX_DISPLAY_ROWS, truncate=False)
    else:
        n_loaded = load_ratings(read_lines(spark, args.path), args.output).count()
        print(
            f"Loaded {n_loaded} ratings and quarantined {read_quarantined_lines(spark, args.output).count()} lines."
        )


def _load_catalogue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load '::' catalogue files into a table, keeping the last line per movie ID. Malformed lines are quarantined."""
    print(
        f"Loaded {load_catalogue(read_lines(spark, args.path), args.output).count()} movies."
    )


def _watch_ratings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest rating files added to a directory since the last run, or poll continuously with --interval."""
    read_stream = stream_multipart_lines if args.in_parts else stream_lines
    line_counts = ingest_rating_lines(
        read_stream(spark, args.path), args.output, args.interval
    )
    line_counts.orderBy("file_name", "destination").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data directory and show the first rows or write the full result."""
    query = named_queries()[args.name]
    cli_options = {
        name: getattr(args, name) for name in ("output", "interval", "seed", "since")
    }
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported := [
        f"--{name}"
        for name in options
        if name not in inspect.signature(query).parameters
    ]:
        raise SystemExit(f"{args.name} takes no {' or '.join(unsupported)}.")
    result = query(spark, args.data, **options)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(MAX_DISPLAY_ROWS, MAX_COLUMN_WIDTH)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in ``run``."""
    parser = argparse.ArgumentParser(
        prog="tasteflow", description="Movie recommendations on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; spark-submit's by default"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, **options) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **options
        )
        subparser.set_defaults(run=handler)
        return subparser

    questionnaire = add_command("questionnaire", _questionnaire)
    recommend = add_command("recommend", _recommend)
    for subparser in (questionnaire, recommend):
        subparser.add_argument(
            "--ratings",
            required=True,
            help="file or folder of user::movie::rating::timestamp lines",
        )
        subparser.add_argument(
            "--catalogue", required=True, help="file or folder of id::title lines"
        )
        subparser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    questionnaire.add_argument(
        "--user", type=int, default=0, help="the respondent's id (default: 0)"
    )
    recommend.add_argument(
        "--replies",
        required=True,
        help="Parquet table or .csv of user_id, movie_id, score_text",
    )
    recommend.add_argument(
        "--output", required=True, help="folder of the run; a stopped run resumes in it"
    )
    recommend.add_argument(
        "--preset",
        choices=PRESETS,
        default="rank8",
        help="model settings (default: rank8)",
    )
    recommend.add_argument("--rank", type=int, help="overrides the preset")
    recommend.add_argument("--iterations", type=int, help="overrides the preset")
    recommend.add_argument("--regularization", type=float, help="overrides the preset")
    recommend.add_argument(
        "--top", type=int, default=LIST_LENGTH, help="movies per respondent"
    )
    recommend.add_argument(
        "--personal-in",
        nargs="+",
        choices=SPLITS,
        default=SPLITS,
        help="splits that replies join",
    )
    recommend.add_argument(
        "--strict", action="store_true", help="fail on any malformed line or reply"
    )
    recommend.add_argument(
        "--partitions",
        type=int,
        help="files per stored split (default: as the input is cut)",
    )
    recommend.add_argument(
        "--stop-after", choices=STAGES, help="pause the run after this stage"
    )

    count = add_command("count-lines", _count_lines)
    count.add_argument("path")
    count.add_argument(
        "--contains",
        nargs="+",
        default=DEFAULT_NEEDLES,
        help="strings to look for (default: a b)",
    )

    load = add_command("load-ratings", _load_ratings)
    watch = add_command("watch-ratings", _watch_ratings)
    for subparser in (load, watch, add_command("load-catalogue", _load_catalogue)):
        subparser.add_argument("path")
        subparser.add_argument("--output", required=True, help="folder for the tables")
    load.add_argument(
        "--strict",
        action="store_true",
        help="load only files without any malformed line",
    )
    watch.add_argument(
        "--in-parts",
        action="store_true",
        help="files land in parts, below folders file_name=NAME",
    )
    watch.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )

    query_help = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in named_queries().items()
    )
    query = add_command(
        "query",
        _query,
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=named_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument("--result", help="new folder for the result as Parquet")
    query.add_argument(
        "--output",
        help="for jobs and streams: the folder of their tables, in which they resume",
    )
    query.add_argument(
        "--interval", help="for streams: keep running and look for files this often"
    )
    query.add_argument(
        "--seed", type=int, help="for queries that draw lots or publish a model"
    )
    query.add_argument(
        "--since",
        type=date.fromisoformat,
        help="for online training: the first load date to stream",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    args.run(build_session(master=args.master), args)
