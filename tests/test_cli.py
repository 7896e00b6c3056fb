"""Tests for the command-line interface. All input files, including the malformed lines, are synthetic."""

import csv
import io
import random

import pytest

from tasteflow import cli


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def raw_files(tmp_path):
    rng = random.Random(0)
    ratings = [
        (rng.randint(1, 40), rng.randint(1, 80), rng.randint(1, 5), ts)
        for ts in range(2_000)
    ]
    (tmp_path / "ratings.dat").write_text(
        "".join("{}::{}::{}::{}\n".format(*rating) for rating in ratings)
    )
    (tmp_path / "movies.dat").write_text(
        "".join(f'{movie}::Film "{movie}", The::Drama\n' for movie in range(1, 81))
    )
    return [
        "--ratings",
        tmp_path / "ratings.dat",
        "--catalogue",
        tmp_path / "movies.dat",
    ]


def test_questionnaire_to_recommendations_end_to_end(run, raw_files, tmp_path, output):
    header, *questions = csv.reader(
        io.StringIO(run("questionnaire", *raw_files, "--seed", 3))
    )
    with open(tmp_path / "replies.csv", "w", newline="") as replies_file:
        csv.writer(replies_file).writerows(
            [header, *([*question[:3], 4] for question in questions)]
        )

    options = [
        "--replies",
        tmp_path / "replies.csv",
        "--output",
        output,
        "--preset",
        "rank12",
        "--iterations",
        2,
    ]
    stdout = run("recommend", *raw_files, *options, "--top", 5)
    n = len(questions)
    assert "2000 ratings by 40 users of 80 movies" in stdout
    assert f"train {1_200 + n}, validation {400 + n}, test {400 + n}" in stdout
    titles = [
        line.split("\t")[2].rpartition(": ")[0]
        for line in stdout.splitlines()
        if line.startswith("0\t")
    ]
    assert len(titles) == 5 and not set(titles) & {
        question[2] for question in questions
    }


def test_count_lines(run, tmp_path):
    (tmp_path / "log.txt").write_text("abc\nb\n\nA\nxa\n")
    assert (
        run("count-lines", tmp_path) == "Lines: 5\nLines with a: 2\nLines with b: 2\n"
    )
    assert run("count-lines", tmp_path / "log.txt", "--contains", "A", "a.c").endswith(
        "A: 1\nLines with a.c: 0\n"
    )


def test_ingestion_commands(run, tmp_path, output):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "good.dat").write_text("1::2::3::4\n")
    (input_dir / "bad.dat").write_text("1::2::3::4\n1::2::3::5\n1::2\n")
    assert (
        run("load-ratings", input_dir, "--output", output)
        == "Loaded 3 ratings and quarantined 1 lines.\n"
    )
    assert "bad.dat|3|1|3|failed|0|" in run(
        "load-ratings", input_dir, "--output", output, "--strict"
    ).replace(" ", "")
    assert run("load-catalogue", input_dir, "--output", output) == "Loaded 1 movies.\n"
    assert "|bad.dat|train|2|6.0|" in run(
        "watch-ratings", input_dir, "--output", output
    ).replace(" ", "")


def test_named_query_prints_or_writes_result(spark, run, awkward_data, output):
    assert "n_skipped" in run("query", "ratings_profile", "--data", awkward_data)
    run("query", "most_rated_movies", "--data", awkward_data, "--result", output)
    assert spark.read.parquet(output).count() == 50


def test_named_job_writes_tables_to_output_dir(spark, run, awkward_data, output):
    run("query", "stream_line_counts", "--data", awkward_data, "--output", output)
    assert spark.read.parquet(f"{output}/report").count() == 2
    with pytest.raises(SystemExit, match="takes no --output or --seed"):
        run(
            "query",
            "ratings_profile",
            "--data",
            awkward_data,
            "--output",
            output,
            "--seed",
            0,
        )
