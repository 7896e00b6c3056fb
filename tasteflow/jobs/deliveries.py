"""Incremental table updates from delivered rating and catalogue files.

A delivery consists of all rating lines with the same ``delivered_on`` date. Its files may arrive across multiple runs:
each job tracks processed files by date and name in its output directory and ingests only new ones.
"""

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tasteflow.jobs.loading import ACCEPTED, load_catalogue, route_rating_lines
from tasteflow.operators.catalogue import classify_catalogue_changes
from tasteflow.operators.groups import Groups, estimate_task_count
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.operators.popularity import POPULAR_LIST_LENGTH
from tasteflow.operators.ratings import PAIR_KEYS, current_ratings
from tasteflow.operators.reports import create_literal_table, top_per_group
from tasteflow.sources.storage import (
    join_path,
    materialize,
    create_overwrite_writer,
    write_table,
)
from tasteflow.sources.tables import SCHEMAS
from tasteflow.sources.upserts import (
    UpsertTable,
    appended,
    newest_by,
    get_unmerged_rows,
)

START = "start"
CURRENT_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, ts bigint, outcome string"
)
PROCESSED_FILES_SCHEMA = "delivered_on date, file_name string, n_lines bigint"
LEDGER_SCHEMA = f"{PROCESSED_FILES_SCHEMA}, movie_id bigint, n_added bigint"
FILE_KEY_COLUMNS = ["delivered_on", "file_name"]


class ChangedFileError(ValueError):
    """Raised when a processed file is redelivered for the same date with a different line count."""


def _filter_unprocessed_files(
    lines: DataFrame, processed_files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the files not yet in ``processed_files`` (with ``n_lines``) and their lines."""
    incoming_files = lines.groupBy(FILE_KEY_COLUMNS).agg(F.count("*").alias("n_lines"))
    files = materialize(
        incoming_files.join(
            processed_files.selectExpr(*FILE_KEY_COLUMNS, "n_lines AS n_taken"),
            FILE_KEY_COLUMNS,
            "left",
        )
    )
    if changed := files.where("n_lines <> n_taken").first():
        raise ChangedFileError(
            f"A file has changed since it was taken: {changed.asDict()}. Give it a new name."
        )
    new_files = files.where(F.isnull("n_taken")).drop("n_taken")
    file_key = F.xxhash64(*FILE_KEY_COLUMNS).alias("file_key")
    return new_files, join_lookup_tables(
        lines.select("*", file_key), "left_semi", file_key=new_files.select(file_key)
    )


def _repartition_by_day(lines: DataFrame, daily_counts: dict[date, int]) -> DataFrame:
    """Repartition lines to bound partition size, since a task writing to multiple directories sorts its rows.

    Days are mapped to contiguous row ranges using ``daily_counts`` and split evenly, so a task writes few directories.
    """
    spark = lines.sparkSession
    total_lines = sum(daily_counts.values())
    n_partitions = estimate_task_count(spark, total_lines)
    ranges = zip(
        daily_counts,
        daily_counts.values(),
        accumulate(daily_counts.values(), initial=0),
    )
    day_offsets = create_literal_table(
        spark, ranges, "delivered_on date, n_of_day bigint, n_before bigint"
    )
    position = day_offsets["n_before"] + F.pmod(
        F.xxhash64(*lines.columns), day_offsets["n_of_day"]
    )
    with_offsets = lines.join(F.broadcast(day_offsets), "delivered_on", "left")
    with_partition_id = with_offsets.select(
        *lines.columns,
        (position * n_partitions / total_lines).cast("int").alias("dealt_to"),
    )
    return with_partition_id.repartitionById(n_partitions, "dealt_to").drop("dealt_to")


def _get_stored_pair_groups(rows: DataFrame) -> Groups:
    """Plan the table's user-movie grouping, scanning only the deliveries since the last compaction.

    Compacted parts are already deduplicated, so they add no hot keys, and each of their files came from a bounded task.
    """
    unmerged_rows, n_merged_files = get_unmerged_rows(rows)
    pair_groups = Groups.of(unmerged_rows, PAIR_KEYS)
    return pair_groups._replace(n_tasks=pair_groups.n_tasks + n_merged_files)


def _merge_outcomes(rows: DataFrame) -> DataFrame:
    """Keep each pair's latest rating and set ``outcome`` relative to its initial row, the only one marked 'unchanged'."""
    outcome = F.col("outcome")
    version = F.struct("ts", "rating")
    initial_version = F.max(F.when(outcome == "unchanged", version))
    is_new = F.bool_and(outcome == "inserted")
    merged = current_ratings(
        rows, _get_stored_pair_groups(rows), start=initial_version, is_new=is_new
    )
    merged_outcome = (
        F.when(F.col("is_new"), "inserted")
        .when(F.col("start") == version, "unchanged")
        .otherwise("updated")
    )
    return merged.withColumn("outcome", merged_outcome)


def merged_ratings_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the target table of :func:`merge_ratings`."""
    return UpsertTable(
        spark, join_path(output, "current_ratings"), CURRENT_SCHEMA, _merge_outcomes
    )


def merged_catalogue_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the target table of :func:`merge_catalogue_lines`."""
    return UpsertTable(
        spark,
        join_path(output, "current_catalogue"),
        SCHEMAS["movies"],
        newest_by("movie_id"),
    )


def merge_ratings(history: DataFrame, lines: DataFrame, output: str) -> DataFrame:
    """Upsert each new delivery into ``current_ratings``, initialized from ``history``, and return the table.

    The latest rating per user-movie pair is kept, with ties broken by highest rating, so delivery order is irrelevant.
    ``outcome`` marks each pair as inserted, updated or unchanged since the initial load. New lines are parsed in a
    single pass into ``deliveries``, with malformed lines in its ``status=quarantined`` partition.
    """
    spark = history.sparkSession
    parsed_path = join_path(output, "deliveries")
    table = merged_ratings_table(spark, output)
    if not table.holds(START):
        table.upsert(
            current_ratings(history).withColumn("outcome", F.lit("unchanged")), START
        )

    processed_files = UpsertTable(
        spark, join_path(output, "taken_files"), PROCESSED_FILES_SCHEMA, appended
    )
    new_files, new_lines = _filter_unprocessed_files(lines, processed_files.read())
    commit_label = F.concat_ws(
        "-", "delivered_on", F.hex(F.bit_xor(F.xxhash64("file_name")))
    )
    if pending := sorted(
        new_files.groupBy("delivered_on").agg(commit_label, F.sum("n_lines")).collect()
    ):
        # Mark files as processed last, so an interrupted run is retried. The retry skips deliveries already merged.
        repartitioned = _repartition_by_day(
            new_lines, {day: n_lines for day, _, n_lines in pending}
        )
        routed = route_rating_lines(repartitioned, "delivered_on").withColumn(
            "intake", F.lit(processed_files.version)
        )
        writer = create_overwrite_writer(routed, parsed_path).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(parsed_path, partitionBy=["status", "delivered_on", "intake"])
        parsed = spark.read.schema(routed.schema).parquet(parsed_path)
        accepted = parsed.where(
            (F.col("status") == ACCEPTED) & (F.col("intake") == processed_files.version)
        )
        for day, label, _ in pending:
            table.upsert(
                accepted.where(F.col("delivered_on") == day).withColumn(
                    "outcome", F.lit("inserted")
                ),
                label,
            )
        processed_files.upsert(new_files, f"intake-{processed_files.version}")
    return table.read()


def merge_catalogue_lines(
    movies: DataFrame, lines: DataFrame, output: str, order: str = "position"
) -> DataFrame:
    """Upsert a catalogue file into ``current_catalogue``, initialized from ``movies``.

    Return the table with each movie's ``outcome``: inserted, updated, unchanged, or kept if absent from the file.
    """
    table = merged_catalogue_table(movies.sparkSession, output)
    table.upsert(movies, START)
    updates = load_catalogue(lines, output, order)
    changes = write_table(
        classify_catalogue_changes(table.read(), updates),
        join_path(output, "catalogue_changes"),
    )
    table.upsert(updates, f"file-{table.version}")
    return table.read().join(changes, "movie_id", "left").fillna("kept", ["outcome"])


def count_deliveries(
    history: DataFrame, lines: DataFrame, output: str, k: int = POPULAR_LIST_LENGTH
) -> DataFrame:
    """Add new deliveries to the ``history`` counts, then write and return ``most_rated`` as of each delivery.

    ``count_ledger`` stores per-movie count deltas for the history and each delivery, plus one row per processed file to
    prevent double counting. All pending files are added in a single commit. ``running_counts`` and the rankings are
    derived solely from the ledger, so a late-arriving file also corrects later rankings.
    """
    ledger = UpsertTable(
        history.sparkSession, join_path(output, "count_ledger"), LEDGER_SCHEMA, appended
    )

    def compute_count_deltas(rows: DataFrame) -> DataFrame:
        return rows.groupBy("delivered_on", "movie_id").agg(
            F.count("*").alias("n_added")
        )

    initial_counts = compute_count_deltas(
        history.withColumn("delivered_on", F.lit(None).cast("date"))
    )
    ledger.upsert(initial_counts.to(StructType.fromDDL(LEDGER_SCHEMA)), START)
    new_files, new_lines = _filter_unprocessed_files(
        lines, ledger.read().where(F.isnotnull("n_lines"))
    )
    if not new_files.isEmpty():
        accepted = route_rating_lines(new_lines, "delivered_on").where(
            F.col("status") == ACCEPTED
        )
        ledger.upsert(
            compute_count_deltas(accepted).unionByName(
                new_files, allowMissingColumns=True
            ),
            f"intake-{ledger.version}",
        )

    days = sorted(
        day
        for (day,) in ledger.read().select("delivered_on").dropna().distinct().collect()
    )
    running_counts = write_table(
        _running_counts(ledger.read()), join_path(output, "running_counts")
    )
    rankings = top_per_group(
        _get_daily_top_k_candidates(running_counts, days, k),
        "delivered_on",
        "n_ratings",
        "movie_id",
        k,
    )
    return write_table(
        rankings.select("delivered_on", "place", "movie_id", "n_ratings", "n_added"),
        join_path(output, "most_rated"),
    )


def _running_counts(ledger: DataFrame) -> DataFrame:
    """Compute cumulative ``n_ratings`` per movie at the initial load and each update, valid ``until`` its next update."""
    movie_window = Window.partitionBy("movie_id").orderBy(
        F.asc_nulls_first("delivered_on")
    )
    return (
        ledger.where(F.isnotnull("movie_id"))
        .groupBy("delivered_on", "movie_id")
        .agg(F.sum("n_added").alias("n_added"))
        .withColumns(
            {
                "n_ratings": F.sum("n_added").over(movie_window),
                "until": F.lead("delivered_on").over(movie_window),
            }
        )
    )


def _get_daily_top_k_candidates(
    running_counts: DataFrame, days: list[date], k: int
) -> DataFrame:
    """Return the counts that could rank in the top ``k`` on each of ``days``.

    Counts never decrease, so a count outside the top ``k`` on its start date can be pruned for its whole validity period.
    """
    is_valid_on_day = (
        "coalesce(delivered_on <= day, true) AND coalesce(day < until, true)"
    )
    return (
        top_per_group(running_counts, "delivered_on", "n_ratings", "movie_id", k)
        .withColumn("day", F.explode(F.lit(days).cast("array<date>")))
        .where(is_valid_on_day)
        .selectExpr(
            "day AS delivered_on",
            "movie_id",
            "n_ratings",
            "if(delivered_on = day, n_added, 0) AS n_added",
        )
    )
