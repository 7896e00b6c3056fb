"""Load raw lines and replies into typed tables, quarantining malformed records with their raw text."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.functions.splits import bucket
from tasteflow.operators.catalogue import get_latest_entries
from tasteflow.operators.lookups import join_lookup_tables
from tasteflow.operators.parsing import (
    RATING_FIELDS,
    filter_malformed,
    parse_catalogue_lines,
    parse_rating_lines,
    parse_replies,
    filter_well_formed,
)
from tasteflow.session import run_concurrently
from tasteflow.sources.storage import join_path, materialize, write_table

ACCEPTED, QUARANTINED = "accepted", "quarantined"
ROUTED_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, ts bigint, bucket int, "
    "file_name string, line_text string, reason string, status string"
)


def route_rating_lines(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse lines and assign a ``status``, keeping typed fields if accepted and raw text if quarantined.

    Writing the result partitioned by status populates both the typed table and its quarantine in a single pass.
    """
    is_accepted = F.isnull("reason")
    return parse_rating_lines(
        lines.select("file_name", "line_text", *passthrough_cols)
    ).select(
        *[F.when(is_accepted, F.col(name)).alias(name) for name in RATING_FIELDS],
        F.when(is_accepted, bucket()).alias("bucket"),
        "file_name",
        F.when(~is_accepted, F.col("line_text")).alias("line_text"),
        "reason",
        F.when(is_accepted, ACCEPTED).otherwise(QUARANTINED).alias("status"),
        *passthrough_cols,
    )


def load_ratings(lines: DataFrame, output: str) -> DataFrame:
    """Write ``ratings/status=accepted`` and ``ratings/status=quarantined``, and return the accepted rows."""
    write_table(
        route_rating_lines(lines), join_path(output, "ratings"), partition_by=["status"]
    )
    return read_accepted_ratings(lines.sparkSession, output)


def _read_ratings_by_status(spark: SparkSession, output: str, status: str) -> DataFrame:
    return (
        spark.read.schema(ROUTED_SCHEMA)
        .parquet(join_path(output, "ratings"))
        .where(F.col("status") == status)
    )


def read_accepted_ratings(spark: SparkSession, output: str) -> DataFrame:
    """Read the typed rows written by :func:`load_ratings`, including their split ``bucket``."""
    return _read_ratings_by_status(spark, output, ACCEPTED).select(
        *RATING_FIELDS, "bucket"
    )


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines quarantined by :func:`load_ratings`."""
    return _read_ratings_by_status(spark, output, QUARANTINED).select(
        "file_name", "line_text", "reason"
    )


def quarantine_ratings(lines: DataFrame, output: str) -> DataFrame:
    """Validate numbered rating lines without loading them, then write and return ``rating_quarantine``."""
    malformed = filter_malformed(
        parse_rating_lines(lines), "line_id", "file_name", "line_text"
    )
    return write_table(malformed, join_path(output, "rating_quarantine"))


def load_clean_files(lines: DataFrame, output: str) -> DataFrame:
    """Load files with no malformed lines into ``clean_ratings``, then write and return ``file_report``.

    ``line_id`` defines the order of ``lines`` within a file. The first malformed line's number is computed by counting
    the preceding lines, which avoids a sort.
    """
    parsed = parse_rating_lines(lines.select("line_id", "file_name", "line_text"))
    file_stats = materialize(
        parsed.groupBy("file_name").agg(
            F.count("*").alias("n_lines"),
            F.count("reason").alias("n_bad"),
            F.min(F.when(F.isnotnull("reason"), F.col("line_id"))).alias(
                "first_bad_id"
            ),
        )
    )
    clean_ratings = parse_rating_lines(
        join_lookup_tables(lines, "left_semi", file_name=file_stats.where("n_bad = 0"))
    )
    loaded = write_table(
        clean_ratings.select("file_name", *RATING_FIELDS, bucket().alias("bucket")),
        join_path(output, "clean_ratings"),
    )
    failures = (
        join_lookup_tables(lines, file_name=file_stats)
        .where("line_id <= first_bad_id")
        .groupBy("file_name")
        .agg(F.count("*").alias("first_bad_line"))
    )
    report = (
        file_stats.join(failures, "file_name", "left")
        .join(loaded.groupBy("file_name").count(), "file_name", "left")
        .select(
            "file_name",
            "n_lines",
            "n_bad",
            "first_bad_line",
            F.when(F.col("n_bad") == 0, "loaded").otherwise("failed").alias("status"),
            F.zeroifnull("count").alias("n_loaded"),
        )
    )
    return write_table(report, join_path(output, "file_report"))


def _write_tables(output: str, **tables: DataFrame) -> list[DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        [
            partial(write_table, df, join_path(output, name))
            for name, df in tables.items()
        ],
    )


def load_catalogue(lines: DataFrame, output: str, order: str = "position") -> DataFrame:
    """Write and return ``catalogue``, keeping the latest line per ID by ``order``. Also write ``catalogue_quarantine``."""
    parsed = parse_catalogue_lines(lines)
    catalogue, _ = _write_tables(
        output,
        catalogue=get_latest_entries(filter_well_formed(parsed), order),
        catalogue_quarantine=filter_malformed(parsed, *lines.columns),
    )
    return catalogue


def load_replies(replies: DataFrame, output: str) -> DataFrame:
    """Write integer replies to ``personal_ratings`` and the rest to ``reply_quarantine``, and return their union."""
    parsed = parse_replies(replies)
    accepted, rejected = _write_tables(
        output,
        personal_ratings=filter_well_formed(parsed).drop("score_text"),
        reply_quarantine=filter_malformed(parsed, *replies.columns),
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)
