"""Streaming jobs that ingest raw input into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.functions.splits import split_name
from tasteflow.jobs.loading import ACCEPTED, route_rating_lines
from tasteflow.operators.ratings import current_ratings
from tasteflow.sources.storage import join_path
from tasteflow.sources.upserts import UpsertTable
from tasteflow.streaming.runner import for_each_batch, run_stream

CURRENT_RATINGS_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, ts bigint, n_seen bigint"
)


def ingest_rating_lines(
    lines: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Append valid lines to ``lines/destination=<split>``, and the rest with their raw text to ``destination=quarantine``.

    Returns the line count per file and destination, read back from the output, with the sum of ratings as a checksum.
    """
    spark = lines.sparkSession
    path = join_path(output, "lines")
    destination = F.when(F.col("status") == ACCEPTED, split_name()).otherwise(
        "quarantine"
    )
    routed_lines = (
        route_rating_lines(lines).withColumn("destination", destination).drop("status")
    )
    writer = (
        routed_lines.writeStream.format("parquet")
        .partitionBy("destination")
        .option("path", path)
    )
    run_stream(spark, writer, output, interval)
    return (
        spark.read.schema(routed_lines.schema)
        .parquet(path)
        .groupBy("file_name", "destination")
        .agg(F.count("*").alias("n_lines"), F.sum("rating").alias("rating_sum"))
    )


def current_ratings_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the output table of :func:`track_current_ratings`. Other applications can read it while the stream runs."""
    return UpsertTable(
        spark,
        join_path(output, "current_ratings"),
        CURRENT_RATINGS_SCHEMA,
        lambda df: current_ratings(df, n_seen=F.sum("n_seen")),
    )


def track_current_ratings(
    ratings: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain the latest rating and the row count (``n_seen``) for each user-movie pair.

    A late-arriving older rating never overwrites a newer one.
    """
    table = current_ratings_table(ratings.sparkSession, output)
    for_each_batch(
        ratings,
        lambda batch_df, label: table.upsert(
            current_ratings(batch_df, n_seen=F.count("*")), label
        ),
        output,
        interval,
    )
    return table.read()
