"""Read and write plain text files as DataFrames with one row per line.

Lines end at LF, CR or CRLF unless ``line_end`` specifies a terminator. Headers and quotes get no special handling.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasteflow.sources.storage import materialize, create_overwrite_writer
from tasteflow.sources.tables import max_bytes_per_batch

LF = "\n"


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read the lines of a file or folder as ``file_name``, ``position`` and ``line_text``.

    ``position`` is a sort key that orders lines by file, then by read order. Unlike a line number, it needs no extra pass.
    """
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("n"),
    )
    return spark.read.text(path, lineSep=line_end, recursiveFileLookup=True).select(
        "_metadata.file_name",
        position.alias("position"),
        F.col("value").alias("line_text"),
    )


def read_numbered_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read the lines of a file or folder as ``line_id`` (1-based per file), ``file_name`` (full path) and ``line_text``.

    Large files stay partitioned by block. Only a file's per-block line counts are shuffled to a single partition.
    """
    lines = materialize(
        read_lines(spark, path, line_end).select("position.*", "line_text")
    )
    block_keys = ["file_path", "file_block_start"]
    cumulative_line_count = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    block_offsets = (
        lines.groupBy(block_keys)
        .agg(F.count("*").alias("n_lines"), F.max("n").alias("last_n"))
        .select(*block_keys, (cumulative_line_count - F.col("last_n")).alias("shift"))
    )
    return lines.join(materialize(block_offsets), block_keys).select(
        (F.col("n") + F.col("shift")).alias("line_id"),
        F.col("file_path").alias("file_name"),
        "line_text",
    )


def stream_lines(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    """Stream ``file_name`` and ``line_text`` from text files as they arrive in a folder."""
    lines = spark.readStream.option(
        "maxBytesPerTrigger", max_bytes_per_batch(spark)
    ).text(folder, lineSep=line_end)
    return lines.select("_metadata.file_name", F.col("value").alias("line_text"))


def stream_multipart_lines(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    """Like :func:`stream_lines`, but for multipart files whose parts arrive in ``file_name=<name>`` partition folders."""
    reader = spark.readStream.schema("value string, file_name string").option(
        "maxBytesPerTrigger", max_bytes_per_batch(spark)
    )
    return reader.text(folder, lineSep=line_end).select(
        F.coalesce("file_name", F.lit("")).alias("file_name"),
        F.col("value").alias("line_text"),
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write ``line_text`` in row order as UTF-8 files with LF line endings, overwriting any previous version."""
    create_overwrite_writer(lines.select("line_text"), folder).text(folder, lineSep=LF)
