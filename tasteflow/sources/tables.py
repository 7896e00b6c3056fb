"""Input tables. Each is stored in a data folder as ``<name>.parquet``, either a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from tasteflow.sources.storage import join_path

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint, load_date date",
    "rating_lines": "line_id bigint, file_name string, delivered_on date, line_text string",
    "movies": "movie_id bigint, title string, genres string",
    "movie_lines": "line_id bigint, line_text string",
    "personal_scores": "reply_id bigint, user_id bigint, movie_id bigint, score_text string, replied_at timestamp_ntz",
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp_ntz",
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "movie_id bigint, features array<float>",
    "log_lines": "line_id bigint, file_name string, line_text string",
}
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in a data folder."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def max_bytes_per_batch(spark: SparkSession) -> int:
    """Return the input byte limit per micro-batch: about one full task per core."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    # Given a plain path, Spark streams only from folders. A glob pattern also matches a single file.
    pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", max_bytes_per_batch(spark))
        .parquet(pattern)
    )


def read_replies(spark: SparkSession, path: str) -> DataFrame:
    """Read questionnaire replies (``user_id``, ``movie_id``, ``score_text``) from Parquet or a CSV with a header."""
    if not path.endswith(".csv"):
        return spark.read.schema(SCHEMAS["personal_scores"]).parquet(path)
    raw_replies = spark.read.csv(path, header=True, escape='"')
    return raw_replies.withColumns(
        {name: raw_replies[name].cast("bigint") for name in ("user_id", "movie_id")}
    )
