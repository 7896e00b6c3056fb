"""Skew-aware joins to lookup tables with one row per user or movie, where one key may account for a third of the input.

Adaptive query execution detects skew by size in bytes. Duplicate rows compress to almost nothing, so it misses them.
This module detects hot keys by row count instead, and salts them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.names import unique_column_name
from tasteflow.session import task_count
from tasteflow.sources.storage import materialize

# Salt buckets are this many times smaller than the average task load, since several may hash to the same task.
SALT_BUCKETS_PER_TASK = 4
MAX_SALT_BUCKETS = 50_000
# With this many counters, the error of the frequent-items sketch is at most a third of a salt bucket.
COUNTERS_PER_SALT_BUCKET = 8
# A hash table cannot spill, so limit the stored size of each task's build side.
MAX_HASHED_BYTES = 16 * 1024 * 1024


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _fits_broadcast_join(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def _fits_shuffle_hash_join(df: DataFrame) -> bool:
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _estimated_bytes(df) <= n_partitions * MAX_HASHED_BYTES


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys that exceed one salt bucket, with the ``n_salts`` each needs (at most ``MAX_SALT_BUCKETS``)."""
    n_buckets = min(
        SALT_BUCKETS_PER_TASK * task_count(rows.sparkSession), MAX_SALT_BUCKETS
    )
    top_keys = F.expr(
        f"approx_top_k({key}, {n_buckets}, {COUNTERS_PER_SALT_BUCKET * n_buckets})"
    )
    counts = rows.agg(top_keys.alias("frequent"), F.count("*").alias("n_rows")).select(
        F.inline("frequent"), "n_rows"
    )
    n_salts = F.ceil(n_buckets * F.col("count") / F.col("n_rows"))
    return materialize(
        counts.select(F.col("item").alias(key), n_salts.alias("n_salts")).where(
            "n_salts > 1"
        )
    )


def _salted_join(
    rows: DataFrame,
    partition_col: str,
    lookup: DataFrame,
    key: str,
    hot_keys: DataFrame,
    how: str,
) -> DataFrame:
    """Join with ``hot_keys`` salted by source partition, replicating their lookup rows once per salt."""
    salt_col = unique_column_name(rows, "salt")
    n_salts_col = unique_column_name(rows, "n_salts")
    n_salts = F.coalesce(n_salts_col, F.lit(1))
    row_salt = F.when(F.isnull(key), F.col(partition_col)).otherwise(
        F.col(partition_col) % n_salts
    )
    left, right = (
        df.join(F.broadcast(hot_keys.toDF(key, n_salts_col)), key, "left")
        .withColumn(salt_col, salt_expr)
        .drop(n_salts_col)
        for df, salt_expr in (
            (rows, row_salt),
            (lookup, F.explode(F.sequence(F.lit(0), n_salts - 1))),
        )
    )
    return left.join(
        right.hint("shuffle_hash") if _fits_shuffle_hash_join(lookup) else right,
        [key, salt_col],
        how,
    ).drop(salt_col)


def join_lookup_tables(
    rows: DataFrame, how: str = "inner", **lookups: DataFrame
) -> DataFrame:
    """Join ``rows`` to each lookup table, using its keyword argument name as the join key.

    Each table too large to broadcast costs an extra scan of ``rows``, so they should be cheap to read.
    Such a table uses a shuffle hash join, in which each task holds only its own partition of the table. If even that
    is too large, it falls back to a sort-merge join, which can spill to disk.
    Streaming input cannot be counted in advance, so it is joined without salting.
    """
    skip_salting = {
        key: rows.isStreaming or _fits_broadcast_join(lookup)
        for key, lookup in lookups.items()
    }
    # Duplicate rows differ only in their source partition id. Unlike a random salt, it is stable across retries.
    partition_col = unique_column_name(rows, "origin")
    joined = (
        rows
        if all(skip_salting.values())
        else rows.withColumn(partition_col, F.spark_partition_id())
    )
    for key, lookup in lookups.items():
        if skip_salting[key]:
            joined = joined.join(lookup, key, how)
        else:
            joined = _salted_join(
                joined, partition_col, lookup, key, _find_hot_keys(rows, key), how
            )
    return joined.drop(partition_col)
