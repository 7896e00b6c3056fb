"""Helpers for running checkpointed streaming queries, and transformations shared by the streaming jobs."""

import math
from collections.abc import Callable
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tasteflow.session import task_count
from tasteflow.sources.storage import join_path, read_json, scratch_scope, write_json
from tasteflow.sources.upserts import UpsertTable

# State never expires, so store it on disk rather than on the executor heap. Existing session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
CHECKPOINT = "_checkpoint"
_stream_start_lock = Lock()


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, output: str, interval: str | None
) -> None:
    """Run a streaming query from its checkpoint in ``output``.

    With an ``interval``, trigger at that interval indefinitely. Otherwise, process the available input and stop.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _stream_start_lock:
        missing_settings = [
            name for name in STATE_SETTINGS if spark.conf.get(name, None) is None
        ]
        try:
            for name in missing_settings:
                spark.conf.set(name, STATE_SETTINGS[name])
            query = (
                writer.option("checkpointLocation", join_path(output, CHECKPOINT))
                .trigger(**trigger)
                .start()
            )
        finally:
            for name in missing_settings:
                spark.conf.unset(name)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    output: str,
    interval: str | None,
) -> None:
    """Call ``handler(rows, label)`` on each micro-batch. A batch replayed after a failure keeps the same label."""
    spark = stream.sparkSession
    # Stateful streams run in a session with adaptive query execution disabled, so it cannot split skewed joins.
    # A union with this empty DataFrame rebinds each batch to the caller's session.
    empty_df = spark.createDataFrame([], stream.schema).limit(0)

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            handler(empty_df.union(rows), f"batch-{batch_id}")

    run_stream(
        spark,
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        output,
        interval,
    )


def upsert_from_state(table: UpsertTable, rows: DataFrame, label: str) -> None:
    """Upsert the output of a stateful operator. A replayed batch is still evaluated so that its state is committed."""
    if table.holds(label):
        rows.write.format("noop").mode("append").save()
    table.upsert(rows, label)


def is_first_occurrence() -> Column:
    """Return an aggregate expression that is true if the group first appears in the current batch.

    Requires :func:`with_batch_time` and the 'update' output mode. Batch times are only compared for equality, so the
    clock can safely move backwards between batches.
    """
    return F.min("batch_time") == F.max("batch_time")


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add a ``batch_time`` column that identifies the batch. Spark checkpoints it, so a replay gets the same value."""
    return stream.withColumn("batch_time", F.unix_millis(F.current_timestamp()))


def _with_canonical_floats(rows: DataFrame) -> DataFrame:
    """Normalize signed zeros and NaNs. ``groupBy`` does this implicitly, but ``collect_set`` distinguishes -0.0 from 0.0."""
    float_columns = [
        (name, dtype) for name, dtype in rows.dtypes if dtype in ("float", "double")
    ]
    return rows.withColumns(
        {
            name: F.nanvl(F.col(name) + 0, F.lit(math.nan).cast(dtype))
            for name, dtype in float_columns
        }
    )


def _is_new_in_batch(arrival: Column, index: Column) -> Column:
    """Check that an entry of the sorted ``arrivals`` array is from this batch and no adjacent entry has the same key."""
    key = arrival.dropFields("batch_time")
    prev_key, next_key = (
        F.get("arrivals", index + offset).dropFields("batch_time") for offset in (-1, 1)
    )
    return (
        (arrival["batch_time"] == F.col("batch_time"))
        & ~key.eqNullSafe(prev_key)
        & ~key.eqNullSafe(next_key)
    )


def pool_count(spark: SparkSession, output: str) -> int | None:
    """Return the number of state buckets for keys that arrive together: one per task, fixed per checkpoint.

    Returns None for a checkpoint created without bucketing, which must continue without it.
    """
    path = join_path(output, CHECKPOINT, "pools.json")
    if saved_config := read_json(spark, path):
        return saved_config["n_pools"]
    if read_json(spark, join_path(output, CHECKPOINT, "metadata")):
        return None
    n_pools = task_count(spark)
    write_json(spark, path, {"n_pools": n_pools})
    return n_pools


def deduplicate_stream(
    stream: DataFrame, *keys: str, pool: Column | None = None
) -> DataFrame:
    """Emit each distinct combination of ``keys`` once, in the batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a key to one task, whereas an aggregation combines them before the
    shuffle. The stream must use the 'update' output mode.

    The main cost is one lookup and one write per state row. ``pool`` is an optional bucket expression derived from the
    keys, and combinations in the same bucket share a state row. That row stores each combination once per batch in
    which it appeared, so buckets must be small.
    """
    timestamped = with_batch_time(stream)
    is_new = is_first_occurrence().alias("is_new")
    if pool is None:
        return timestamped.groupBy(*keys).agg(is_new).where("is_new").drop("is_new")
    arrivals = F.sort_array(F.collect_set(F.struct(*keys, "batch_time"))).alias(
        "arrivals"
    )
    buckets = (
        _with_canonical_floats(timestamped)
        .groupBy(pool.alias("pool"))
        .agg(is_new, arrivals)
    )
    new_entries = F.when(F.col("is_new"), F.col("arrivals")).otherwise(
        F.filter("arrivals", _is_new_in_batch)
    )
    return with_batch_time(buckets).select(F.inline(new_entries))
