"""Spark session setup and helpers for parallelism, broadcasting and caching."""

import math
import pickle
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Opening files is cheap in local mode, so even small inputs are worth splitting across cores.
LOCAL_FILE_OPEN_COST = "256k"
MAX_CONCURRENT_ACTIONS = 6


def build_session(
    name: str = "tasteflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName(name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark):
        local_settings = {
            "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
            "spark.sql.files.openCostInBytes": LOCAL_FILE_OPEN_COST,
        }
        for key, value in local_settings.items():
            spark.conf.set(key, spark.conf.get(key, str(value)))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single JVM)."""
    return bool(re.fullmatch(r"local(\[.*])?", spark.sparkContext.master))


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a stage whose cost Spark cannot estimate from its input size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def compute_task_count(
    spark: SparkSession, n_rows: int, min_rows: int, max_rows: int
) -> int:
    """Return a task count of one per core, adjusted to target ``min_rows`` to ``max_rows`` rows per task."""
    return math.ceil(
        max(
            1,
            min(spark.sparkContext.defaultParallelism, n_rows / min_rows),
            n_rows / max_rows,
        )
    )


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


class _PickleByValue:
    """Unpickles as the wrapped object. A plain broadcast pickles classes by reference, so executors must import them."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object from this package. Each Python worker reuses its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
