"""Aggregation on high-cardinality keys, such as user-movie pairs, with nearly as many groups as rows.

Spark sizes tasks by compressed bytes. Narrow rows compress so well that a task can hold many millions of groups, both
before and after the shuffle. This module chooses the number of partitions from the row count instead.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteflow.operators.lookups import (
    COUNTERS_PER_SALT_BUCKET,
    MAX_SALT_BUCKETS,
    SALT_BUCKETS_PER_TASK,
)
from tasteflow.session import compute_task_count, task_count

MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 1_000_000


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the number of tasks needed to hold ``n_rows`` narrow rows in memory."""
    return compute_task_count(spark, n_rows, MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK)


class Groups(NamedTuple):
    """A partitioning plan for grouping by ``keys``: the task count and a bounded list of ``hot`` key hashes."""

    keys: Sequence[str]
    n_tasks: int
    hot: Sequence[int]

    @staticmethod
    def of(rows: DataFrame, keys: Sequence[str]) -> "Groups":
        """Count the rows and detect hot keys in one pass over ``rows``, which should be cheap to read."""
        spark = rows.sparkSession
        n_buckets = min(SALT_BUCKETS_PER_TASK * task_count(spark), MAX_SALT_BUCKETS)
        top_keys_expr = F.expr(
            f"approx_top_k(key, {n_buckets}, {COUNTERS_PER_SALT_BUCKET * n_buckets})"
        )
        n_rows, top_keys = (
            rows.select(F.xxhash64(*keys).alias("key"))
            .agg(F.count("*"), top_keys_expr)
            .first()
        )
        hot_keys = [
            key
            for key, count in top_keys
            if count > max(n_rows / n_buckets, MIN_ROWS_PER_TASK)
        ]
        return Groups(keys, estimate_task_count(spark, n_rows), hot_keys)

    def aggregate(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate ``rows`` to one row per group. They should be the rows the plan was built from, or a subset.

        A hot key would overload a single task, so only hot keys are partially aggregated before the shuffle.
        """
        is_hot = F.xxhash64(*self.keys).isin(self.hot) if self.hot else F.lit(False)
        non_hot = (
            rows.where(~is_hot)
            .repartition(self.n_tasks, *self.keys)
            .groupBy(*self.keys)
            .agg(*aggregates)
        )
        return (
            non_hot.union(rows.where(is_hot).groupBy(*self.keys).agg(*aggregates))
            if self.hot
            else non_hot
        )
