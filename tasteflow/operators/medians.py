"""Exact medians of groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasteflow.sources.storage import materialize


def exact_medians(
    df: DataFrame, key: str, value_col: str, frequency: str | None = None
) -> DataFrame:
    """Compute the ``median`` of ``value_col`` per ``key``, averaging the two middle values if the count is even.

    Builds a histogram of the values and range-partitions it. Cumulative partition totals identify the partitions that
    contain each group's median, and only those are searched. This avoids sending a whole group to one task, even if
    all of its values are distinct. Rows are weighted by the ``frequency`` column if given, and count once otherwise.
    """
    histogram = df.groupBy(key, value_col).agg(
        (F.sum(frequency) if frequency else F.count("*")).alias("n")
    )
    partitioned = materialize(
        histogram.repartitionByRange(key, value_col).withColumn(
            "range_id", F.spark_partition_id()
        )
    )

    group_window = Window.partitionBy(key)
    midpoint = F.col("n_group") / 2
    median_ranges = (
        partitioned.groupBy(key, "range_id")
        .agg(F.sum("n").alias("n_range"))
        .withColumn("n_group", F.sum("n_range").over(group_window))
        .withColumn(
            "n_before",
            F.sum("n_range").over(group_window.orderBy("range_id")) - F.col("n_range"),
        )
        .where(
            midpoint.between(F.col("n_before"), F.col("n_before") + F.col("n_range"))
        )
    )
    range_window = Window.partitionBy(key, "range_id").orderBy(value_col)
    return (
        partitioned.join(median_ranges, [key, "range_id"])
        .withColumn("n_through", F.col("n_before") + F.sum("n").over(range_window))
        .where(midpoint.between(F.col("n_through") - F.col("n"), F.col("n_through")))
        .groupBy(key)
        .agg(F.avg(value_col).alias("median"))
    )
