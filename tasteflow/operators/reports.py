"""Reporting helpers: top-k rankings, filling in missing labels and small literal tables."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def top_k_overall(df: DataFrame, metric: str, tiebreaker: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by descending ``metric``, then ascending ``tiebreaker``, with a 1-based ``place``.

    Each partition emits only its local top ``k`` rows.
    """
    entry = F.struct(-F.col(metric), tiebreaker, F.struct("*").alias("row"))
    top_k = (
        df.orderBy(F.desc(metric), tiebreaker)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return top_k.select(F.posexplode("entries")).select(
        (F.col("pos") + 1).alias("place"), "col.row.*"
    )


def top_per_group(
    df: DataFrame, group_key: str, metric: str, tiebreaker: str, k: int
) -> DataFrame:
    """Return each group's top ``k`` rows, ranked as in :func:`top_k_overall`.

    Spark applies the limit both before and after the shuffle.
    """
    window = Window.partitionBy(group_key).orderBy(F.desc(metric), tiebreaker)
    return df.withColumn("place", F.row_number().over(window)).where(
        F.col("place") <= k
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that reading it starts no Python task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def fill_missing_labels(
    report: DataFrame, key: str, labels: Sequence, counts: Sequence[str]
) -> DataFrame:
    """Reindex a report to one row per label. Missing labels get zero in the ``counts`` columns and null elsewhere."""
    labels_df = report.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(key)
    )
    return labels_df.join(report, key, "left").fillna(0, list(counts))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_users_and_movies(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union user and movie tables that share their non-key columns, identifying rows by ``side`` and ``entity_id``."""
    return union_all(
        df.select(
            F.lit(side).alias("side"),
            F.col(key).alias("entity_id"),
            *df.drop(key).columns
        )
        for df, side, key in ((users, "user", "user_id"), (movies, "movie", "movie_id"))
    )
