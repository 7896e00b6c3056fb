"""Assign contiguous indices to ids without a single-partition sort."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.numbers import INT_MAX
from tasteflow.operators.reports import union_all
from tasteflow.sources.storage import materialize

# monotonically_increasing_id() stores the row's position within its partition in this many low bits.
ROW_BITS = 33
MAX_NUMBERS = INT_MAX + 1


class TooManyIdsError(ValueError):
    """Raised when there are too many ids to index with 32-bit integers."""


def add_row_index(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add a zero-based int index column ``name``, sorted by the ``order`` columns, which must form a unique key.

    Each range partition is sorted and counted by its own task. Only the partition sizes are collected to the driver.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    with_ids = materialize(
        sorted_rows.withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, ROW_BITS).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    if offsets[-1] > MAX_NUMBERS:
        raise TooManyIdsError(
            f"{offsets[-1]:,} ids do not fit into 32-bit numbers; the limit is {MAX_NUMBERS:,}."
        )
    offset = F.expr(f"array({', '.join(map(str, offsets))})")[partition_id]
    return with_ids.withColumn(
        name, (offset + F.col(name) % (1 << ROW_BITS)).cast("int")
    )


def index_users(known_users: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Index ``known_users`` by ascending id, followed by any additional users in ``other_dfs``, flagged ``is_new``.

    Known users come first, so adding new users never changes their indices.
    """
    tagged = [
        rows.select("user_id", F.lit(index > 0).alias("is_new"))
        for index, rows in enumerate((known_users, *other_dfs))
    ]
    users = (
        union_all(tagged)
        .dropna()
        .groupBy("user_id")
        .agg(F.min("is_new").alias("is_new"))
    )
    return add_row_index(users, ["is_new", "user_id"], "user_index").select(
        "user_id", "user_index", "is_new"
    )
