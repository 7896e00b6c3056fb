"""Broadcast helpers for tables that grow with the data. Every broadcast is guarded by a size check."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
BYTES_PER_VALUE = 8


def broadcast_if_small(rows: DataFrame, n_values: int) -> DataFrame:
    """Add a broadcast hint to ``rows`` if their total value count, ``n_values``, fits within the broadcast limit."""
    return (
        F.broadcast(rows) if n_values * BYTES_PER_VALUE <= MAX_BROADCAST_BYTES else rows
    )


def collect_if_small(rows: DataFrame, numbers_per_row: int) -> pa.Table | None:
    """Collect ``rows`` for broadcasting to Python tasks, or return None if they exceed the broadcast limit."""
    max_rows = MAX_BROADCAST_BYTES // (numbers_per_row * BYTES_PER_VALUE)
    collected = rows.limit(max_rows + 1).toArrow()
    return collected if len(collected) <= max_rows else None


def prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` with a broadcast semi-join on the materialized ``keys`` to reduce a later shuffle.

    If there are too many keys to broadcast, return ``rows`` unfiltered. A shuffle join would send all rows of a hot
    key to one task before any aggregation has reduced them.
    """
    if keys.count() * len(keys.columns) * BYTES_PER_VALUE > MAX_BROADCAST_BYTES:
        return rows
    return rows.join(F.broadcast(keys), keys.columns, "left_semi")
