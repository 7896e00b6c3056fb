"""Upserts into plain Parquet, for incremental and streaming jobs.

Rewriting a large table on every batch would make the write cost proportional to the table size. Instead, each batch
is written as a separate part, and a Spark aggregation merges the parts by key at read time (merge-on-read).
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tasteflow.sources.storage import join_path, list_committed_tables, write_table

MergeFunction = Callable[[DataFrame], DataFrame]
PARTS_PER_COMPACTION = 16


def _value_columns(rows: DataFrame, keys: tuple[str, ...]) -> list[str]:
    return [name for name in rows.columns if name not in (*keys, "version")]


def newest_by(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the row from the latest batch for each key."""
    return lambda rows: rows.groupBy(*keys).agg(
        *[F.max_by(name, "version").alias(name) for name in _value_columns(rows, keys)]
    )


def summed_by(*keys: str) -> MergeFunction:
    """Return a merge function that sums each key's values across batches."""
    return lambda rows: rows.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in _value_columns(rows, keys)]
    )


def appended(rows: DataFrame) -> DataFrame:
    """Keep all rows from all batches. This is the merge function for append-only tables."""
    return rows


class _Part(NamedTuple):
    """A directory containing ``span`` consecutive batches, ending at ``version``."""

    version: int
    span: int
    label: str

    @property
    def folder(self) -> str:
        return f"version={self.version}/part={self.span}_{self.label}"

    @classmethod
    def at(cls, path: str) -> "_Part":
        version, span, label = re.search(
            r"version=(\d+)/part=(\d+)_([^/]+)$", path
        ).groups()
        return cls(int(version), int(span), label)


def get_unmerged_rows(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows from parts that may contain duplicate keys, and the number of already merged files.

    For use in the merge function of an unpartitioned table. Already merged files belong to the first batch or to
    compacted parts, and are pruned from the returned DataFrame's scan.
    """
    parts = [_Part.at(file.rpartition("/")[0]) for file in rows.inputFiles()]
    merged_versions = [
        part.version for part in parts if part.version == 1 or part.span > 1
    ]
    return rows.where(~F.col("version").isin(sorted(set(merged_versions)))), len(
        merged_versions
    )


class UpsertTable:
    """A single-writer table that commits each labelled batch exactly once, even across restarts.

    ``merge`` reduces rows from multiple batches, identified by a ``version`` column, to the table's current rows. It
    must give the same result when applied incrementally. Committed parts are immutable, so concurrent reads are safe.
    Readers must use :meth:`read`, because a plain Parquet read returns the unmerged rows of all parts. Filters on the
    ``partition_by`` columns benefit from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        merge: MergeFunction,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._partition_by = partition_by
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge = merge
        self._parts = [
            _Part.at(part_path)
            for part_path in list_committed_tables(
                spark, join_path(path, "version=*", "part=*")
            )
        ]

    @property
    def version(self) -> int:
        """The number of batches committed so far."""
        return max((part.version for part in self._parts), default=0)

    def holds(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return any(part.label == label for part in self._parts)

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Commit a batch, or do nothing if its label has already been committed.

        The first batch is read back without merging, so its keys must be unique.
        """
        if self.holds(label):
            return
        version = self.version + 1
        self._write(rows, _Part(version, 1, label))
        self._compact(version, label)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows. If ``keys`` is given, merge and return only the matching rows."""
        return self._merged(after=0, keys=keys)

    def batch(self, label: str) -> DataFrame:
        """Return the rows of a single committed batch."""
        part = min(part for part in self._parts if part.label == label)
        return self._spark.read.schema(self._schema).parquet(
            join_path(self._path, part.folder)
        )

    def _write(self, rows: DataFrame, part: _Part) -> None:
        rows = rows.select(self._schema.names)
        output_df = (
            rows.hint("rebalance", *self._partition_by) if self._partition_by else rows
        )
        write_table(output_df, join_path(self._path, part.folder), self._partition_by)
        self._parts.append(part)

    def _compact(self, version: int, label: str) -> None:
        """Compact every 16 parts of equal span into one, to limit both read and write amplification."""
        span = 1
        while version % (span * PARTS_PER_COMPACTION) == 0:
            span *= PARTS_PER_COMPACTION
        if span > 1:
            self._write(self._merged(after=version - span), _Part(version, span, label))

    def _merged(self, after: int, keys: DataFrame | None = None) -> DataFrame:
        """Merge the batches with a version greater than ``after``, reading the fewest parts that cover them."""
        largest_part_by_version = {part.version: part for part in sorted(self._parts)}
        part_paths, version = [], self.version
        while version > after:
            part_paths.append(
                join_path(self._path, largest_part_by_version[version].folder)
            )
            version -= largest_part_by_version[version].span
        if not part_paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        rows = (
            self._spark.read.schema(self._schema)
            .option("basePath", self._path)
            .parquet(*part_paths)
            .drop("part")
        )
        if keys is not None:
            rows = rows.join(keys, keys.columns, "left_semi")
        return (self._merge(rows) if len(part_paths) > 1 else rows).select(
            self._schema.names
        )
