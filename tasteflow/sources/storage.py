"""Storage for job outputs and scratch tables on any Hadoop-compatible file system.

Jobs write tables with fixed names under their output folder. A rerun overwrites those tables and leaves
the folder's other contents untouched.
"""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tasteflow.session import run_concurrently, is_local

SUCCESS_MARKER = "_SUCCESS"

_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def join_path(folder: str, *parts: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="tasteflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the shared checkpoint folder, deleted on scope exit (or application exit if unscoped)."""
    if scope_folder := _scoped_folder.get():
        return join_path(scope_folder, uuid.uuid4().hex)
    folder = join_path(ensure_checkpoint_dir(spark), f"tasteflow-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller created with :func:`create_scratch_folder`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the scratch tables created in a ``with`` block in a dedicated folder, and delete it on exit."""
    folder = create_scratch_folder(spark)
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        _remove_scratch_folder(spark, folder)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` was committed, based on its ``_SUCCESS`` marker."""
    file_system, marker = _resolve_hadoop_path(spark, join_path(path, SUCCESS_MARKER))
    return file_system.exists(marker)


def list_committed_tables(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of the committed tables that match a glob pattern."""
    file_system, marker_glob = _resolve_hadoop_path(
        spark, join_path(pattern, SUCCESS_MARKER)
    )
    return [
        status.getPath().getParent().toString()
        for status in file_system.globStatus(marker_glob) or ()
    ]


def create_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that creates a table at ``path`` or overwrites one previously written through this function.

    A hidden marker file next to the table records ownership, so unrelated data is never overwritten.
    """
    folder, _, name = path.rpartition("/")
    file_system, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
    _, ownership_marker = _resolve_hadoop_path(
        rows.sparkSession, join_path(folder or ".", f".{name}.tasteflow")
    )
    if not file_system.exists(ownership_marker):
        if file_system.exists(hadoop_path):
            raise FileExistsError(
                f"{path} exists and is not the output of an earlier run. Choose another folder."
            )
        file_system.create(ownership_marker).close()
    return rows.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any previous version, and return the reloaded DataFrame."""
    writer = create_overwrite_writer(rows, path).option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, partitionBy=list(partition_by))
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .to(rows.schema.toNullable())
    )


def write_if_absent(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at ``path``, building and writing it only if it has not already been committed."""
    return (
        spark.read.parquet(path)
        if is_committed(spark, path)
        else write_table(build(), path)
    )


def publish_snapshot(rows: DataFrame, path: str, version: int) -> None:
    """Write a snapshot of a small table unless it is already committed. Readers of earlier snapshots are unaffected."""
    write_if_absent(
        rows.sparkSession, join_path(path, f"edition={version:012d}"), lambda: rows
    )


def find_latest_snapshot(spark: SparkSession, path: str) -> str | None:
    """Return the Parquet folder of the latest snapshot committed by :func:`publish_snapshot`, if any."""
    return max(list_committed_tables(spark, join_path(path, "edition=*")), default=None)


def _write_and_reload(
    rows: DataFrame, folder: str, compression: str | None = None, **options: object
) -> DataFrame:
    path = join_path(folder, "table")
    rows.write.options(**options).parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table, which truncates lineage and survives executor loss.

    This also helps when joining an aggregate to a large table. Spark sees the aggregate's actual size, so it broadcasts
    a small one without first shuffling the other side. A large one gets its own shuffle, which adaptive query execution
    needs in order to split the partitions of skewed join keys.
    """
    return _write_and_reload(
        rows, create_scratch_folder(rows.sparkSession), compression
    )


def materialize_large_rows(rows: DataFrame) -> DataFrame:
    """Materialize multi-megabyte rows in single-row Parquet row groups, so they are written and read one at a time."""
    options = {"parquet.block.row.count.limit": 1, "parquet.enable.dictionary": False}
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession), **options)


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize independent tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, [partial(materialize, table) for table in tables]
    )


class VersionedScratchTable:
    """A scratch table that is rewritten on each iteration of a loop, with at most two versions on disk at a time."""

    def __init__(self, spark: SparkSession):
        self._spark, self._folder = spark, None

    def advance(self, step: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Write ``step(*args)`` as the next version, then delete the previous version and the step's scratch tables."""
        folder = create_scratch_folder(self._spark)
        with scratch_scope(self._spark):
            new_version = _write_and_reload(step(*args), folder)
        if self._folder:
            _remove_scratch_folder(self._spark, self._folder)
        self._folder = folder
        return new_version


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON document, such as the settings of a run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a document written by :func:`write_json`. Return None if it is missing or partially written."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def fingerprint_files(spark: SparkSession, *paths: str) -> dict:
    """Return the count and total bytes of the files under ``paths``, and a digest of their paths, sizes and mtimes."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = "bit_xor(xxhash64(path, length, modificationTime)) AS digest"
    return (
        files.selectExpr("count(*) AS n_files", "sum(length) AS n_bytes", digest)
        .first()
        .asDict()
    )


def claim_output(spark: SparkSession, output: str, run_config: dict) -> None:
    """Record the run configuration in the output folder. Raise ValueError if it conflicts with a saved one."""
    path = join_path(output, "_run.json")
    saved_config = read_json(spark, path)
    if saved_config is None:
        write_json(spark, path, run_config)
    elif changed_keys := [
        key
        for key, value in json.loads(json.dumps(run_config)).items()
        if saved_config.get(key) != value
    ]:
        raise ValueError(
            f"{output} holds a run with other inputs or settings: {changed_keys} differ. Choose a new folder."
        )
