"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import SparkContext, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from wordpairs.session import overridden
from wordpairs.sources.filesystem import TemporaryFolder, on_default_file_system

# Shuffle files are not reused once a table is written, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: WeakKeyDictionary[SparkContext, TemporaryFolder] = (
    WeakKeyDictionary()
)
_table_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return a folder shared by all executors: the checkpoint directory, or `/tmp` on Hadoop's default file system.

    Raises `RuntimeError` on a cluster that has no checkpoint directory and defaults to the local file system.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    default_dir = on_default_file_system(spark, "/tmp")
    if (
        default_dir.startswith("file:")
        and spark.sparkContext.master.partition("[")[0] != "local"
    ):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return default_dir


def _current_folder(spark: SparkSession) -> TemporaryFolder:
    folder = _scoped_folder.get() or _application_folders.get(spark.sparkContext)
    if folder is None:
        folder = _application_folders[spark.sparkContext] = TemporaryFolder(
            spark, shared_folder(spark)
        )
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage, cleaned up when the enclosing `scratch_scope` or application exits."""
    return f"{_current_folder(spark).path}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit, so they do not accumulate in a long-running application."""
    folder = TemporaryFolder(spark, shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write `df` to a Parquet table in shared storage and return a DataFrame that reads it back.

    This truncates lineage, so losing an executor never triggers recomputation from the raw corpus. Unlike a cache or
    an RDD checkpoint, the table also gives downstream steps column pruning and an accurate size for join planning.
    """
    spark = df.sparkSession
    folder = TemporaryFolder(spark, _current_folder(spark).path)
    path = f"{folder.path}/rows"
    with overridden(spark, _SHUFFLE_CLEANUP_SETTINGS):
        # Dictionary encoding is not worth its cost for high-cardinality word columns.
        df.write.option("parquet.enable.dictionary", False).parquet(
            path, compression=compression
        )
    table = spark.read.schema(df.schema).parquet(path)
    _table_folders[table] = folder
    return table


def cache_partitioned(df: DataFrame) -> DataFrame:
    """Cache a repartitioned DataFrame until unpersisted, so repeated joins on its partition key do not reshuffle it.

    Caching is eager because downstream plans only see the partitioning once the cache is populated.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK).count()
    return df


def collect_and_clean_up(df: DataFrame) -> pa.Table:
    """Collect a result of bounded size as an Arrow table and delete its shuffle files."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return df.toArrow()


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by `materialize`. The tables must not be read afterwards."""
    for table in tables:
        _table_folders.pop(table).remove()
