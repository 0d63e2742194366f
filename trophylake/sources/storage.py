"""Shared storage helpers for scratch folders, marker files and intermediate results that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from trophylake.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under the session's shared checkpoint directory that is deleted on application exit."""
    folder = f"{_get_checkpoint_root(spark).rstrip('/')}/trophylake-{purpose}-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, avoiding recomputation and truncating its lineage."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "rows")
    rows.write.parquet(f"{folder}/data", partitionBy=list(partition_by))
    materialized = spark.read.schema(rows.schema).parquet(f"{folder}/data")
    _MATERIALIZED_PATHS[materialized] = folder
    return materialized


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _MATERIALIZED_PATHS.pop(df, None):
            file_system, path = _resolve_hadoop_path(df.sparkSession, folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def is_folder(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getFileStatus(path).isDirectory()


def file_size(spark: SparkSession, location: str) -> int:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getFileStatus(path).getLen()


def path_exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base name of every path that matches a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in file_system.globStatus(path) or []]


def write_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. Only its name carries information, so a partial write is impossible."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path).close()


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the system temp directory only in local mode."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
