"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import is_local_mode, write_settings
from tillwise.sources.filesystem import FileSystem, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tillwise-")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``). It may be left unset only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if is_local_mode(spark):
        return _local_temp_folder()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can read and write."
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. Its contents are deleted on application exit."""
    return f"{_create_temp_folder(spark).path}/{label}"


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    parent = get_shared_folder(spark)
    return FileSystem(spark, parent).make_temporary_folder(parent)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the path of a new, empty folder in shared storage and delete it when the ``with`` block exits."""
    folder = _create_temp_folder(spark)
    try:
        yield folder.path
    finally:
        folder.release()


def _write_and_read_back(
    spark: SparkSession, frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    with write_settings(frame.sparkSession):
        frame.write.parquet(path, "append", list(partition_by) or None)
    return spark.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Eagerly write ``frame`` to Parquet and read it back. The files are deleted on application exit.

    Use this for results reused by several downstream steps, and to truncate lineage in loops. Unlike a checkpoint, the
    table supports column pruning and has size statistics, so Spark broadcasts it exactly when it is small enough.
    """
    return _write_and_read_back(
        frame.sparkSession,
        frame,
        _create_temp_folder(frame.sparkSession).path,
        partition_by,
    )


@contextmanager
def materialized(spark: SparkSession, frame: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but read the table back in ``spark`` and delete it when the ``with`` block exits."""
    with temporary_folder(spark) as path:
        yield _write_and_read_back(spark, frame, path)
