"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A result that is read several times, or that ends an iteration, is written there as Parquet. It
then survives the loss of any executor, and later readers get column pruning and exact sizes.

Every folder is created here under a fresh random name, and only such folders are ever removed:
when their ``scratch_scope`` ends or their iteration is spent, or else when the application exits.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from matchform.sources.folders import join_path, resolve_hadoop_path

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="matchform-")).as_uri()
    file_system, path = resolve_hadoop_path(spark, temp_dir)
    file_system.deleteOnExit(path)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted on scope exit, or on application exit if unscoped."""
    scope_folder = _scope_folder.get()
    folder = join_path(
        scope_folder or get_checkpoint_folder(spark), f"matchform-{uuid4().hex}"
    )
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    if scope_folder is None:
        file_system.deleteOnExit(path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data staged inside the block on exit, as required for long-running streams."""
    folder = create_scratch_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        _delete_scratch_folder(spark, folder)


def stage(
    df: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Materialise ``df`` as Parquet and read it back to truncate its lineage."""
    return _write_and_read_back(
        df, create_scratch_folder(df.sparkSession), partition_by, compression
    )


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate data it staged."""
    folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        return _write_and_read_back(compute(), folder)


class IterationCheckpoint:
    """Checkpoint for an iterative algorithm. Each version is deleted once the next is written."""

    def __init__(self, df: DataFrame) -> None:
        self._folder = create_scratch_folder(df.sparkSession)
        self.rows = _write_and_read_back(df, self._folder)

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` as the current version, invalidating plans on the previous one."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            df.sparkSession
        )
        self.rows = _write_and_read_back(df, self._folder)
        _delete_scratch_folder(df.sparkSession, previous_folder)
        return self.rows


def _write_and_read_back(
    df: DataFrame,
    folder: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    df.write.parquet(
        folder, mode="append", partitionBy=partition_by, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _delete_scratch_folder(spark: SparkSession, scratch_folder: str) -> None:
    file_system, path = resolve_hadoop_path(spark, scratch_folder)
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)
