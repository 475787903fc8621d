"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A frame that several later steps read is written there as Parquet. That cuts its lineage, survives
the loss of any executor, and tells the optimizer the frame's true size.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sponsorlens.sources.storage import Folder, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Computes a DataFrame, stores the result and returns a DataFrame that reads it.
Materializer = Callable[[DataFrame], DataFrame]


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is removed when the application exits."""
    folder = _create_managed_folder(spark)
    folder.remove_on_exit()
    return folder.location


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet files that are removed when the application exits."""
    return _materialize_to_parquet(
        frame.sparkSession, frame, create_scratch_folder(frame.sparkSession)
    )


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new, empty folder on shared storage that is removed when the context exits."""
    folder = _create_managed_folder(spark)
    try:
        yield folder.location
    finally:
        folder.remove()


@contextmanager
def temporary_tables(
    spark: SparkSession, compression: str | None = None
) -> Iterator[Materializer]:
    """Yield a ``Materializer`` whose tables are removed when the context exits."""
    with temporary_folder(spark) as folder:
        yield lambda frame: _materialize_to_parquet(
            spark, frame, posixpath.join(folder, uuid.uuid4().hex), compression
        )


def _materialize_to_parquet(
    spark: SparkSession,
    frame: DataFrame,
    empty_folder: str,
    compression: str | None = None,
) -> DataFrame:
    frame.write.mode("append").parquet(empty_folder, compression=compression)
    return spark.read.schema(frame.schema).parquet(empty_folder)


def _create_managed_folder(spark: SparkSession) -> ManagedFolder:
    return Folder(spark, _get_scratch_root(spark)).new_subfolder("sponsorlens")


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )
