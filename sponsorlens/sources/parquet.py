"""Parquet readers and writers for raw inputs and job outputs."""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sponsorlens.sources.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS

DEFAULT_BATCH_BYTES = 16 * 2**30

# Spark's default codec barely compresses the id columns of large tables such as the measurements.
COMPRESSION = "zstd"


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet``, which may be one file or a directory of files."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(
        posixpath.join(folder, f"{table}.parquet")
    )


def stream_raw(
    spark: SparkSession, folder: str, table: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream a raw table's files as they arrive, in micro-batches of about ``batch_bytes``.

    A table that does not exist yet yields an empty stream.
    """
    # The streaming file source rejects a path to a single file, but accepts a glob matching one.
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    pattern = posixpath.join(escaped_folder, f"{{{table}.parquet}}")
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(pattern)


def read_clean(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the cleaned table stored at ``<folder>/<table>``."""
    return spark.read.schema(CLEAN_SCHEMAS[table]).parquet(
        posixpath.join(folder, table)
    )


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a DataFrame to ``<folder>/<name>``, overwriting existing data, and read it back."""
    path = posixpath.join(folder, name)
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table_and_count(df: DataFrame, folder: str, name: str) -> int:
    """Like ``write_table``, but return the row count observed during the write."""
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    observed_df.write.mode("overwrite").parquet(
        posixpath.join(folder, name), compression=COMPRESSION
    )
    return observation.get["rows"]
