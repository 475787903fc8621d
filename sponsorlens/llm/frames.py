"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorlens.sources.scratch import Materializer, materialize, temporary_tables

# Struct column that holds the caller's columns, avoiding name collisions with an operator's own.
ROW_STRUCT_COLUMN = "row"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    """Read ``<base_dir>/<table_name>.parquet``."""
    return spark.read.parquet(posixpath.join(base_dir, f"{table_name}.parquet"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer for temporary tables that last until the context exits.

    Within the context, Spark deletes each action's shuffle files when the action completes. They
    would otherwise accumulate until garbage collection, reaching several times the corpus size.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with temporary_tables(spark) as materializer:
            yield materializer
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def deduplicate_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_by`` for each key.

    The keys are checked first, so that full rows are shuffled only if there are duplicates.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter("count > 1").isEmpty():
        return non_null_df
    sort_key = F.struct(
        F.col(ROW_STRUCT_COLUMN)[order_by],
        F.xxhash64(F.col(ROW_STRUCT_COLUMN).cast("string")),
    )
    deduplicated_df = (
        nest_columns(non_null_df, key)
        .groupBy(key)
        .agg(F.max_by(ROW_STRUCT_COLUMN, sort_key).alias(ROW_STRUCT_COLUMN))
    )
    return unnest_columns(materialize(deduplicated_df))


def nest_columns(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Nest all columns in the ``ROW_STRUCT_COLUMN`` struct and select ``extra_columns`` with it."""
    return df.select(F.struct("*").alias(ROW_STRUCT_COLUMN), *extra_columns)


def unnest_columns(nested_df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten ``ROW_STRUCT_COLUMN`` and add columns, replacing any of the same name in place."""
    remaining = dict(extra_columns)
    restored_columns = [
        (
            remaining.pop(name.lower()).alias(name.lower())
            if name.lower() in remaining
            else F.col(ROW_STRUCT_COLUMN)[name].alias(name)
        )
        for name in nested_df.schema[ROW_STRUCT_COLUMN].dataType.names
    ]
    return nested_df.select(
        *restored_columns, *(column.alias(name) for name, column in remaining.items())
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), func)[0]
