"""Data quality audits and checks, computed from a folder of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sponsorlens.plans.portfolio import open_raw, open_trusted
from sponsorlens.quality import raw


def raw_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, valid and invalid values in each raw date and numeric column."""
    return raw.raw_value_report(open_trusted(spark, data_dir))


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that occur more than once in a raw table."""
    return raw.duplicate_ids(open_trusted(spark, data_dir))


def duplicate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates and ids with conflicting rows in each raw table."""
    return raw.duplicate_row_counts(open_trusted(spark, data_dir))


def key_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each primary and foreign key constraint."""
    return raw.key_constraint_audit(open_trusted(spark, data_dir))
