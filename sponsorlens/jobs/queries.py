"""Ad hoc entry points that run the jobs on a directory of raw Parquet tables.

Outputs are written to shared scratch storage and last until the application ends. To persist them,
call the job directly with an output directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sponsorlens.jobs import key_enforcement
from sponsorlens.jobs.conflicts import load_without_conflicts
from sponsorlens.jobs.daily_summary import refresh_daily_summary
from sponsorlens.jobs.date_recovery import load_with_date_formats
from sponsorlens.jobs.ingest import ingest_lines
from sponsorlens.jobs.restatements import upsert_performance
from sponsorlens.plans.portfolio import open_raw, open_trusted
from sponsorlens.sources.parquet import read_raw
from sponsorlens.sources.scratch import create_scratch_folder


def load_with_key_enforcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned tables with foreign keys enforced and return the rejected rows."""
    portfolio = open_raw(spark, data_dir)
    return key_enforcement.load_with_key_enforcement(
        portfolio, create_scratch_folder(spark)
    )


def ingest_performance_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV lines and return the status of each."""
    return ingest_lines(
        read_raw(spark, data_dir, "performance_lines"), create_scratch_folder(spark)
    )


def performance_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the performance table, upsert the update feed and return the result."""
    updates = read_raw(spark, data_dir, "performance_updates")
    return upsert_performance(
        open_trusted(spark, data_dir), updates, create_scratch_folder(spark)
    )


def incremental_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary, apply the update feed and return totals with revenue changes."""
    updates = read_raw(spark, data_dir, "performance_updates")
    return refresh_daily_summary(
        open_trusted(spark, data_dir), updates, create_scratch_folder(spark)
    )


def date_format_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables with fallback date formats and return the result for each non-ISO date."""
    return load_with_date_formats(
        open_raw(spark, data_dir), create_scratch_folder(spark)
    )


def measurement_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load measurements and updates with equal precedence and return the conflicting versions."""
    tables = ("performance", "performance_updates")
    raw_batches = [read_raw(spark, data_dir, table) for table in tables]
    return load_without_conflicts(raw_batches, create_scratch_folder(spark))
