"""Run each streaming job once over the data available in a directory of raw Parquet tables.

Output tables are written to shared scratch storage and kept until the application ends. To run a
job continuously or resume it later, create it with its own output directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sponsorlens.plans.portfolio import open_trusted
from sponsorlens.sources.parquet import stream_raw
from sponsorlens.sources.scratch import create_scratch_folder
from sponsorlens.streaming.base import StreamingJob
from sponsorlens.streaming.measurements import (
    CampaignPayback,
    DailyPlatformKpis,
    EffectivenessFeed,
)
from sponsorlens.streaming.updates import RestatedRfmMetrics, UpdateQuality


def stream_effectiveness_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effectiveness table, built by appending measurements as they arrive."""
    return _run_once(EffectivenessFeed, spark, data_dir)


def stream_daily_platform_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily KPIs per platform, including late-arriving measurements."""
    return _run_once(DailyPlatformKpis, spark, data_dir)


def stream_campaign_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's revenue and budget payback date."""
    return _run_once(CampaignPayback, spark, data_dir)


def stream_restated_rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's RFM metrics after applying the stream of restatements."""
    return _run_once(RestatedRfmMetrics, spark, data_dir)


def stream_update_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for the update feed per reporting day."""
    return _run_once(UpdateQuality, spark, data_dir)


def _run_once(
    job_class: type[StreamingJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = job_class(open_trusted(spark, data_dir), create_scratch_folder(spark))
    return job.drain(stream_raw(spark, data_dir, job.source_table))
