"""Standalone queries that build dashboard datasets from a directory of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sponsorlens.dashboards import (
    comparisons,
)
from sponsorlens.plans.rollups import open_rollups


def case_blind_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics by status, platform and campaign type, ignoring case and accents."""
    return comparisons.case_blind_breakdowns(open_rollups(spark, data_dir))


def efficiency_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank influencers by engagement per follower and campaigns by cost-effectiveness."""
    return comparisons.efficiency_rankings(open_rollups(spark, data_dir))
