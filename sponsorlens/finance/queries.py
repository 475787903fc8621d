"""Queries that build the financial reports from a directory of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sponsorlens.finance import (
    allocation,
    benchmarks,
    payments,
    roi,
    statements,
    trends,
)
from sponsorlens.plans.portfolio import open_trusted
from sponsorlens.plans.rollups import open_rollups


def campaign_roi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's ROI, budget and revenue per day, and revenue rank."""
    return roi.campaign_roi_scorecard(open_rollups(spark, data_dir))


def roi_by_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROI by industry, platform, campaign type and engagement tier, with all subtotals."""
    return roi.roi_by_dimensions(open_rollups(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each campaign's payments against its budget and revenue."""
    return payments.payment_reconciliation(open_rollups(spark, data_dir))


def spend_allocation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate the total budget by revenue, capped at twice each influencer's current budget."""
    return allocation.spend_allocation_plan(open_rollups(spark, data_dir))


def calendar_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month, year-over-year and year-to-date growth of recorded revenue."""
    return trends.calendar_revenue_growth(open_rollups(spark, data_dir))


def brand_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each brand onboarding cohort that books again, by quarter."""
    return trends.brand_retention_cohorts(open_trusted(spark, data_dir))


def approx_revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 revenue per measurement by platform."""
    return benchmarks.revenue_percentiles(open_trusted(spark, data_dir))


def brand_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's monthly accrued budget, payments, revenue and outstanding balance."""
    return statements.brand_monthly_statement(open_trusted(spark, data_dir))
