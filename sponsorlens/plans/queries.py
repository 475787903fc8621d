"""The analytical views, computed from a folder of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sponsorlens.plans import views
from sponsorlens.plans.portfolio import open_trusted


def vw_executive_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements with their campaign, brand and influencer attributes."""
    return views.executive_analytics(open_trusted(spark, data_dir))


def vw_campaign_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements with their click-through rate, conversion rate and ROI ratio."""
    return views.campaign_effectiveness(open_trusted(spark, data_dir))


def vw_brand_influencer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements with their brand and influencer attributes."""
    return views.brand_influencer_value(open_trusted(spark, data_dir))


def vw_audience_traffic_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reach and engagement metrics with their date, campaign, brand and influencer."""
    return views.audience_traffic_quality(open_trusted(spark, data_dir))


def vw_growth_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements with their total engagement and proxy revenue."""
    return views.growth_strategy(open_trusted(spark, data_dir))
