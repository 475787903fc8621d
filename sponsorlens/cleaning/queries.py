"""Queries that build the cleaned tables from a directory of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sponsorlens.plans.portfolio import open_trusted


def clean_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per brand, with a parsed onboarding date and normalized city and industry."""
    return open_trusted(spark, data_dir).brands


def clean_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per influencer, with an imputed engagement rate and a high/low flag."""
    return open_trusted(spark, data_dir).influencers


def clean_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per campaign, with parsed dates, duration and a repeat-brand flag."""
    return open_trusted(spark, data_dir).campaigns


def clean_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per measurement, with parsed metrics and ROI and anomaly flags."""
    return open_trusted(spark, data_dir).performance


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment, with a parsed date and amount and a normalized status."""
    return open_trusted(spark, data_dir).payments
