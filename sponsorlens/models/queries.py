"""Entry points that run each model on a directory of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sponsorlens.models import (
    correlations,
    forecast,
    recommendations,
    success,
    unit_values,
)
from sponsorlens.models.recommendations import build_partnership_history
from sponsorlens.plans.portfolio import open_trusted
from sponsorlens.plans.rollups import open_rollups
from sponsorlens.sources.scratch import materialize


def revenue_driver_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue per conversion, click and interaction on each platform."""
    return unit_values.fit_unit_values(open_trusted(spark, data_dir))


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each platform's daily revenue for the next four weeks."""
    return forecast.daily_revenue_forecast(open_trusted(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on the latest four weeks against a repeat of the previous four."""
    return forecast.forecast_backtest(open_trusted(spark, data_dir))


def campaign_success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent campaign's predicted probability of profit and its actual outcome."""
    return success.predict_success(open_rollups(spark, data_dir)).scores


def campaign_success_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predicted and actual shares of profitable campaigns, and report ROC AUC."""
    return success.predict_success(open_rollups(spark, data_dir)).calibration()


def influencer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten new influencers for each brand, ranked by score."""
    portfolio = open_trusted(spark, data_dir)
    history = build_partnership_history(
        portfolio.partnered_campaigns, portfolio.measurements
    )
    return recommendations.recommend_influencers(portfolio, materialize(history))


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the recommendations on later partnerships against a popularity baseline."""
    return recommendations.recommendation_backtest(open_trusted(spark, data_dir))


def campaign_metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear and rank correlations among budget, audience, funnel totals, revenue and ROI."""
    return correlations.campaign_metric_correlations(open_rollups(spark, data_dir))
