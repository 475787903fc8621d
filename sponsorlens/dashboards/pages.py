"""Mapping of dashboard pages to datasets. Each dataset is published under its function's name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from sponsorlens.dashboards import (
    audience,
    effectiveness,
    executive,
    growth,
    partnerships,
)
from sponsorlens.plans.rollups import Rollups

Dataset = Callable[[Rollups], DataFrame]

PAGES: dict[str, tuple[Dataset, ...]] = {
    "executive": (
        executive.executive_core_kpis,
        executive.executive_risk_kpis,
        executive.executive_revenue_signal,
        executive.daily_revenue_trend,
        executive.campaign_status_distribution,
    ),
    "effectiveness": (
        effectiveness.conversion_kpis,
        effectiveness.revenue_quality_indices,
        effectiveness.daily_effectiveness_trend,
        effectiveness.conversion_momentum_index,
        effectiveness.campaign_revenue_and_conversion,
        effectiveness.top_campaigns_by_revenue,
        effectiveness.optimization_score,
        effectiveness.campaign_cumulative_revenue,
        effectiveness.campaign_effectiveness_summary,
        effectiveness.conversion_revenue_diagnostic_signal,
    ),
    "partnerships": (
        partnerships.partnership_kpis,
        partnerships.partnership_revenue_per_campaign,
        partnerships.influencer_efficiency,
        partnerships.brand_leadership_score,
        partnerships.platform_impact,
        partnerships.top_brands_by_revenue,
        partnerships.top_influencers_by_engagement,
        partnerships.influencer_cumulative_revenue,
    ),
    "audience": (
        audience.audience_kpis,
        audience.engagement_per_budget,
        audience.engagement_by_campaign_type,
        audience.campaign_engagement_scores,
        audience.campaign_cumulative_engagement,
        audience.engagement_health_summary,
        audience.cost_vs_conversion_quality,
        audience.conversion_quality_signal,
        audience.daily_engagement_trend,
        audience.influencer_impact_segments,
    ),
    "growth": (
        growth.growth_core_kpis,
        growth.monthly_revenue_vs_spend,
        growth.cumulative_ytd_revenue,
        growth.conversion_funnel,
        growth.scalability_by_campaign_type,
        growth.growth_readiness_kpis,
        growth.executive_growth_risk_outlook,
    ),
}
