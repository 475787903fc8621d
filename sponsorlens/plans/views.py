"""The five analytical views. Each has one row per measurement.

The effectiveness view requires only a matching campaign. The other four also require a matching
brand and influencer. Attributes from the joined tables are denormalized onto every measurement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlens.cleaning.steps import add_quality_flags
from sponsorlens.functions.arithmetic import row_ratio_sql
from sponsorlens.plans.portfolio import Portfolio

# Total engagement per measurement, cast to bigint before adding to avoid integer overflow.
ENGAGEMENT = "(bigint(likes) + comments + shares)"

# Assumed value of a conversion, which the growth metrics use instead of recorded revenue.
REVENUE_PER_CONVERSION = 50

VIEW_COLUMNS = {
    "vw_executive_analytics": """
        date performance_id campaign_id brand_id brand_name industry brand_city influencer_id
        influencer_name platform influencer_category followers_count engagement_rate campaign_type
        campaign_status campaign_budget campaign_start_date campaign_end_date
        campaign_duration_days is_repeat_brand impressions clicks likes comments shares conversions
        revenue_generated roi_flag revenue_anomaly zero_engagement_flag""".split(),
    "vw_campaign_effectiveness": """
        date performance_id campaign_id brand_id influencer_id campaign_type campaign_status
        campaign_budget impressions clicks conversions revenue_generated ctr_pct
        conversion_rate_pct roi_ratio""".split(),
    "vw_brand_influencer_value": """
        campaign_id brand_id brand_name influencer_id influencer_name platform engagement_rate
        followers_count campaign_budget revenue_generated impressions clicks conversions likes
        comments shares is_repeat_brand campaign_status""".split(),
    "vw_audience_traffic_quality": """
        date performance_id campaign_id brand_id brand_name influencer_id influencer_name platform
        followers_count impressions clicks likes comments shares conversions campaign_budget
        campaign_type campaign_status""".split(),
    "vw_growth_strategy": """
        date campaign_id campaign_type campaign_budget impressions clicks conversions likes
        comments shares total_engagement revenue""".split(),
}

RATES = {
    "ctr_pct": row_ratio_sql("100L * clicks", "impressions"),
    "conversion_rate_pct": row_ratio_sql("100L * conversions", "clicks"),
    "roi_ratio": row_ratio_sql("revenue_generated * 100", "campaign_budget * 100"),
}


def build_select_list(
    view: str, revenue_per_conversion: int = REVENUE_PER_CONVERSION
) -> list[str]:
    """Build a view's SELECT expressions over the joined tables, for DataFrames and SQL views."""
    derived_exprs = RATES | {
        "total_engagement": ENGAGEMENT,
        "revenue": f"bigint(conversions) * {revenue_per_conversion}",
    }
    return [f"{derived_exprs.get(name, name)} AS {name}" for name in VIEW_COLUMNS[view]]


def executive_analytics(portfolio: Portfolio) -> DataFrame:
    """Return measurements with quality flags and campaign, brand and influencer attributes."""
    # Add the flags after the join so a raw portfolio does not need a second join for the budget.
    flagged_df = add_quality_flags(portfolio.partnered_measurements)
    return flagged_df.selectExpr(build_select_list("vw_executive_analytics"))


def campaign_effectiveness(portfolio: Portfolio) -> DataFrame:
    """Return measurements with their click-through rate, conversion rate and ROI ratio."""
    joined_df = portfolio.measurements_of(portfolio.campaigns)
    return joined_df.selectExpr(build_select_list("vw_campaign_effectiveness"))


def with_rates(with_budget_df: DataFrame) -> DataFrame:
    """Add the three rounded rates. ``roi_ratio`` divides a row's revenue by the full budget."""
    return with_budget_df.withColumns(
        {name: F.expr(sql) for name, sql in RATES.items()}
    )


def brand_influencer_value(portfolio: Portfolio) -> DataFrame:
    """Return measurements with their brand and influencer attributes.

    The view has no primary key, so it can contain duplicate rows.
    """
    return portfolio.partnered_measurements.selectExpr(
        build_select_list("vw_brand_influencer_value")
    )


def audience_traffic_quality(portfolio: Portfolio) -> DataFrame:
    """Return reach and engagement metrics with their date, campaign, brand and influencer."""
    return portfolio.partnered_measurements.selectExpr(
        build_select_list("vw_audience_traffic_quality")
    )


def growth_strategy(
    portfolio: Portfolio, revenue_per_conversion: int = REVENUE_PER_CONVERSION
) -> DataFrame:
    """Return measurements with their total engagement and a flat proxy revenue per conversion."""
    select_exprs = build_select_list("vw_growth_strategy", revenue_per_conversion)
    return portfolio.partnered_measurements.selectExpr(select_exprs)
