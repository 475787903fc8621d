"""Monthly revenue growth and quarterly brand retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlens.functions.arithmetic import money, percent, percent_change
from sponsorlens.plans.portfolio import Portfolio
from sponsorlens.plans.rollups import Rollups


def calendar_revenue_growth(rollups: Rollups) -> DataFrame:
    """Return monthly revenue with MoM growth, YoY growth and YTD totals, zero-filling gaps."""
    monthly_revenue = (
        rollups.days.filter("date IS NOT NULL")
        .groupBy(F.trunc("date", "month").alias("measured"))
        .agg(money("sum(revenue)").alias("revenue"))
        .selectExpr(
            "*", "add_months(lead(measured) OVER (ORDER BY measured), -1) AS gap_end"
        )
        .selectExpr(
            "*",
            "explode(sequence(measured, coalesce(gap_end, measured), INTERVAL 1 MONTH)) AS start",
        )
        .selectExpr("start", "IF(start = measured, revenue, 0) AS revenue")
    )
    with_prior_periods = monthly_revenue.selectExpr(
        "*",
        "lag(revenue, 1) OVER (ORDER BY start) AS month_before",
        "lag(revenue, 12) OVER (ORDER BY start) AS year_before",
        "sum(revenue) OVER (PARTITION BY year(start) ORDER BY start) AS year_so_far",
    )
    return with_prior_periods.select(
        F.date_format("start", "yyyy-MM").alias("month"),
        "revenue",
        percent_change("revenue", "month_before").alias("mom_growth_pct"),
        percent_change("revenue", "year_before").alias("yoy_growth_pct"),
        money("year_so_far").alias("ytd_revenue"),
    ).orderBy("month")


def brand_retention_cohorts(portfolio: Portfolio) -> DataFrame:
    """Return the share of each quarterly onboarding cohort that starts a campaign, by quarter."""
    cohorts = portfolio.brands.filter("onboard_date IS NOT NULL").select(
        "brand_id", F.trunc("onboard_date", "quarter").alias("cohort")
    )
    cohort_sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_brands"))
    # Pre-aggregate to one row per brand and quarter so high-volume brands do not skew the join.
    active_quarters = portfolio.campaigns.groupBy(
        "brand_id", F.trunc("campaign_start_date", "quarter").alias("quarter")
    ).count()
    return (
        active_quarters.join(cohorts, "brand_id")
        .filter("quarter >= cohort")
        .groupBy(
            "cohort",
            F.expr("int(months_between(quarter, cohort) / 3)").alias("quarters_since"),
        )
        .agg(F.count("*").alias("active_brands"), F.sum("count").alias("campaigns"))
        .join(cohort_sizes, "cohort")
        .select(
            "cohort",
            "quarters_since",
            "cohort_brands",
            "active_brands",
            "campaigns",
            percent("active_brands", "cohort_brands").alias("retention_pct"),
        )
    )
