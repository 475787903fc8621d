"""Revenue-weighted reallocation of a fixed total budget across influencers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlens.finance.roi import campaigns_with_revenue
from sponsorlens.functions.arithmetic import money
from sponsorlens.operators.ordering import add_running_totals
from sponsorlens.plans.rollups import Rollups
from sponsorlens.sources.scratch import materialize


def spend_allocation_plan(rollups: Rollups, max_growth: float = 2) -> DataFrame:
    """Return each influencer's current budget, revenue and ``proposed_budget``."""
    influencers = (
        campaigns_with_revenue(rollups)
        .filter("campaign_budget > 0 AND influencer_id IS NOT NULL")
        .groupBy("influencer_id")
        .agg(
            money("sum(campaign_budget)").alias("current_budget"),
            money("sum(revenue)").alias("revenue"),
        )
    )
    return reallocate_budget(materialize(influencers), max_growth)


def reallocate_budget(influencers: DataFrame, max_growth: float) -> DataFrame:
    """Allocate the total ``current_budget`` in proportion to ``revenue``, subject to a cap.

    Each influencer is capped at ``max_growth`` times their current budget. Uncapped influencers all
    get the same rate per unit of revenue, and those with the highest ROI reach their cap first.
    Each row gives a candidate rate by assuming that exactly the rows ranked above it are capped.
    No candidate exceeds the true rate and one equals it, so the true rate is their maximum. If the
    caps sum to less than the total budget, every influencer with positive revenue gets their cap.
    """
    eligible_influencers = influencers.filter("revenue > 0").selectExpr(
        "*",
        f"{max_growth} * current_budget AS ceiling",
        "double(revenue) / current_budget AS yield",
    )
    totals = influencers.selectExpr(
        "struct(sum(current_budget) AS budget, sum(greatest(revenue, 0)) AS revenue)"
    )
    ranked = add_running_totals(
        eligible_influencers,
        [F.desc("yield"), "influencer_id"],
        {"ceilings": "ceiling", "revenues": "revenue"},
    )
    allocation_rate = ranked.withColumn("total", totals.scalar()).selectExpr(
        "max(double(total.budget - ceilings + ceiling) / (total.revenue - revenues + revenue))"
    )
    proposed_budget_sql = (
        f"IF(revenue > 0, least(rate * revenue, {max_growth} * current_budget), 0)"
    )
    return influencers.withColumn("rate", allocation_rate.scalar()).selectExpr(
        *influencers.columns, f"{proposed_budget_sql} AS proposed_budget"
    )
