"""ROI by campaign and by every combination of portfolio dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from sponsorlens.functions.arithmetic import money, percent, percent_change, ratio
from sponsorlens.operators.joins import lookup_join
from sponsorlens.operators.ordering import add_running_totals
from sponsorlens.operators.tables import aggregate_by
from sponsorlens.plans.rollups import Rollups
from sponsorlens.sources.scratch import materialize

DIMENSIONS = ("industry", "platform", "campaign_type", "high_engagement_flag")

_INFLUENCER_DIMENSIONS = ("platform", "high_engagement_flag")
_CAMPAIGN_DIMENSIONS = ("industry", "campaign_type")


def campaigns_with_revenue(rollups: Rollups) -> DataFrame:
    """Return every campaign with its total ``revenue``, which is 0 if it has no measurements."""
    revenue = rollups.campaign_totals.select("campaign_id", "revenue")
    return rollups.portfolio.campaigns.join(revenue, "campaign_id", "left").fillna(
        0, "revenue"
    )


def campaign_roi_scorecard(rollups: Rollups) -> DataFrame:
    """Compute each campaign's ROI, budget and revenue per day, revenue rank and cumulative share.

    Campaigns with equal revenue share a rank. ``cumulative_share_pct`` is the share of total
    revenue from campaigns that earned at least as much.
    """
    campaigns = materialize(
        campaigns_with_revenue(rollups).select(
            "campaign_id", "campaign_budget", "campaign_duration_days", "revenue"
        )
    )
    revenue_groups = aggregate_by(
        campaigns, ["revenue"], {"tied": "count(*)", "earned": "sum(revenue)"}
    )
    running_totals = add_running_totals(
        revenue_groups,
        [F.desc("revenue")],
        {"campaigns_so_far": "tied", "earned_so_far": "earned"},
    )
    ranked = lookup_join(
        campaigns, running_totals, "revenue", row_id="campaign_id", size_like=campaigns
    )
    return ranked.withColumn(
        "all_revenue", campaigns.agg(F.sum("revenue")).scalar()
    ).select(
        "campaign_id",
        "campaign_budget",
        "revenue",
        percent_change("revenue", "campaign_budget").alias("roi_pct"),
        ratio("campaign_budget", "campaign_duration_days").alias("budget_per_day"),
        ratio("revenue", "campaign_duration_days").alias("revenue_per_day"),
        F.expr("campaigns_so_far - tied + 1").alias("revenue_rank"),
        percent("earned_so_far", "all_revenue").alias("cumulative_share_pct"),
    )


def roi_by_dimensions(rollups: Rollups) -> DataFrame:
    """Compute campaign and influencer counts, revenue, budget and ROI as a cube of ``DIMENSIONS``.

    ``slice`` is a bit string with 1 for each grouped dimension and 0 for each rolled-up one, which
    distinguishes subtotal rows from null dimension values.

    Each influencer has one platform and one engagement tier, so distinct counts are additive across
    those two dimensions. Campaign rows are therefore expanded into 4 grouping sets instead of 16,
    and the remaining subtotals are computed from the small pre-aggregated result.
    """
    per_influencer = _group_with_subtotals(
        rollups.partnered_campaigns,
        ["influencer_id", *_INFLUENCER_DIMENSIONS],
        _CAMPAIGN_DIMENSIONS,
    ).agg(
        *(F.grouping(name).alias(f"all_{name}") for name in _CAMPAIGN_DIMENSIONS),
        F.count("*").alias("campaigns"),
        F.lit(1).alias("influencers"),
        F.sum("revenue").alias("revenue"),
        F.sum("campaign_budget").alias("budget"),
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("campaigns", "influencers", "revenue", "budget")
    ]
    campaign_group_keys = [
        *_CAMPAIGN_DIMENSIONS,
        *(f"all_{name}" for name in _CAMPAIGN_DIMENSIONS),
    ]
    preaggregated = per_influencer.groupBy(
        *campaign_group_keys, *_INFLUENCER_DIMENSIONS
    ).agg(*sum_exprs)
    cube = _group_with_subtotals(
        preaggregated, campaign_group_keys, _INFLUENCER_DIMENSIONS
    ).agg(
        *(F.grouping(name).alias(f"all_{name}") for name in _INFLUENCER_DIMENSIONS),
        *sum_exprs,
    )
    return cube.select(
        F.concat(*(F.expr(f"string(1 - all_{name})") for name in DIMENSIONS)).alias(
            "slice"
        ),
        *DIMENSIONS,
        "campaigns",
        "influencers",
        money("revenue").alias("revenue"),
        money("coalesce(budget, 0)").alias("budget"),
        percent_change("revenue", "budget").alias("roi_pct"),
    )


def _group_with_subtotals(
    df: DataFrame, fixed_keys: Sequence[str], cube_keys: Sequence[str]
) -> GroupedData:
    """Group by ``fixed_keys`` combined with each subset of ``cube_keys`` (a partial cube)."""
    subsets = [
        subset
        for size in range(len(cube_keys) + 1)
        for subset in combinations(cube_keys, size)
    ]
    return df.groupingSets(
        [[*fixed_keys, *subset] for subset in subsets], *fixed_keys, *cube_keys
    )
