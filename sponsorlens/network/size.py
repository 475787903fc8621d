"""Approximate distinct counts of active campaigns, brands and influencers over time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sponsorlens.operators.tables import aggregate_by
from sponsorlens.plans import views
from sponsorlens.plans.portfolio import Portfolio

_DISTINCT_ID_COLUMNS = {
    "campaigns": "campaign_id",
    "brands": "brand_id",
    "influencers": "influencer_id",
}


def approx_network_size(portfolio: Portfolio, sketch_bits: int = 14) -> DataFrame:
    """Count measurements exactly and estimate distinct ids per month, per year and for ``all``.

    HyperLogLog sketches are built per month and merged for longer periods, so an id counts once
    per period. The standard error is ``1.04 / sqrt(2 ** sketch_bits)``: 0.8% by default.
    """
    dated_df = views.executive_analytics(portfolio).filter("date IS NOT NULL")
    monthly_sketches = aggregate_by(
        dated_df.selectExpr("*", "trunc(date, 'month') AS month"),
        ["month"],
        {"measurements": "count(*)"}
        | {
            name: f"hll_sketch_agg({id_column}, {sketch_bits})"
            for name, id_column in _DISTINCT_ID_COLUMNS.items()
        },
    )
    periods = "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
    return aggregate_by(
        monthly_sketches.selectExpr("*", f"explode({periods}) AS period"),
        ["period"],
        {"measurements": "sum(measurements)"}
        | {
            name: f"hll_sketch_estimate(hll_union_agg({name}))"
            for name in _DISTINCT_ID_COLUMNS
        },
    )
