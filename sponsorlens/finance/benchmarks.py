"""Percentile benchmarks for revenue per measurement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlens.plans import views
from sponsorlens.plans.portfolio import Portfolio

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def revenue_percentiles(
    portfolio: Portfolio, relative_error: float = 0.0005
) -> DataFrame:
    """Compute approximate percentiles of revenue per measurement by platform.

    Each task keeps a small quantile sketch per platform, so platform skew adds no cost. Each
    estimate is an observed value whose rank is off by at most ``relative_error`` of the row count.
    """
    approx_percentiles = F.percentile_approx(
        "revenue_generated", list(PERCENTILES.values()), round(1 / relative_error)
    )
    return (
        views.executive_analytics(portfolio)
        .groupBy("platform")
        .agg(
            F.count("*").alias("measurements"),
            *(
                approx_percentiles[index].alias(name)
                for index, name in enumerate(PERCENTILES)
            ),
        )
    )
