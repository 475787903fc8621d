"""Test dashboards: hand-calculated metrics, all outcomes of the four signals, and sort orders."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from sponsorlens.plans import views
from sponsorlens.plans.portfolio import open_raw
from sponsorlens.plans.rollups import Rollups, MaterializedRollups
from sponsorlens.sources.scratch import materialize
from tests.builders import column, collect_sorted


@pytest.fixture(scope="module")
def odd_rollups(spark_at_scale, odd_dir) -> Rollups:
    return MaterializedRollups(open_raw(spark_at_scale, odd_dir), materialize)


def build_single_measurement_campaigns(*rows: dict) -> dict[str, list[dict]]:
    """Build input tables with one campaign per measurement, each with a budget of 100."""
    performance = [
        row | {"campaign_id": f"C{i}"} for i, row in enumerate(rows, start=1)
    ]
    return {"campaigns": [{}] * len(rows), "performance": performance}


def test_row_rates_round_half_up_and_handle_division_by_zero(portfolio_of):
    portfolio = portfolio_of(
        campaigns=[{"campaign_budget": 200}, {"campaign_budget": 0}],
        performance=[
            {"clicks": 23, "impressions": 160, "revenue_generated": -1},
            {"campaign_id": "C2"},
        ],
    )
    rates_df = views.campaign_effectiveness(portfolio).select(
        "ctr_pct", "conversion_rate_pct", "roi_ratio"
    )
    assert collect_sorted(rates_df) == [
        (None, None, None),
        (Decimal("14.38"), 0, Decimal("-0.01")),
    ]
