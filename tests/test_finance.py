"""Test the financial reports on inputs small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from sponsorlens.finance import allocation, benchmarks, payments, roi, trends
from sponsorlens.operators.tables import create_summary_df
from sponsorlens.plans import views
from sponsorlens.plans.portfolio import open_raw
from tests.builders import column, collect_sorted


def test_tied_campaigns_have_same_rank_and_cumulative_share(rollups_of):
    revenues = {"C1": 60, "C2": 20, "C3": 20}
    rows = [
        {"campaign_id": campaign_id, "revenue_generated": amount}
        for campaign_id, amount in revenues.items()
    ]

    scorecard_df = roi.campaign_roi_scorecard(
        rollups_of(campaigns=[{}] * 4, performance=rows)
    )

    assert column(scorecard_df, "revenue_rank") == [1, 2, 2, 4]
    assert column(scorecard_df, "cumulative_share_pct") == [60, 100, 100, 100]
    assert column(scorecard_df, "roi_pct") == [-40, -80, -80, -100]


def test_subtotals_do_not_double_count_influencers_or_budgets(rollups_of):
    rollups = rollups_of(
        campaigns=[{"campaign_type": "Reel"}, {"campaign_type": None}],
        performance=[
            {"campaign_id": campaign_id, "revenue_generated": 100}
            for campaign_id in ("C1", "C1", "C2")
        ],
    )

    cube_df = roi.roi_by_dimensions(rollups).filter("slice IN ('0000', '0010')")

    assert collect_sorted(
        cube_df.select("slice", "campaign_type", "influencers", "budget", "roi_pct")
    ) == [
        ("0000", None, 1, 200, 50),
        ("0010", None, 1, 100, 0),
        ("0010", "Reel", 1, 100, 100),
    ]


def test_settlement_uses_paid_amounts_net_of_refunds(rollups_of):
    payment_rows = [
        ("C1", "PAID", 120),
        ("C1", "paid", -20),
        ("C2", "paid ", 100),
        ("C3", "Paid", 101),
    ]
    rollups = rollups_of(
        campaigns=[{}, {}, {}, {"campaign_budget": None}],
        payments=[
            {
                "campaign_id": campaign_id,
                "payment_status": status,
                "amount_paid": amount,
            }
            for campaign_id, status, amount in payment_rows
        ],
    )
    settlements = column(payments.payment_reconciliation(rollups), "settlement")
    assert settlements == ["settled", "underpaid", "overpaid", "no_budget"]


@pytest.mark.parametrize(
    ("budgets", "revenues", "proposed"),
    [
        ([100, 100], [30, 10], [150, 50]),
        ([10, 20, 170], [1000, 100, 100], [20, 40, 140]),
        ([10, 20, 170], [5, 1, -3], [20, 40, 0]),
        ([10, 20], [0, -1], [0, 0]),
    ],
)
def test_budget_above_growth_cap_is_redistributed(
    spark_at_scale, budgets, revenues, proposed
):
    rows = [
        (str(i), Decimal(budgets[i]), Decimal(revenues[i])) for i in range(len(budgets))
    ]
    schema = "influencer_id string, current_budget decimal(22,2), revenue decimal(22,2)"

    allocation_df = allocation.reallocate_budget(
        create_summary_df(spark_at_scale, rows, schema), max_growth=2
    )

    assert column(allocation_df, "proposed_budget") == pytest.approx(proposed)


def test_calendar_growth_fills_missing_months_and_resets_ytd_total(rollups_of):
    revenue_by_date = {"2023-11-30": 10, "2023-12-01": 15, "2024-11-02": 30}
    rows = [
        {"date": day, "revenue_generated": amount}
        for day, amount in revenue_by_date.items()
    ]

    months = trends.calendar_revenue_growth(rollups_of(performance=rows)).collect()

    assert len(months) == 13
    assert months[1:3] == [("2023-12", 15, 50, None, 25), ("2024-01", 0, -100, None, 0)]
    assert months[-1] == ("2024-11", 30, None, 200, 30)


def test_cohorts_include_inactive_brands_and_exclude_pre_cohort_campaigns(portfolio_of):
    start_dates = ["2023-12-31", "2024-01-01", "2024-04-01", "2024-06-30"]
    portfolio = portfolio_of(
        brands=[{"onboard_date": "2024-03-31"}] * 3,
        campaigns=[{"campaign_start_date": start_date} for start_date in start_dates],
    )
    assert collect_sorted(trends.brand_retention_cohorts(portfolio)) == [
        (date(2024, 1, 1), 0, 3, 1, 1, 33.33),
        (date(2024, 1, 1), 1, 3, 1, 2, 33.33),
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_percentiles_are_observed_values_within_rank_tolerance(spark, request, folder):
    portfolio = open_raw(spark, request.getfixturevalue(folder))
    rows = (
        views.executive_analytics(portfolio)
        .select("platform", "revenue_generated")
        .collect()
    )

    estimates = benchmarks.revenue_percentiles(portfolio).collect()

    assert {row.platform for row in estimates} == {row.platform for row in rows}
    for estimate in estimates:
        values = [
            revenue for platform, revenue in rows if platform == estimate.platform
        ]
        assert estimate.measurements == len(values)
        for name, quantile in benchmarks.PERCENTILES.items():
            assert estimate[name] in values
            assert sum(value < estimate[name] for value in values) <= (
                quantile + 0.001
            ) * len(values)
            assert sum(value <= estimate[name] for value in values) >= (
                quantile - 0.001
            ) * len(values)
