"""Test each cleaning rule on a minimal set of rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from sponsorlens.plans.portfolio import open_raw
from sponsorlens.sources.schemas import CLEAN_SCHEMAS, TABLES
from tests.builders import column, collect_sorted
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("table", TABLES)
def test_dedup_by_id_matches_full_row_dedup_for_exact_duplicates(spark, odd_dir, table):
    expected_df = open_raw(spark, odd_dir, trust_ids=False).table(table)

    assert expected_df.schema.simpleString() == CLEAN_SCHEMAS[table].simpleString()
    assert_same_rows(open_raw(spark, odd_dir, trust_ids=True).table(table), expected_df)


def test_dedup_keeps_distinct_rows_with_same_id(portfolio_of):
    rows = [{"performance_id": "P", "clicks": clicks} for clicks in ("1", "1.0", "2")]
    assert column(
        portfolio_of(trust_ids=False, performance=rows).performance, "clicks"
    ) == [1, 2]


def test_normalises_label_casing_and_fills_missing_values(portfolio_of):
    portfolio = portfolio_of(
        brands=[
            {"city": "osk-on-TARROW 9b", "industry": "SaaS"},
            {"city": "N/A", "industry": " Toys"},
        ],
        influencers=[{"city": "l'ambrevé"}, {"city": "NAN"}, {"city": None}],
        payments=[
            {"payment_status": status} for status in ("ON HOLD", "paid ", "nAn", "")
        ],
    )
    assert column(portfolio.brands, "city") == ["Osk-On-Tarrow 9B", "Nan"]
    assert column(portfolio.brands, "industry") == ["Saas", " toys"]
    assert column(portfolio.influencers, "city") == ["L'Ambrevé", "Unknown", "Unknown"]
    assert column(portfolio.payments, "payment_status") == [
        "On hold",
        "Paid ",
        "Pending",
        "Pending",
    ]


def test_median_rate_includes_duplicates(portfolio_of):
    rates = [("A", "1"), ("B", "2"), ("C", "9"), ("C", "9"), ("D", "high")]
    rows = [
        {"influencer_id": influencer_id, "engagement_rate": rate}
        for influencer_id, rate in rates
    ]

    cleaned_df = portfolio_of(influencers=rows).influencers

    assert column(cleaned_df, "engagement_rate") == [1, 2, 9, Decimal("5.50")]
    assert column(cleaned_df, "high_engagement_flag") == ["Low", "Low", "High", "High"]


@pytest.mark.parametrize(
    ("rates", "filled", "flags"),
    [
        (["5.71", "5.72"], Decimal("5.72"), ["Low", "High", "High"]),
        (["-5.72", "-5.71"], Decimal("-5.72"), ["Low", "High", "High"]),
        ([], None, ["Low"]),
    ],
)
def test_imputed_rate_is_rounded_but_flag_uses_exact_median(
    portfolio_of, rates, filled, flags
):
    rows = [{"engagement_rate": rate} for rate in [*rates, None]]

    cleaned_df = portfolio_of(influencers=rows).influencers

    assert column(cleaned_df, "engagement_rate")[-1] == filled
    assert column(cleaned_df, "high_engagement_flag") == flags


def test_fills_missing_end_date_and_derives_duration(portfolio_of):
    dates = [
        ("2024-01-10", "soon"),
        ("2024-01-10",) * 2,
        ("2024-01-10", "2024-01-05"),
        (None, "2024-01-05"),
    ]
    rows = [
        {"campaign_start_date": start, "campaign_end_date": end} for start, end in dates
    ]

    cleaned_df = portfolio_of(campaigns=rows).campaigns

    assert column(cleaned_df, "campaign_end_date") == [
        date(2024, 1, day) for day in (17, 10, 5, 5)
    ]
    assert column(cleaned_df, "campaign_duration_days") == [7, 1, 1, None]


def test_repeat_brand_flag_counts_duplicates_and_ignores_missing_ids(portfolio_of):
    id_pairs = [
        ("A", "copied"),
        ("A", "copied"),
        ("B", "once"),
        ("C", None),
        ("D", "NA"),
        ("E", "NA"),
    ]
    rows = [
        {"campaign_id": campaign_id, "brand_id": brand_id}
        for campaign_id, brand_id in id_pairs
    ]
    assert (
        column(portfolio_of(campaigns=rows).campaigns, "is_repeat_brand")
        == ["Yes"] + ["No"] * 4
    )


def test_measurement_flags(portfolio_of):
    cleaned_df = portfolio_of(
        campaigns=[
            {"campaign_id": "C1"},
            {"campaign_id": "C1"},
            {"campaign_budget": None},
        ],
        performance=[
            {"revenue_generated": "100.01", "likes": 1, "shares": -1},
            {"revenue_generated": "100.004", "likes": "many"},
            {"revenue_generated": 500, "campaign_id": "C3", "comments": 2},
            {"revenue_generated": -1, "campaign_id": "unknown"},
        ],
    ).performance

    assert collect_sorted(
        cleaned_df.select("performance_id", *cleaned_df.columns[-3:])
    ) == [
        ("P1", "High", "No", "No"),
        ("P2", "Low", "No", "Yes"),
        ("P3", "Low", "No", "No"),
        ("P4", "Low", "Yes", "Yes"),
    ]
