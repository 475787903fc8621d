"""Test reports on a small portfolio against hand-calculated results.

The inputs fall exactly on the thresholds: an engagement rate of 8, engagement of 0.05 per
impression and 0.75 per unit of budget, and ROI ratios of 1 and 1.5.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from sponsorlens.catalog import get_all_queries
from sponsorlens.jobs.date_recovery import load_with_date_formats
from sponsorlens.plans.portfolio import open_clean
from tests import builders
from tests.builders import collect_sorted

QUERIES = get_all_queries()


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def january_date(day: int) -> date:
    return date(2024, 1, day)


INPUT_TABLES = {
    "brands": rows("brand_id brand_name", ("B1", "One"), ("B2", None), ("B2", None)),
    "influencers": rows(
        "platform engagement_rate followers_count",
        ("Vidéo", "8", 100),
        ("video", "8.01", 0),
    ),
    "campaigns": rows(
        "brand_id influencer_id campaign_budget campaign_start_date campaign_end_date "
        "campaign_type",
        ("B1", "I1", 100, "2024-01-01", "2024-01-04", "Reel"),
        ("B2", "I2", 200, "2024-01-03", "2024-01-02", " "),
        ("B1", "gone", None, "2024-01-31", "N/A", "reel"),
        ("B1", "I1", 1, "2024-01-31", "2024-02-02", None),
    ),
    "performance": rows(
        "performance_id campaign_id date impressions clicks likes conversions revenue_generated",
        ("P1", "C1", "2024-01-01", 1500, 100, 75, 10, 100),
        ("P1", "C1", "2024-01-01", 1500, 100, 75, 10, 100),
        ("P2", "C1", "2024-01-02", 500, 50, 25, 15, 150),
        ("P3", "C2", "2024-01-02", 1000, 50, 151, 5, 198),
        ("P4", "C3", "2024-01-03", 0, 0, 0, 5, 52),
        ("P5", "C9", "never", 10, 1, 1, 1, -1),
    ),
    "payments": rows(
        "campaign_id payment_date payment_status amount_paid",
        ("C1", "2024-02-10", "PAID", 60),
        ("C1", None, "paid", 5),
        ("C2", "2024-01-10", "Pending", 200),
        ("NA", "2024-01-10", "Paid", 7),
    ),
    "performance_updates": rows(
        "performance_id campaign_id date impressions clicks likes conversions revenue_generated",
        ("P1", "C1", "2024-01-01", "1.5E3", "100.0", 75, 10, "100.001"),
        ("P5", "C9", "2024-01-09", 10, 2, 1, 1, -1),
    ),
}

EXPECTED = {
    "efficiency_rankings": [
        ("cost_effectiveness_score", "C1", 0.75, 2),
        ("cost_effectiveness_score", "C2", 0.81, 1),
        ("engagement_per_follower", "I1", 0.5, 1),
        ("engagement_per_follower", "I2", None, 2),
    ],
    "case_blind_breakdowns": [
        ("campaign_status", None, 2, 2, 448, 8, 0.0837, 750),
        ("campaign_type", " ", 1, 1, 198, 8.01, None, 250),
        ("campaign_type", "Reel", 1, 1, 250, 8, 0.05, 1250),
        ("platform", "Vidéo", 2, 2, 448, 8, 0.0837, 750),
    ],
    "duplicate_ids": [("brands", "B2", 2), ("performance", "P1", 2)],
    "key_constraint_audit": [
        ("brands", "brand_id", "primary_key", 3, 1),
        ("campaigns", "brand_id", "foreign_key", 4, 0),
        ("campaigns", "campaign_id", "primary_key", 4, 0),
        ("campaigns", "influencer_id", "foreign_key", 4, 1),
        ("influencers", "influencer_id", "primary_key", 2, 0),
        ("payments", "campaign_id", "foreign_key", 4, 0),
        ("payments", "payment_id", "primary_key", 4, 0),
        ("performance", "campaign_id", "foreign_key", 6, 1),
        ("performance", "performance_id", "primary_key", 6, 1),
    ],
    "measurement_conflicts": [
        ("P5", "C9", None, 10, 1, 1, 0, 0, 1, -1, 1, 2, "date,clicks"),
        ("P5", "C9", january_date(9), 10, 2, 1, 0, 0, 1, -1, 1, 2, "date,clicks"),
    ],
    # C4 accrues a third of its budget in January.
    "brand_monthly_statement": [
        ("B1", None, 0, 5, 0, None),
        ("B1", january_date(1), Decimal("100.33"), 0, 302, Decimal("100.33")),
        ("B1", date(2024, 2, 1), Decimal("0.67"), 60, 0, 41),
        ("B2", january_date(1), 200, 0, 198, 200),
    ],
}

# With five campaigns, each rank maps to one score. C1 to C5 have 1 to 5 rows, each with revenue 10.
MEASUREMENT_DATES = {
    "C1": ["2024-06-30"],
    "C2": ["2024-01-10", "2024-03-01"],
    "C3": ["2024-01-01"] * 3,
    "C4": ["2024-02-01"] * 4,
    "C5": ["2024-01-05", *["2024-06-29"] * 4],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return builders.write_raw_tables(tmp_path_factory.mktemp("by_hand"), **INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_results(spark, data_dir, name):
    assert collect_sorted(QUERIES[name](spark, data_dir)) == EXPECTED[name]


def test_date_format_priority_is_determined_per_column(spark, portfolio_of, tmp_path):
    expected_dates = {
        "05/03/2024": ("dd/MM/yyyy", date(2024, 3, 5)),
        "13/03/2024": ("dd/MM/yyyy", date(2024, 3, 13)),
        "29.02.2024": ("dd.MM.yyyy", date(2024, 2, 29)),
        "2024-03-05 23:59:59": ("yyyy-MM-dd HH:mm:ss", date(2024, 3, 5)),
    }
    unparseable = [
        "29.02.2023",
        "2024-03-05 24:00:00",
        "5/3/2024",
        "01.01.1600",
        "01.01.2024\n",
    ]
    expected_dates |= dict.fromkeys(unparseable, (None, None))
    portfolio = portfolio_of(
        campaigns=[{"campaign_start_date": "05/04/2024"}],
        performance=[
            {"date": raw_date} for raw_date in [*expected_dates, "2024-01-01", "N/A"]
        ],
    )

    recovery_rows = load_with_date_formats(portfolio, str(tmp_path)).collect()

    expected_start_dates = {"05/04/2024": ("MM/dd/yyyy", date(2024, 5, 4))}
    actual = {
        row.raw_value: (row.date_format, row.recovered_date) for row in recovery_rows
    }
    assert actual == expected_dates | expected_start_dates
    clean_portfolio = open_clean(spark, str(tmp_path))
    assert clean_portfolio.campaigns.first().campaign_end_date == date(2024, 5, 11)
    assert clean_portfolio.performance.filter("date IS NOT NULL").count() == 5


def test_rejects_incomplete_date_format(portfolio_of, tmp_path):
    with pytest.raises(ValueError, match="needs yyyy, MM and dd"):
        load_with_date_formats(portfolio_of(), str(tmp_path), ["dd MMM yy"])
