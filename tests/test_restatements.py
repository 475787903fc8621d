"""Test that merging updates gives the same result regardless of batching, replays or failures."""

from __future__ import annotations

from datetime import date

import pytest
from sponsorlens.jobs.daily_summary import refresh_daily_summary
from sponsorlens.jobs.restatements import PerformanceTable
from sponsorlens.sources.versions import CommitLog
from tests.builders import column, collect_sorted


@pytest.fixture
def moved_row(portfolio_of):
    """Build a portfolio with three monthly measurements and an update moving January's to March."""
    return portfolio_of(
        performance=[
            {"date": f"2024-0{month}-01", "revenue_generated": 10}
            for month in (1, 2, 3)
        ],
        performance_updates=[
            {"performance_id": "P1", "date": "2024-03-01", "revenue_generated": 4}
        ],
    )


def test_merge_across_all_months_does_not_rewrite_existing_files(
    spark, portfolio_of, tmp_path
):
    rows = [{"date": f"2024-{i % 12 + 1:02}-01"} for i in range(120)]
    updates = [rows[i] | {"performance_id": f"P{i + 1}"} for i in range(12)]
    portfolio = portfolio_of(performance=rows, performance_updates=updates)
    table = PerformanceTable(spark, str(tmp_path))
    table.create_if_absent(portfolio.measurements)
    files_before = set(table.read().inputFiles())

    table.merge(portfolio.source("performance_updates"))

    files_after = set(table.read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 12
    )
    assert collect_sorted(table.read().groupBy("outcome").count()) == [
        ("untouched", 108),
        ("updated", 12),
    ]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    spark, moved_row, tmp_path
):
    table = PerformanceTable(spark, str(tmp_path))
    table.create_if_absent(moved_row.measurements)

    def fail_write(*args):
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(CommitLog, "write", fail_write)
        table.merge(moved_row.source("performance_updates"))
    assert column(table.read(), "revenue_generated") == [10, 10, 10]

    table.merge(moved_row.source("performance_updates"))
    assert column(table.read(), "revenue_generated") == [4, 10, 10]


def test_daily_summary_drops_dates_with_no_remaining_measurements(moved_row, tmp_path):
    summary_df = refresh_daily_summary(
        moved_row, moved_row.source("performance_updates"), str(tmp_path)
    )
    assert collect_sorted(summary_df) == [
        (date(2024, 2, 1), 1, 0, 10, 0),
        (date(2024, 3, 1), 2, 0, 14, 4),
    ]
