"""Daily totals maintained incrementally, without rescanning the performance table."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame

from sponsorlens.jobs.restatements import PerformanceTable
from sponsorlens.operators.tables import aggregate_by, union_all
from sponsorlens.plans.portfolio import Portfolio
from sponsorlens.plans.rollups import TOTAL_AGGREGATES
from sponsorlens.sources.versions import VersionedTable

_SCHEMA = """date date, measurements bigint, conversions bigint, revenue decimal(22,2),
             first_revenue decimal(22,2)"""
_FIGURES = ("measurements", "conversions", "revenue")


class DailySummary:
    """Measurement count, conversions and revenue per date. Undated rows are grouped under null.

    The summary is committed with the source version it reflects, so no change is applied twice.
    """

    def __init__(self, source: PerformanceTable, location: str):
        self._source = source
        self._table = VersionedTable(source.spark, location, _SCHEMA)

    def catch_up(self) -> None:
        """Build the summary on the first run, and apply the source's change feed on later runs."""
        summary_version = self._table.version
        source_version = self._source.version
        if summary_version is None:
            daily_totals = aggregate_by(
                self._source.read(),
                ["date"],
                {name: TOTAL_AGGREGATES[name] for name in _FIGURES},
            )
            self._table.commit(
                source_version, daily_totals.selectExpr("*", "revenue AS first_revenue")
            )
        elif summary_version < source_version:
            self._table.commit(
                source_version,
                self._adjusted(self._source.movements_after(summary_version)),
            )

    def read(self) -> DataFrame:
        """Return the daily totals, with ``revenue_change`` relative to the initial build."""
        revenue_change = (
            "CAST(revenue - first_revenue AS decimal(22,2)) AS revenue_change"
        )
        return self._table.read().selectExpr("date", *_FIGURES, revenue_change)

    def _adjusted(self, change_feed: DataFrame) -> DataFrame:
        deltas = change_feed.selectExpr(
            "date",
            "sign AS measurements",
            "sign * bigint(conversions) AS conversions",
            "sign * revenue_generated AS revenue",
            "0 AS first_revenue",
        )
        sums = {name: f"sum({name})" for name in (*_FIGURES, "first_revenue")}
        updated_totals = aggregate_by(
            union_all([self._table.read(), deltas]), ["date"], sums
        )
        return updated_totals.filter("measurements > 0")


def refresh_daily_summary(
    portfolio: Portfolio, raw_updates: DataFrame, output_dir: str
) -> DataFrame:
    """Merge updates into ``performance`` under ``output_dir``, and refresh ``daily_summary``.

    The first run creates both tables from the portfolio's measurements.
    """
    table = PerformanceTable(portfolio.spark, posixpath.join(output_dir, "performance"))
    summary = DailySummary(table, posixpath.join(output_dir, "daily_summary"))
    table.create_if_absent(portfolio.measurements)
    summary.catch_up()
    table.merge(raw_updates)
    summary.catch_up()
    return summary.read()
