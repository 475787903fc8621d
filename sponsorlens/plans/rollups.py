"""Per-campaign and per-day aggregates of the measurements, used as inputs to the reports.

The reports are defined over the views, which repeat a campaign's attributes on each of its
measurements. Aggregating before joining gives the same results from one row per campaign, so the
fact table is rarely joined and map-side aggregation handles skewed campaigns.
A rollup defines every measure that any report needs; Spark prunes those a query does not select.
"""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sponsorlens.functions.arithmetic import MONEY_TOTAL_TYPE
from sponsorlens.operators.concurrency import run_concurrently
from sponsorlens.operators.joins import join_strategy
from sponsorlens.operators.tables import aggregate_by
from sponsorlens.plans.portfolio import Portfolio, open_trusted
from sponsorlens.plans.views import ENGAGEMENT, REVENUE_PER_CONVERSION, with_rates
from sponsorlens.sources.scratch import Materializer, materialize

TOTAL_AGGREGATES = {
    "measurements": "count(*)",
    "revenue": "sum(revenue_generated)",
    "impressions": "sum(impressions)",
    "clicks": "sum(clicks)",
    "conversions": "sum(conversions)",
    "engagement": f"sum({ENGAGEMENT})",
}

# A campaign whose end date precedes its start date is treated as running on its start date only.
EFFECTIVE_END_DATE = "greatest(campaign_start_date, campaign_end_date)"
IN_CAMPAIGN_PERIOD = f"date BETWEEN campaign_start_date AND {EFFECTIVE_END_DATE}"

_BOOKING_COLUMNS = [
    "campaign_id",
    "influencer_id",
    "campaign_budget",
    "campaign_start_date",
    "campaign_end_date",
]

_CONVERTING_ROWS_FILTER = f"FILTER (WHERE conversions > 0 AND {ENGAGEMENT} > 0)"

# Min and max support "any row matches" checks; sums of squares give the variance across rows.
_CAMPAIGN_DETAIL_AGGREGATES = {
    "best_revenue": "max(revenue_generated)",
    "has_row_without_revenue": "bool_or(revenue_generated = 0)",
    "most_conversions": "max(conversions)",
    "least_engagement": f"min({ENGAGEMENT})",
    "most_engagement": f"max({ENGAGEMENT})",
    "best_engagement_per_impression": f"max(try_divide({ENGAGEMENT}, impressions))",
    "revenue_squares": "sum(revenue_generated * revenue_generated)",
    "conversion_squares": "sum(CAST(bigint(conversions) * conversions AS decimal(28,0)))",
    "converting_rows": f"count(*) {_CONVERTING_ROWS_FILTER}",
    "converting_conversions": f"sum(conversions) {_CONVERTING_ROWS_FILTER}",
    "converting_engagement": f"sum({ENGAGEMENT}) {_CONVERTING_ROWS_FILTER}",
}

_SPEND_AGGREGATES = {"spend": "sum(campaign_budget)"}

_RATE_AGGREGATES = {
    "revenue": TOTAL_AGGREGATES["revenue"],
    "conversions": TOTAL_AGGREGATES["conversions"],
    "measurements": TOTAL_AGGREGATES["measurements"],
    **_SPEND_AGGREGATES,
    "budgeted_rows": "count(campaign_budget)",
    "revenue_stddev": "stddev_pop(revenue_generated)",
    "roi_total": "sum(roi_ratio)",
    "roi_rows": "count(roi_ratio)",
    "worst_roi": "min(roi_ratio)",
    "best_roi": "max(roi_ratio)",
    "conversion_rate_total": "sum(conversion_rate_pct)",
    "conversion_rate_rows": "count(conversion_rate_pct)",
}


class Rollups:
    """The shared aggregates of one portfolio, as lazy DataFrames.

    ``spend`` counts a campaign's budget once per measurement, matching the sum of a view's budget
    column. This overstates the actual budget; ``sponsorlens.finance`` counts each budget once.
    ``proxy_revenue`` values every conversion at ``revenue_per_conversion``.
    """

    def __init__(
        self, portfolio: Portfolio, revenue_per_conversion: int = REVENUE_PER_CONVERSION
    ):
        self.portfolio = portfolio
        self.revenue_per_conversion = revenue_per_conversion

    @cached_property
    def rows(self) -> DataFrame:
        """The measurements, for reports that aggregate before joining to campaigns."""
        return self.portfolio.measurements

    @cached_property
    def campaign_rows(self) -> DataFrame:
        """Measurements inner-joined to their campaign's budget, dates and influencer id."""
        return self.portfolio.measurements_of(
            self.portfolio.campaigns.select(_BOOKING_COLUMNS)
        )

    @cached_property
    def partnered_rows(self) -> DataFrame:
        """The ``campaign_rows`` whose brand and influencer exist.

        Every view except the effectiveness view is limited to these rows.
        """
        return self.portfolio.measurements_of(
            self.portfolio.partnered_campaigns.select(_BOOKING_COLUMNS)
        )

    @cached_property
    def campaign_totals(self) -> DataFrame:
        """``rows`` aggregated by campaign id."""
        return aggregate_by(
            self.rows, ["campaign_id"], self._totals() | _CAMPAIGN_DETAIL_AGGREGATES
        )

    @cached_property
    def campaigns(self) -> DataFrame:
        """One row per campaign in the effectiveness view, with its attributes and totals."""
        return self._with_totals(self.portfolio.campaigns)

    @cached_property
    def partnered_campaigns(self) -> DataFrame:
        """One row per campaign in the other four views, with its brand, influencer and totals."""
        return self._with_totals(self.portfolio.partnered_campaigns)

    @cached_property
    def campaign_rates(self) -> DataFrame:
        """One row per campaign in the effectiveness view, with aggregates of its rounded rates.

        Rates are rounded per row before averaging, so the budget must be joined before aggregating.
        """
        return aggregate_by(
            with_rates(self.campaign_rows), ["campaign_id"], _RATE_AGGREGATES
        )

    @cached_property
    def stored_campaign_rates(self) -> DataFrame:
        """Materialized ``campaign_rates``, for reports that read it more than once."""
        return materialize(self.campaign_rates)

    @cached_property
    def days(self) -> DataFrame:
        """Daily totals for the effectiveness view. Null dates form their own group."""
        return self._days_of(self.portfolio.campaigns)

    @cached_property
    def partnered_days(self) -> DataFrame:
        """Daily totals for the other four views. Null dates form their own group."""
        return self._days_of(self.portfolio.partnered_campaigns)

    def with_stored_campaigns(self) -> Rollups:
        """Return a copy with ``partnered_campaigns`` materialized for reuse across reports."""
        rollups = copy(self)
        rollups.partnered_campaigns = materialize(self.partnered_campaigns)
        return rollups

    def rereadable(self, df: DataFrame) -> DataFrame:
        """Materialize a projection of the measurements for repeated reads if the table is large."""
        return materialize(df) if self.portfolio.measurement_partitions else df

    def _totals(self) -> dict[str, str]:
        return TOTAL_AGGREGATES | {
            "proxy_revenue": f"{self.revenue_per_conversion} * sum(conversions)"
        }

    def _with_totals(self, campaigns_df: DataFrame) -> DataFrame:
        joined_df = campaigns_df.join(self.campaign_totals, "campaign_id")
        return joined_df.selectExpr("*", "campaign_budget * measurements AS spend")

    def _days_of(self, campaigns_df: DataFrame) -> DataFrame:
        """Aggregate the measurements of the given campaigns by date.

        Large tables are joined within their salted partitions, and each task emits one row per
        date. Any other shuffle join runs after pre-aggregating to one row per campaign and date.
        """
        budgets_df = campaigns_df.select("campaign_id", "campaign_budget")
        is_salted = self.portfolio.measurement_partitions is not None
        if (
            is_salted
            or join_strategy(self.portfolio.source("campaigns")) == "broadcast"
        ):
            measurements_df = self.portfolio.measurements_of(budgets_df)
            return aggregate_by(
                measurements_df, ["date"], self._totals() | _SPEND_AGGREGATES
            )
        campaign_daily_df = aggregate_by(
            self.rows, ["campaign_id", "date"], self._totals()
        )
        joined_df = campaign_daily_df.join(budgets_df, "campaign_id")
        return self._per_day(
            joined_df.selectExpr("*", "campaign_budget * measurements AS spend")
        )

    def _per_day(self, subtotals_df: DataFrame) -> DataFrame:
        sums = {name: f"sum({name})" for name in self._totals()}
        money_sums = {
            name: f"CAST(sum({name}) AS {MONEY_TOTAL_TYPE})"
            for name in ("revenue", "spend")
        }
        return aggregate_by(subtotals_df, ["date"], sums | money_sums)


class MaterializedRollups(Rollups):
    """Rollups that are materialized eagerly, for jobs that run many reports.

    The measurements are joined only once. On large tables the join also co-locates each campaign's
    rows, so map-side aggregation leaves little data to shuffle.
    """

    def __init__(
        self,
        portfolio: Portfolio,
        materializer: Materializer,
        revenue_per_conversion: int = REVENUE_PER_CONVERSION,
    ):
        portfolio = portfolio.stored(
            materializer, ("campaigns", "brands", "influencers")
        )
        super().__init__(portfolio, revenue_per_conversion)

        partnered_df = portfolio.partnered_campaigns.selectExpr(
            "campaign_id", "true AS is_partnered"
        )
        campaigns_df = portfolio.campaigns.select(_BOOKING_COLUMNS).join(
            partnered_df, "campaign_id", "left"
        )
        joined_df = portfolio.measurements_of(campaigns_df)
        if portfolio.measurement_partitions:
            # Sorting by campaign improves compression, both in this write and in later shuffles.
            joined_df = joined_df.sortWithinPartitions("campaign_id", "date")
        self.rows = self.campaign_rows = materializer(joined_df)
        self.partnered_rows = self.rows.filter("is_partnered")

        campaign_measures = self._totals() | _CAMPAIGN_DETAIL_AGGREGATES
        rollup_dfs = [
            aggregate_by(
                with_rates(self.rows),
                ["campaign_id"],
                campaign_measures | _RATE_AGGREGATES,
            ),
            aggregate_by(
                self.rows, ["date", "is_partnered"], self._totals() | _SPEND_AGGREGATES
            ),
        ]
        per_campaign_df, per_day_df = run_concurrently(
            portfolio.spark, materializer, rollup_dfs
        )
        self.campaign_totals = per_campaign_df.select("campaign_id", *campaign_measures)
        self.campaign_rates = per_campaign_df.select("campaign_id", *_RATE_AGGREGATES)
        self.stored_campaign_rates = self.campaign_rates
        self.days = self._per_day(per_day_df)
        self.partnered_days = self._per_day(per_day_df.filter("is_partnered"))
        self.campaigns, self.partnered_campaigns = run_concurrently(
            portfolio.spark, materializer, [self.campaigns, self.partnered_campaigns]
        )

    def rereadable(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged, since the measurements are already materialized."""
        return df


def open_rollups(spark: SparkSession, data_dir: str) -> Rollups:
    """Return the rollups for a folder of raw Parquet tables, opened with ``open_trusted``."""
    return Rollups(open_trusted(spark, data_dir))
