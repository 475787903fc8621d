"""Streaming jobs for incoming measurements. Static tables are read once per run."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlens.cleaning.tables import parse_measurements
from sponsorlens.functions.arithmetic import percent
from sponsorlens.operators.joins import lookup_join
from sponsorlens.operators.tables import aggregate_by
from sponsorlens.plans.rollups import TOTAL_AGGREGATES
from sponsorlens.plans.views import VIEW_COLUMNS, with_rates
from sponsorlens.sources.parquet import write_table
from sponsorlens.sources.schemas import DERIVED_COLUMNS, MEASUREMENT_SCHEMA
from sponsorlens.sources.scratch import materialize, temporary_tables
from sponsorlens.sources.storage import Folder
from sponsorlens.sources.versions import KeyedTable, VersionedTable
from sponsorlens.streaming.base import StreamingJob


class _MeasurementJob(StreamingJob):
    source_table = "performance"
    needed_columns = tuple(MEASUREMENT_SCHEMA.names)

    def transform(self, raw_df: DataFrame) -> DataFrame:
        parsed_df = parse_measurements(raw_df).select(*self.needed_columns)
        return self.first_deliveries(parsed_df, "performance_id")


class EffectivenessFeed(_MeasurementJob):
    """Appends each measurement once to ``effectiveness``, with campaign details and three rates.

    Measurements with a missing or unknown campaign are appended to ``quarantine``.
    """

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        for table, df in self._route(batch_df).items():
            write_table(df, self.path(table), f"batch={batch_id}")

    def result(self) -> DataFrame:
        return self._read("effectiveness")

    def quarantine(self) -> DataFrame:
        """Return the quarantined measurements with their rejection ``reason``."""
        return self._read("quarantine")

    @cached_property
    def _campaigns(self) -> DataFrame:
        return materialize(self.portfolio.campaigns.drop(*DERIVED_COLUMNS))

    def _route(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        matched_df, unmatched_df = (
            lookup_join(
                batch_df, self._campaigns, "campaign_id", how, row_id="performance_id"
            )
            for how in ("inner", "left_anti")
        )
        reason_expr = (
            "IF(campaign_id IS NULL, 'missing_campaign', 'unknown_campaign') AS reason"
        )
        return {
            "effectiveness": with_rates(matched_df).select(
                VIEW_COLUMNS["vw_campaign_effectiveness"]
            ),
            "quarantine": unmatched_df.selectExpr(*batch_df.columns, reason_expr),
        }

    def _read(self, table: str) -> DataFrame:
        if Folder(self.spark, self.path(table)).exists():
            return self.spark.read.parquet(self.path(table)).drop("batch")
        return self._route(self.spark.createDataFrame([], MEASUREMENT_SCHEMA))[table]


class DailyPlatformKpis(_MeasurementJob):
    """Maintains revenue, reach, engagement and conversion rate per date and platform.

    The stored metrics are additive, so a late row is simply added to its day's published totals.
    """

    _SCHEMA = """date date, platform string, measurements bigint, revenue decimal(22,2),
                 impressions bigint, clicks bigint, conversions bigint, engagement bigint"""

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._days.has_reached(batch_id):
            return
        keys = ["date", "platform"]
        aggs = {name: f"sum({name})" for name in TOTAL_AGGREGATES}
        enriched_df = lookup_join(
            batch_df, self._platforms, "campaign_id", row_id="performance_id"
        )
        union_df = self._days.read().unionByName(
            aggregate_by(enriched_df, keys, TOTAL_AGGREGATES)
        )
        self._days.commit(batch_id, aggregate_by(union_df, keys, aggs))

    def result(self) -> DataFrame:
        return self._days.read().select(
            "date",
            "platform",
            "measurements",
            "revenue",
            F.col("impressions").alias("reach"),
            "engagement",
            percent("conversions", "clicks").alias("conversion_rate_pct"),
        )

    @cached_property
    def _platforms(self) -> DataFrame:
        return materialize(
            self.portfolio.partnered_campaigns.select("campaign_id", "platform")
        )

    @cached_property
    def _days(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.path("daily_platform_kpis"), self._SCHEMA
        )


class CampaignPayback(_MeasurementJob):
    """Tracks the first date on which a campaign's cumulative daily revenue exceeds its budget.

    Late data can change that date, so each campaign's daily revenue is kept in ``ledger``. A batch
    upserts only the affected days and the ``campaign_states`` rows of the affected campaigns.
    Only campaigns with a positive budget are tracked, and budgets are assumed not to change.
    """

    needed_columns = ("performance_id", "campaign_id", "date", "revenue_generated")

    _STATE = {
        "revenue": "sum(revenue)",
        "last_date": "max(date)",
        "payback_date": "min(date) FILTER (WHERE earned > campaign_budget)",
    }

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.filter("date IS NOT NULL")
        daily_df = aggregate_by(
            dated_df, ["campaign_id", "date"], {"revenue": TOTAL_AGGREGATES["revenue"]}
        )
        with temporary_tables(self.spark) as materialize_temp:
            deltas_df = materialize_temp(
                daily_df.join(self._budgets, "campaign_id").drop("campaign_budget")
            )
            if not self._ledger.has_reached(batch_id):
                self._ledger.add(batch_id, deltas_df)
            if not self._states.has_reached(batch_id):
                self._states.upsert(
                    batch_id, self._states_from(self._ledger.rows_of(deltas_df))
                )

    def result(self) -> DataFrame:
        return self._states.read()

    def _states_from(self, ledger_df: DataFrame) -> DataFrame:
        cumulative_expr = (
            "sum(revenue) OVER (PARTITION BY campaign_id ORDER BY date) AS earned"
        )
        cumulative_df = ledger_df.selectExpr("*", cumulative_expr).join(
            self._budgets, "campaign_id"
        )
        return aggregate_by(
            cumulative_df, ["campaign_id", "campaign_budget"], self._STATE
        )

    @cached_property
    def _budgets(self) -> DataFrame:
        funded_df = self.portfolio.campaigns.filter("campaign_budget > 0")
        budget_agg = {"campaign_budget": "max(campaign_budget)"}
        return materialize(aggregate_by(funded_df, ["campaign_id"], budget_agg))

    @cached_property
    def _ledger(self) -> KeyedTable:
        schema = "campaign_id string, date date, revenue decimal(22,2)"
        return KeyedTable(
            self.spark, self.path("ledger"), schema, ["campaign_id", "date"]
        )

    @cached_property
    def _states(self) -> KeyedTable:
        schema = """campaign_id string, campaign_budget decimal(12,2), revenue decimal(22,2),
                    last_date date, payback_date date"""
        return KeyedTable(
            self.spark, self.path("campaign_states"), schema, ["campaign_id"]
        )
