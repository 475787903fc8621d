"""Streaming jobs for restated and late-arriving measurements."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sponsorlens.cleaning.tables import parse_measurements
from sponsorlens.functions.dates import utc_date
from sponsorlens.jobs.restatements import PerformanceTable
from sponsorlens.operators.slices import sum_by_key_range
from sponsorlens.operators.tables import aggregate_by
from sponsorlens.quality.checks import NEGATIVE_REVENUE, REVENUE_WITHOUT_IMPRESSIONS
from sponsorlens.rfm.metrics import with_recency
from sponsorlens.sources.versions import KeyedTable, VersionedTable
from sponsorlens.streaming.base import StreamingJob

# An update is late if it is reported more than this many days after its measurement date.
LATE_THRESHOLD_DAYS = 7


class RestatedRfmMetrics(StreamingJob):
    """Merges updates into a stored ``performance`` table and maintains ``campaign_metrics``.

    The table is initialized from the portfolio's measurements. The merge ignores stale and
    duplicate updates, so the stream is stateless. A maximum date cannot be retracted, so inserted
    and removed rows are summed in ``campaign_days``, from which affected campaigns are recomputed.
    """

    source_table = "performance_updates"

    _FIGURES = "frequency bigint, monetary decimal(22,2), restated bigint"
    _SUMS = {name: f"sum({name})" for name in ("frequency", "monetary", "restated")}

    def start(self, raw_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        self._performance.create_if_absent(self.portfolio.measurements)
        self._catch_up()
        return super().start(raw_df, interval)

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return raw_df

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._performance.merge(batch_df)
        self._catch_up()

    def result(self) -> DataFrame:
        """Return RFM metrics. Recency is computed on read, as a new date would change every row."""
        metrics_df = with_recency(
            self._metrics.read().filter("frequency > 0"), "campaign_id"
        )
        return metrics_df.select(
            "campaign_id", "recency", "frequency", "monetary", "restated"
        )

    @cached_property
    def _performance(self) -> PerformanceTable:
        return PerformanceTable(self.spark, self.path("performance"))

    @cached_property
    def _days(self) -> KeyedTable:
        schema = f"campaign_id string, date date, {self._FIGURES}"
        return KeyedTable(
            self.spark, self.path("campaign_days"), schema, ["campaign_id", "date"]
        )

    @cached_property
    def _metrics(self) -> KeyedTable:
        schema = f"campaign_id string, last_date date, {self._FIGURES}"
        return KeyedTable(
            self.spark, self.path("campaign_metrics"), schema, ["campaign_id"]
        )

    def _catch_up(self) -> None:
        """Refresh both derived tables, committing each with the performance version it reflects."""
        version = self._performance.version
        get_changes_after = self._performance.movements_after
        if self._days.version is None:
            deltas_df = self._amounts(
                self._performance.read().selectExpr("*", "1 AS sign")
            )
            partitions = self.portfolio.measurement_partitions
            self._days.commit(
                version,
                sum_by_key_range(deltas_df, ["campaign_id", "date"], partitions),
            )
        elif self._days.version < version:
            self._days.add(
                version, self._amounts(get_changes_after(self._days.version))
            )

        if self._metrics.version is None:
            self._metrics.commit(version, self._measure(self._days.read()))
        elif self._metrics.version < version:
            affected_df = self._days.rows_of(get_changes_after(self._metrics.version))
            self._metrics.upsert(version, self._measure(affected_df))

    @staticmethod
    def _amounts(changes_df: DataFrame) -> DataFrame:
        return changes_df.selectExpr(
            "campaign_id",
            "date",
            "sign AS frequency",
            "sign * revenue_generated AS monetary",
            "IF(outcome = 'untouched', 0, sign) AS restated",
        )

    def _measure(self, daily_df: DataFrame) -> DataFrame:
        last_date_agg = {"last_date": "max(date) FILTER (WHERE frequency > 0)"}
        return aggregate_by(daily_df, ["campaign_id"], last_date_agg | self._SUMS)


class UpdateQuality(StreamingJob):
    """Counts updates, redeliveries, late reports and invalid values per UTC reporting day."""

    source_table = "performance_updates"
    output_mode = "complete"

    _DEFECTS = {
        "late_updates": f"datediff(report_date, date) > {LATE_THRESHOLD_DAYS}",
        "undated": "date IS NULL",
        "negative_revenue": NEGATIVE_REVENUE,
        "revenue_without_impressions": REVENUE_WITHOUT_IMPRESSIONS,
    }
    _COUNTS = {
        "updates": "count_if(is_first)",
        "redeliveries": "count_if(NOT is_first) - count_if(is_first)",
        **{name: f"count_if(is_first AND {rule})" for name, rule in _DEFECTS.items()},
    }

    def transform(self, raw_df: DataFrame) -> DataFrame:
        """Compute daily counts. Redeliveries are total deliveries minus deduplicated deliveries."""
        deliveries_df = parse_measurements(raw_df).select(
            "update_id",
            utc_date("reported_at").alias("report_date"),
            "date",
            "impressions",
            "revenue_generated",
        )
        deduped_df = self.first_deliveries(deliveries_df, "update_id").selectExpr(
            "*", "true AS is_first"
        )
        union_df = deduped_df.unionByName(
            deliveries_df.selectExpr("*", "false AS is_first")
        )
        return aggregate_by(union_df, ["report_date"], self._COUNTS)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._days.has_reached(batch_id):
            self._days.commit(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._days.read()

    @cached_property
    def _days(self) -> VersionedTable:
        schema = ", ".join(
            ["report_date date", *(f"{name} bigint" for name in self._COUNTS)]
        )
        return VersionedTable(self.spark, self.path("daily_counts"), schema)
