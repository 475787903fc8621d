"""Upsert restated and late-arriving measurements into the stored performance table."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from sponsorlens.cleaning.steps import add_quality_flags
from sponsorlens.cleaning.tables import parse_measurements
from sponsorlens.operators.joins import lookup_join
from sponsorlens.plans.portfolio import Portfolio
from sponsorlens.sources.parquet import write_table
from sponsorlens.sources.schemas import CLEAN_SCHEMAS, MEASUREMENT_SCHEMA, TEXT
from sponsorlens.sources.scratch import temporary_tables
from sponsorlens.sources.versions import KeyedTable

# The update that produced each row, and the row's change type relative to the initial load.
_PROVENANCE_FIELDS = [
    StructField("update_id", LongType()),
    StructField("reported_at", TimestampType()),
    StructField("outcome", TEXT),
]
_UPDATE_ORDER_KEY = "struct(reported_at, update_id)"
_CHANGE_FEED_COLUMNS = (
    "campaign_id",
    "date",
    "conversions",
    "revenue_generated",
    "outcome",
)


class PerformanceTable:
    """Measurements keyed by id, keeping the latest update for each.

    Each row records its source update, so duplicate and out-of-order updates are safe. A merge
    writes only the changed rows and does not rewrite existing files.
    With ``budgets_from``, rows also include the cleaned performance table's three quality flags.
    """

    def __init__(
        self, spark: SparkSession, location: str, budgets_from: Portfolio | None = None
    ):
        self.spark = spark
        self._budgets_from = budgets_from
        self._changes_dir = posixpath.join(location, "changes")
        fields = CLEAN_SCHEMAS["performance"] if budgets_from else MEASUREMENT_SCHEMA
        self._schema = StructType([*fields, *_PROVENANCE_FIELDS])
        self._table = KeyedTable(spark, location, self._schema, ["performance_id"])

    @property
    def version(self) -> int:
        """The table version: 0 on creation, incremented by each merge that changes rows."""
        version = self._table.version
        if version is None:
            raise FileNotFoundError("the performance table has not been created")
        return version

    def create_if_absent(self, measurements: DataFrame) -> None:
        """Initialize the table from cleaned measurements if it does not exist."""
        if self._table.version is None:
            provenance = (
                "NULL AS update_id",
                "NULL AS reported_at",
                "'untouched' AS outcome",
            )
            self._table.commit(0, measurements.selectExpr("*", *provenance))

    def read(self) -> DataFrame:
        """Return the current rows. ``outcome`` is ``untouched``, ``updated`` or ``inserted``."""
        return self._table.read()

    def merge(self, raw_updates: DataFrame) -> None:
        """Upsert raw updates, each a full measurement with ``update_id`` and ``reported_at``.

        Keeps the latest ``reported_at`` (nulls sort first), breaking ties by highest ``update_id``.
        """
        next_version = self.version + 1
        with temporary_tables(self.spark) as materialize:
            latest_updates = materialize(
                _get_latest_updates(parse_measurements(raw_updates))
            )
            changes = write_table(
                self._effective(latest_updates), self._changes_dir, str(next_version)
            )

        if not changes.isEmpty():
            self._table.upsert(next_version, changes)

    def movements_after(self, version: int) -> DataFrame:
        """Return the change feed since ``version``, which must be older than the current version.

        Each row has a measurement's campaign, date, conversions, revenue and outcome, with a
        ``sign`` of 1 for added rows and -1 for replaced rows.
        """
        versions = range(version + 1, self.version + 1)
        changes = self.spark.read.parquet(
            *(f"{self._changes_dir}/{v}" for v in versions)
        )
        postimages = changes.selectExpr(*_CHANGE_FEED_COLUMNS, "1 AS sign")
        preimages = changes.filter("replaced IS NOT NULL").selectExpr(
            "replaced.*", "-1 AS sign"
        )
        return postimages.unionByName(preimages)

    def _effective(self, latest_updates: DataFrame) -> DataFrame:
        """Return the rows to upsert: updates with a new id or newer than the existing row."""
        existing = self._table.rows_of(latest_updates).selectExpr(
            "performance_id",
            f"{_UPDATE_ORDER_KEY} AS stored_report",
            f"struct({', '.join(_CHANGE_FEED_COLUMNS)}) AS replaced",
        )
        outcome = (
            "IF(replaced.outcome IN ('untouched', 'updated'), 'updated', 'inserted')"
        )
        return (
            self._flagged(latest_updates)
            .join(existing, "performance_id", "left")
            .filter(f"stored_report IS NULL OR {_UPDATE_ORDER_KEY} > stored_report")
            .withColumn("outcome", F.expr(outcome))
            .select(*self._schema.names, "replaced")
        )

    def _flagged(self, updates: DataFrame) -> DataFrame:
        if self._budgets_from is None:
            return updates
        budgets = self._budgets_from.campaigns.select("campaign_id", "campaign_budget")
        campaigns = self._budgets_from.source("campaigns")
        with_budget = lookup_join(
            updates,
            budgets,
            "campaign_id",
            "left",
            row_id="performance_id",
            size_like=campaigns,
        )
        return add_quality_flags(with_budget)


def upsert_performance(
    portfolio: Portfolio, raw_updates: DataFrame, table_dir: str
) -> DataFrame:
    """Upsert into and return the table at ``table_dir``, creating it from the portfolio if absent."""
    table = PerformanceTable(portfolio.spark, table_dir, budgets_from=portfolio)
    table.create_if_absent(portfolio.performance)
    table.merge(raw_updates)
    return table.read().drop("reported_at")


def _get_latest_updates(updates: DataFrame) -> DataFrame:
    value_columns = ", ".join(
        name for name in updates.columns if name != "performance_id"
    )
    latest = F.expr(f"max_by(struct({value_columns}), {_UPDATE_ORDER_KEY}) AS latest")
    return (
        updates.groupBy("performance_id")
        .agg(latest)
        .select("performance_id", "latest.*")
    )
