"""The five cleaned tables of one marketing portfolio, and the joins between them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from sponsorlens.cleaning import steps, tables
from sponsorlens.operators.concurrency import run_concurrently
from sponsorlens.operators.joins import SALT_COLUMN, join_strategy, lookup_join
from sponsorlens.operators.slices import SaltedLayout, has_dominant_id, sized_partitions
from sponsorlens.sources import parquet, schemas
from sponsorlens.sources.jdbc import Database
from sponsorlens.sources.schemas import ForeignKey
from sponsorlens.sources.scratch import Materializer, materialize

TRUST_IDS_SETTING = "spark.sponsorlens.trustIds"


class Portfolio:
    """Cleaned tables as lazy DataFrames.

    ``source`` loads a table by name. It is called only for the tables that are used.
    """

    def __init__(self, spark: SparkSession, source: Callable[[str], DataFrame]):
        self.spark = spark
        self.source = cache(source)

    @cached_property
    def brands(self) -> DataFrame:
        return self._cleaned("brands")

    @cached_property
    def influencers(self) -> DataFrame:
        return self._cleaned("influencers")

    @cached_property
    def campaigns(self) -> DataFrame:
        return self._cleaned("campaigns")

    @cached_property
    def performance(self) -> DataFrame:
        return self._cleaned("performance")

    @cached_property
    def payments(self) -> DataFrame:
        return self._cleaned("payments")

    @cached_property
    def measurements(self) -> DataFrame:
        """``performance`` without its quality flags, which avoids the join to campaigns."""
        return self._cleaned("performance").drop(*schemas.DERIVED_COLUMNS)

    @cached_property
    def measurement_partitions(self) -> int | None:
        """The shuffle partition count for the measurements, or None if the table is small."""
        return sized_partitions(self.source("performance"))

    @cached_property
    def latest_date(self) -> DataFrame:
        """A single-row DataFrame with the latest measurement date."""
        return self.measurements.selectExpr("max(date) AS latest_date")

    @cached_property
    def partnered_campaigns(self) -> DataFrame:
        """Campaigns inner-joined to their brand and influencer."""
        return self._with_partners(self.campaigns)

    @cached_property
    def partnered_measurements(self) -> DataFrame:
        """Measurements inner-joined to their campaign, brand and influencer.

        ``partnered_campaigns`` is denormalized, so its size cannot be estimated from any source
        table and it is never broadcast. If all three tables are small, each is broadcast instead.
        """
        dim_tables = ("campaigns", "brands", "influencers")
        strategies = run_concurrently(
            self.spark, join_strategy, map(self.source, dim_tables)
        )
        if set(strategies) == {"broadcast"}:
            return self._with_partners(self.measurements_of(self.campaigns))
        return self.measurements_of(self.partnered_campaigns, strategy="merge")

    def table(self, name: str) -> DataFrame:
        """Return one of the five tables by name."""
        if name not in schemas.TABLES:
            raise KeyError(
                f"no table {name!r}; choose from {', '.join(schemas.TABLES)}"
            )
        return getattr(self, name)

    def rows(self, name: str) -> DataFrame:
        """Like ``table``, but omit the quality flags from ``performance``."""
        return self.measurements if name == "performance" else self.table(name)

    def measurements_of(
        self, campaigns_df: DataFrame, how: str = "inner", strategy: str | None = None
    ) -> DataFrame:
        """Join the measurements to ``campaigns_df``, a selection of campaign rows and columns.

        More measurement partitions mean fewer campaigns per partition. As long as those fit in a
        hash table, a shuffled hash join avoids sorting the measurements.
        """
        source_df = self.source("campaigns")
        if (
            strategy or join_strategy(source_df)
        ) != "broadcast" and self.measurement_partitions:
            strategy = strategy or join_strategy(source_df, self.measurement_partitions)
            return self._slices.join(
                self._dealt_measurements, campaigns_df, how, strategy
            )
        return self.follow(
            schemas.PERFORMANCE_CAMPAIGN_FK,
            self.measurements,
            campaigns_df,
            how,
            strategy,
        )

    def follow(
        self,
        key: ForeignKey,
        child_df: DataFrame,
        parent_df: DataFrame,
        how: str = "inner",
        strategy: str | None = None,
    ) -> DataFrame:
        """Join rows of ``key.table`` to rows of ``key.parent``, handling skewed join keys.

        Unless the parent is broadcast, the larger table determines the partition count.
        """
        child_source_df = self.source(key.table)
        parent_source_df = self.source(key.parent)
        num_partitions = None
        if (strategy or join_strategy(parent_source_df)) != "broadcast":
            partition_counts = filter(
                None, map(sized_partitions, (child_source_df, parent_source_df))
            )
            num_partitions = max(partition_counts, default=None)
        return lookup_join(
            child_df,
            parent_df,
            key.column,
            how,
            row_id=schemas.get_id_column(key.table),
            keys_like=child_source_df,
            size_like=parent_source_df,
            strategy=strategy,
            partitions=num_partitions,
        )

    def stored(
        self, materializer: Materializer, names: Sequence[str] = schemas.TABLES
    ) -> Portfolio:
        """Return a portfolio with the named tables materialized. A no-op for cleaned sources."""
        return self

    @cached_property
    def _slices(self) -> SaltedLayout:
        source_df = self.source("performance")
        return SaltedLayout(
            source_df, "campaign_id", "performance_id", self.measurement_partitions
        )

    @property
    def _dealt_measurements(self) -> DataFrame:
        return self._slices.deal(self.measurements)

    def _cleaned(self, table: str) -> DataFrame:
        return self.source(table)

    def _with_partners(self, df: DataFrame) -> DataFrame:
        brands_df = self.brands.withColumnRenamed("city", "brand_city")
        influencers_df = self.influencers.withColumnsRenamed(
            {"city": "influencer_city", "category": "influencer_category"}
        )
        with_brand_df = self.follow(schemas.CAMPAIGN_BRAND_FK, df, brands_df)
        return self.follow(
            schemas.CAMPAIGN_INFLUENCER_FK, with_brand_df, influencers_df
        )


class RawPortfolio(Portfolio):
    """A portfolio over raw tables, which are cleaned as part of each query.

    ``trust_ids`` assumes that rows sharing an id are exact duplicates, which makes queries much
    cheaper. Use ``quality.raw.duplicate_row_counts`` to check that this holds for a source.
    """

    _CLEANERS = {
        "brands": tables.clean_brands,
        "influencers": tables.clean_influencers,
        "campaigns": tables.clean_campaigns,
        "performance": tables.clean_measurements,
        "payments": tables.clean_payments,
    }

    def __init__(
        self,
        spark: SparkSession,
        source: Callable[[str], DataFrame],
        trust_ids: bool = False,
    ):
        super().__init__(spark, source)
        self._trust_ids = trust_ids
        self._stored: dict[str, DataFrame] = {}

    @cached_property
    def performance(self) -> DataFrame:
        if "performance" in self._stored:
            return self._stored["performance"]
        budgets_df = self.campaigns.select("campaign_id", "campaign_budget")
        flagged_df = steps.add_quality_flags(self.measurements_of(budgets_df, "left"))
        return schemas.conform_to_schema(flagged_df, "performance")

    @cached_property
    def latest_date(self) -> DataFrame:
        """The latest measurement date. Skips deduplication, which cannot affect the maximum."""
        parsed_df = tables.parse_measurements(self.source("performance"))
        return parsed_df.selectExpr("max(date) AS latest_date")

    def stored(
        self, materializer: Materializer, names: Sequence[str] = schemas.TABLES
    ) -> Portfolio:
        """Return a portfolio with the named tables eagerly cleaned and materialized."""
        dfs = run_concurrently(
            self.spark, materializer, [self.table(name) for name in names]
        )
        portfolio = RawPortfolio(self.spark, self.source, self._trust_ids)
        portfolio._stored = dict(zip(names, dfs, strict=True))
        return portfolio

    @cached_property
    def _dealt_measurements(self) -> DataFrame:
        """Deduplicated measurements, partitioned by campaign id and salt.

        Duplicates land in the same partition, so dropping them there needs no extra shuffle.
        """
        if "performance" in self._stored:
            return super()._dealt_measurements
        raw_df = self.source("performance")
        if has_dominant_id(raw_df, "performance_id"):
            return self._slices.deal(tables.clean_measurements(raw_df, self._trust_ids))
        salted_df = self._slices.deal(tables.parse_measurements(raw_df))
        return steps.drop_copies(
            salted_df, "performance", self._trust_ids, ("campaign_id", SALT_COLUMN)
        )

    def _cleaned(self, table: str) -> DataFrame:
        if table in self._stored:
            return self._stored[table]
        if table == "performance" and self.measurement_partitions:
            return self._dealt_measurements.drop(SALT_COLUMN)
        raw_df = self.source(table)
        num_partitions = sized_partitions(raw_df)
        if num_partitions and has_dominant_id(raw_df, schemas.get_id_column(table)):
            num_partitions = None
        return self._CLEANERS[table](raw_df, self._trust_ids, num_partitions)


def open_raw(
    spark: SparkSession, data_dir: str, trust_ids: bool = False
) -> RawPortfolio:
    """Open a portfolio from a folder of raw tables, each stored as ``<table>.parquet``."""
    return RawPortfolio(spark, partial(parquet.read_raw, spark, data_dir), trust_ids)


def open_trusted(spark: SparkSession, data_dir: str) -> RawPortfolio:
    """Like ``open_raw``, but assume that rows sharing an id are exact duplicates.

    Set ``spark.sponsorlens.trustIds`` to false to deduplicate on all columns instead.
    """
    return open_raw(
        spark, data_dir, spark.conf.get(TRUST_IDS_SETTING, "true").lower() == "true"
    )


def open_clean(spark: SparkSession, warehouse_dir: str) -> Portfolio:
    """Open a portfolio from a folder of cleaned tables written by the load jobs."""
    return Portfolio(spark, partial(parquet.read_clean, spark, warehouse_dir))


def open_database(spark: SparkSession, database: Database) -> Portfolio:
    """Open a portfolio from cleaned tables stored under their standard names in a SQL database.

    Each table is extracted once, on first use, so all reports see the same snapshot of it. Rows
    are deduplicated on read because a write task that is lost just after committing is retried.
    """

    def extract_table(table: str) -> DataFrame:
        return materialize(database.read_table(spark, table).dropDuplicates())

    return Portfolio(spark, extract_table)
