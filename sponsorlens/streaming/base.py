"""Shared streaming job logic: starting queries, running them to completion and deduplication."""

from __future__ import annotations

import posixpath
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sponsorlens.plans.portfolio import Portfolio
from sponsorlens.sources.scratch import temporary_tables

# Deduplication state outgrows the heap. RocksDB keeps it on disk and uploads only the changelog.
# Tracking its row count for the progress report would cost one extra lookup per ID.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Starting a job temporarily changes the session config, so jobs must start one at a time.
_QUERY_START_LOCK = threading.Lock()


class StreamingJob(ABC):
    """Consumes raw rows from ``source_table`` and maintains tables under ``output_dir``.

    A job restarted with the same directory resumes from its checkpoint. By default, every ID stays
    in state because a duplicate can arrive at any time. If the source only redelivers within a
    known period, set ``redelivery_window`` (for example, ``"14 days"``) to evict older IDs.
    """

    source_table: str
    output_mode = "append"

    def __init__(
        self,
        portfolio: Portfolio,
        output_dir: str,
        redelivery_window: str | None = None,
    ):
        self.portfolio = portfolio
        self.spark = portfolio.spark
        self._output_dir = output_dir
        self._redelivery_window = redelivery_window

    @abstractmethod
    def transform(self, raw_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the output tables. Replaying the latest one must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the job's main output table."""

    def start(self, raw_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, if omitted, with ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(raw_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("_checkpoint"))
            .trigger(**trigger)
            .foreachBatch(self._land_and_apply)
        )
        with _QUERY_START_LOCK, _temporary_conf_defaults(
            self.spark, _STATE_STORE_SETTINGS
        ):
            return writer.start()

    def drain(self, raw_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(raw_df).awaitTermination()
        return self.result()

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the job's output directory."""
        return posixpath.join(self._output_dir, name)

    def first_deliveries(self, df: DataFrame, id_column: str) -> DataFrame:
        """Deduplicate the stream on ``id_column``, keeping the first delivery."""
        df = deduplicate_within_arrow_batches(df, id_column)
        if self._redelivery_window is None:
            return df.dropDuplicates([id_column])
        # The watermark uses processing time, so no row is dropped as late.
        return (
            df.withColumn("_arrived_at", F.current_timestamp())
            .withWatermark("_arrived_at", self._redelivery_window)
            .dropDuplicatesWithinWatermark([id_column])
            .drop("_arrived_at")
        )

    def _land_and_apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize and apply the batch, so repeated reads update streaming state only once.

        The batch is read back in the job's own session, where adaptive execution is not disabled.
        """
        with temporary_tables(self.spark) as materialize:
            self.apply_batch(materialize(batch_df), batch_id)


def deduplicate_within_arrow_batches(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per ID in each Arrow batch, without a shuffle.

    Unlike a batch query, a stream does no map-side deduplication before shuffling rows to the state
    store. All copies of a heavily redelivered row would otherwise go to one task and cause skew.
    """

    # A nested function is serialized with the task, so executors do not need this package.
    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(id_column)
            yield batch.take(pc.index_in(ids.unique(), value_set=ids))

    return df.mapInArrow(deduplicate, df.schema)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily set defaults for unset config keys. A query copies the config when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
