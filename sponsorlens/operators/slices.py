"""Shuffles whose partition count scales with table size so that each task fits in memory.

The statistics computed here affect only partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorlens.operators.joins import (
    SALT_COLUMN,
    find_hot_keys,
    salted_join,
    get_rows_per_slice,
    get_shuffle_partitions,
    get_cached_statistic,
    add_salt,
)
from sponsorlens.operators.tables import aggregate_by
from sponsorlens.sources.scratch import materialize

SLICES_PER_TASK = 15

# Expected row count in the skew detection sample for an id with enough rows to fill one task.
_SAMPLED_ROWS_PER_TASK = 100


def sized_partitions(stored: DataFrame) -> int | None:
    """Return a partition count that bounds the rows per task, or None if the table is small."""
    spark = stored.sparkSession
    num_tasks = get_cached_statistic(
        stored, "rows", stored.count
    ) // _get_rows_per_task(spark)
    return max(num_tasks, get_shuffle_partitions(spark)) if num_tasks > 1 else None


def has_dominant_id(stored: DataFrame, id_column: str) -> bool:
    """Estimate whether any id would exceed the per-task row limit without partial aggregation."""
    rows_per_task = _get_rows_per_task(stored.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    sample_counts = (
        stored.select(id_column).sample(fraction, seed=0).groupBy(id_column).count()
    )
    dominant_ids = sample_counts.filter(F.col("count") > fraction * rows_per_task)
    return (
        get_cached_statistic(
            stored, f"{id_column} values above {rows_per_task} rows", dominant_ids.count
        )
        > 0
    )


class SaltedLayout:
    """Partitioning of a large table by ``key``, with hot keys salted by ``row_id``.

    Duplicate rows are co-located, as are all rows of an unsalted key. A single shuffle therefore
    supports deduplication, a lookup join and per-key aggregation.
    """

    def __init__(self, stored: DataFrame, key: str, row_id: str, partitions: int):
        self._key = key
        self._row_id = row_id
        self._partitions = partitions
        self._hot = F.broadcast(materialize(find_hot_keys(stored, key, partitions)))

    def deal(self, df: DataFrame) -> DataFrame:
        """Add ``SALT_COLUMN`` to rows of the table and repartition them by key and salt."""
        salted_df = add_salt(df, self._hot, self._key, self._row_id).select(
            *df.columns, SALT_COLUMN
        )
        return salted_df.repartition(self._partitions, self._key, SALT_COLUMN)

    def join(
        self, salted_df: DataFrame, lookup: DataFrame, how: str, strategy: str
    ) -> DataFrame:
        """Join the output of ``deal`` to a lookup without reshuffling the salted rows."""
        return salted_join(salted_df, lookup, self._hot, self._key, how, strategy)


def sum_by_key_range(
    df: DataFrame, keys: Sequence[str], partitions: int | None
) -> DataFrame:
    """Sum all other columns grouped by ``keys``, range-partitioned by the first key.

    If ``partitions`` is set, only rows whose first key is hot are pre-aggregated. The rest would
    barely shrink, so they are shuffled only once. In that case ``df`` is read several times.
    """
    key = keys[0]
    sums = {name: f"sum({name})" for name in df.columns if name not in keys}
    if partitions is None:
        return aggregate_by(df, keys, sums).repartitionByRange(key)

    hot_keys = F.broadcast(
        materialize(find_hot_keys(df, key).selectExpr(f"{key} AS _hot"))
    )
    is_hot = F.col(key).eqNullSafe(F.col("_hot"))
    hot_key_sums = aggregate_by(df.join(hot_keys, is_hot, "semi"), keys, sums)
    preaggregated_df = df.join(hot_keys, is_hot, "anti").unionByName(hot_key_sums)
    return aggregate_by(
        preaggregated_df.repartitionByRange(partitions, key), keys, sums
    )


def _get_rows_per_task(spark: SparkSession) -> int:
    return SLICES_PER_TASK * get_rows_per_slice(spark)
