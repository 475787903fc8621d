"""Global ranks and running totals without a single-partition window.

A window with no partition key moves all rows to one task. These operators range-partition the rows
by sort order, process each partition independently and combine one summary row per partition.
The sort key must be unique so that ties cannot produce an oversized partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from sponsorlens.operators.joins import (
    lookup_join,
    get_rows_per_slice,
    get_shuffle_partitions,
)
from sponsorlens.operators.slices import sized_partitions
from sponsorlens.sources.scratch import materialize


def add_running_totals(
    rows: DataFrame, order: Sequence[Column | str], totals: Mapping[str, str]
) -> DataFrame:
    """Add inclusive running totals. ``totals`` maps output names to the columns to sum."""
    partitioned_df = _partition_by_range(rows, order)
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned_df.groupBy("_range")
        .agg(*(F.sum(column).alias(name) for name, column in totals.items()))
        .withColumns(
            {name: F.zeroifnull(F.sum(name).over(offset_window)) for name in totals}
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(name) + F.sum(column).over(running_window)
        for name, column in totals.items()
    }
    # ``offsets`` is safe to broadcast: it has one row per shuffle partition at any table size.
    return (
        partitioned_df.join(F.broadcast(offsets), "_range")
        .withColumns(running_totals)
        .drop("_range")
    )


class RangePartitionedRows:
    """Rows range-partitioned by a sort order, with their total ``count``.

    The partition count scales with the input to bound partition size. ``rows`` is read several
    times.
    """

    def __init__(self, rows: DataFrame, order: Sequence[Column | str]):
        self._columns, self._order = rows.columns, order
        self._ranged = _partition_by_range(rows, order, sized_partitions(rows))
        self._sizes = sorted(self._ranged.groupBy("_range").count().collect())
        self.count = sum(size for _, size in self._sizes)

    def at(self, ranks: Iterable[int]) -> dict[int, Row]:
        """Collect the rows at a few 1-based ranks, sorting only the partitions containing them."""
        target_ranks = sorted(set(ranks))
        offset_by_range, offset = {}, 0
        for range_id, size in self._sizes:
            if any(offset < rank <= offset + size for rank in target_ranks):
                offset_by_range[range_id] = offset
            offset += size
        if not offset_by_range:
            return {}

        # Assign each range its own task; hash partitioning could put several in the same one.
        task_id = (
            F.array_position(F.lit(list(offset_by_range)), F.col("_range")).cast("int")
            - 1
        )
        offsets = F.lit(list(offset_by_range.values()))
        local_rank = F.row_number().over(
            Window.partitionBy("_task").orderBy(*self._order)
        )
        matched_df = (
            self._ranged.filter(F.col("_range").isin(*offset_by_range))
            .withColumn("_task", task_id)
            .repartitionById(len(offset_by_range), "_task")
            .withColumn("_rank", offsets[F.col("_task")] + local_rank.cast("bigint"))
            .filter(F.col("_rank").isin(target_ranks))
        )
        return dict(matched_df.select("_rank", F.struct(*self._columns)).collect())


def repeat_in_order(rows: DataFrame, times: str, order: str) -> DataFrame:
    """Replicate each row by the positive count in column ``times``, sorted by ``order``.

    ``copy_no`` is the 0-based index of each copy. Large counts are first split into chunks so that
    several tasks generate the copies.
    """
    chunk_size = get_rows_per_slice(rows.sparkSession)
    copy_numbers = f"sequence(_from, least({times}, _from + {chunk_size}) - 1)"
    # An explicit partition count stops AQE from coalescing partitions that are about to expand.
    return (
        rows.selectExpr(
            "*", f"explode(sequence(0, {times} - 1, {chunk_size})) AS _from"
        )
        .repartitionByRange(get_shuffle_partitions(rows.sparkSession), order, "_from")
        .sortWithinPartitions(order, "_from")
        .selectExpr("*", f"explode({copy_numbers}) AS copy_no")
        .drop(times, "_from")
    )


class RankedLists:
    """Items ranked within lists, supporting top-N lookups with a different N per request.

    Items are numbered globally across all lists. The top N of a list is then a contiguous range of
    row numbers, which an equi-join can fetch without producing any extra rows.
    """

    def __init__(self, items: DataFrame, list_key: str, order: Sequence[Column | str]):
        items_with_ones = items.withColumn("_one", F.lit(1))
        self._list_key = list_key
        self._items = materialize(
            add_running_totals(
                items_with_ones, [list_key, *order], {"_slot": "_one"}
            ).drop("_one")
        )

    def heads(self, requests: DataFrame, reader: str) -> DataFrame:
        """Join each request to its list's top ``depth`` items.

        ``reader`` is the column that identifies the requester.
        """
        list_bounds = self._items.groupBy(self._list_key).agg(
            F.min("_slot").alias("_first"), F.count("*").alias("_length")
        )
        requests_with_bounds = lookup_join(
            requests, list_bounds, self._list_key, row_id=reader, size_like=self._items
        )
        capped_requests = requests_with_bounds.withColumn(
            "depth", F.least("depth", "_length")
        )
        requested_slots = repeat_in_order(
            capped_requests, times="depth", order=reader
        ).selectExpr("* EXCEPT (_first, _length, copy_no)", "_first + copy_no AS _slot")
        items = self._items.drop(self._list_key)
        return lookup_join(requested_slots, items, "_slot", row_id=reader).drop("_slot")


def _partition_by_range(
    rows: DataFrame, order: Sequence[Column | str], partitions: int | None = None
) -> DataFrame:
    """Range-partition the rows and add the partition id as ``_range``.

    Range bounds are sampled, so the result is materialized to keep them the same for every read.
    """
    repartition_args = [partitions, *order] if partitions else order
    partitioned_df = rows.repartitionByRange(*repartition_args)
    return materialize(partitioned_df.withColumn("_range", F.spark_partition_id()))
