"""Many-to-one joins that handle data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

ROWS_PER_SLICE_SETTING = "spark.sponsorlens.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 20_000

# Caps the size of the broadcast hot key list. Any key beyond the cap has under 0.01% of the rows
# and still joins correctly without salting.
MAX_HOT_KEYS = 10_000

SALT_COLUMN = "_slice"

# High enough that a hash bucket with no hot keys stays well below the rows-per-slice threshold.
_BUCKETS_PER_PARTITION = 64

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    row_id: str,
    keys_like: DataFrame | None = None,
    size_like: DataFrame | None = None,
    strategy: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Run a skew-resistant ``rows.join(lookup, key, how)`` for inner, left, semi and anti joins.

    A small lookup is broadcast. Otherwise hot keys are salted with a hash of ``row_id``, and only
    their lookup rows are replicated for each salt value. A join hint is always set, because Spark
    underestimates narrow projections and might broadcast ``rows`` instead.

    Key frequencies are counted in ``keys_like`` and the lookup's size is taken from ``size_like``.
    Pass the stored tables that the two sides derive from so that these statistics are cheap to
    compute; the lookup must be no larger than ``size_like``. If no such table exists, pass
    ``strategy="merge"``. A shuffle join uses ``partitions`` tasks, defaulting to the session's
    setting. These four options affect only performance, never the result.
    """
    strategy = strategy or join_strategy(
        lookup if size_like is None else size_like, partitions
    )
    if strategy == "broadcast":
        return rows.join(lookup.hint(strategy), key, how)

    hot_keys = F.broadcast(
        find_hot_keys(rows if keys_like is None else keys_like, key, partitions)
    )
    salted_df = add_salt(rows, hot_keys, key, row_id)
    if partitions:
        salted_df = salted_df.repartition(partitions, key, SALT_COLUMN)
    return salted_join(salted_df, lookup, hot_keys, key, how, strategy)


def add_salt(rows: DataFrame, hot_keys: DataFrame, key: str, row_id: str) -> DataFrame:
    """Add ``SALT_COLUMN``, which spreads the rows of hot keys and is 0 for other non-null keys."""
    # Null keys never match but are kept by left and anti joins, so their salt can be unbounded.
    salt = f"IF({key} IS NULL, xxhash64({row_id}), pmod(xxhash64({row_id}), coalesce(_slices, 1)))"
    return rows.join(hot_keys, key, "left").selectExpr(
        "* EXCEPT (_slices)", f"{salt} AS {SALT_COLUMN}"
    )


def salted_join(
    salted_df: DataFrame,
    lookup: DataFrame,
    hot_keys: DataFrame,
    key: str,
    how: str,
    strategy: str,
) -> DataFrame:
    """Join the output of ``add_salt`` to a lookup, replicating lookup rows for each salt value."""
    replicated_lookup = lookup.join(hot_keys, key, "left").selectExpr(
        "* EXCEPT (_slices)",
        f"explode(sequence(0L, coalesce(_slices, 1) - 1)) AS {SALT_COLUMN}",
    )
    return salted_df.join(
        replicated_lookup.hint(strategy), [key, SALT_COLUMN], how
    ).drop(SALT_COLUMN)


def find_hot_keys(
    rows: DataFrame, key: str, partitions: int | None = None
) -> DataFrame:
    """Return the keys above the rows-per-slice threshold, with their salt count in ``_slices``.

    If ``partitions`` is set for a large table, rows are first counted by hash bucket. A hot key
    pushes its bucket over the threshold, so only keys in those buckets are counted individually.
    """
    rows_per_slice = get_rows_per_slice(rows.sparkSession)
    # Several salt values per shuffle partition even out hash collisions; more would not help.
    max_salts = 16 * (partitions or get_shuffle_partitions(rows.sparkSession))
    if partitions:
        bucket = (
            f"pmod(xxhash64({key}), {_BUCKETS_PER_PARTITION * partitions}) AS _bucket"
        )
        keys = rows.selectExpr(key, bucket)
        rows = keys.join(
            F.broadcast(_find_frequent_values(keys, "_bucket", rows_per_slice)),
            "_bucket",
            "semi",
        )
    return _find_frequent_values(rows, key, rows_per_slice).selectExpr(
        key, f"least(ceil(count / {rows_per_slice}), {max_salts}) AS _slices"
    )


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the row count above which a key is salted, which is also the target rows per salt."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_strategy(stored_lookup: DataFrame, partitions: int | None = None) -> str:
    """Choose a join hint from the size of the lookup table and the number of ``partitions``.

    Use a broadcast join if the measured size is within ``spark.sql.autoBroadcastJoinThreshold``,
    or a shuffle hash join if the size per partition is. Otherwise use a sort-merge join, which can
    spill to disk. File size can only rule out the in-memory strategies, because repeated text can
    have an arbitrarily high compression ratio.
    """
    spark = stored_lookup.sparkSession
    broadcast_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    shuffle_hash_threshold = broadcast_threshold * (
        partitions or get_shuffle_partitions(spark)
    )
    estimated_size = _estimate_size_bytes(stored_lookup)
    size = (
        estimated_size
        if estimated_size > shuffle_hash_threshold
        else _measure_size_bytes(stored_lookup)
    )
    if size <= broadcast_threshold:
        return "broadcast"
    return "shuffle_hash" if size <= shuffle_hash_threshold else "merge"


def get_cached_statistic(df: DataFrame, name: str, compute: Callable[[], int]) -> int:
    """Return a statistic, cached while the plan, input files and estimated size are unchanged."""
    files = frozenset(df.inputFiles())
    cache = _get_statistics_cache(df.semanticHash(), _estimate_size_bytes(df), files)
    if name not in cache:
        cache[name] = compute()
    return cache[name]


def _find_frequent_values(rows: DataFrame, column: str, threshold: int) -> DataFrame:
    return (
        rows.groupBy(column)
        .count()
        .filter(f"count > {threshold}")
        .orderBy(F.desc("count"), column)
        .limit(MAX_HOT_KEYS)
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _measure_size_bytes(df: DataFrame) -> int:
    def compute_size() -> int:
        return df.agg(F.zeroifnull(F.sum(_row_size_bytes(df)))).collect()[0][0]

    return get_cached_statistic(df, "bytes", compute_size)


@lru_cache(maxsize=256)
def _get_statistics_cache(*identity: Hashable) -> dict[str, int]:
    return {}


def _row_size_bytes(df: DataFrame) -> Column:
    """Estimate row size as 8 bytes per row and per field, plus any variable-width content."""
    size = F.lit(8 * (1 + len(df.columns))).cast("bigint")
    for index, field in enumerate(df.schema):
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            size += F.zeroifnull(F.octet_length(df[index].cast("string")))
    return size
