"""Versioned Parquet tables with atomic commits.

A commit writes new data files and then one small numbered log record that lists the table's current
files. Until that record exists, readers see the previous version, so a job can safely stop at any
point. Each table supports one writer at a time.
"""

from __future__ import annotations

import bisect
import json
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sponsorlens.operators.candidates import IS_CANDIDATE, mark_candidates
from sponsorlens.operators.slices import sized_partitions
from sponsorlens.operators.tables import aggregate_by, union_all
from sponsorlens.sources.storage import Folder, ManagedFolder

# Number of recent versions that stay readable when a long-running writer cleans up its old files.
RETAINED_VERSIONS = 10

# Maximum number of layers in a keyed table before compaction is triggered.
MAX_LAYERS = 8
_LAYER_GROWTH_FACTOR = 2

# Maximum number of keys pushed down to the scan as a filter. Larger lookups use a join.
MAX_LISTED_KEYS = 200


class CommitLog:
    """An append-only log of atomically written JSON records, numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)

    def next_number(self) -> int:
        """Return the next record number, using binary search to avoid listing a long history."""

        def is_unused(number: int) -> bool:
            return not self._folder.exists(self._name(number))

        upper_bound = 0
        while not is_unused(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect.bisect_left(range(upper_bound), True, key=is_unused)

    def recent(self, count: int) -> list[dict]:
        """Return up to ``count`` of the latest records, oldest first."""
        numbers = range(self.next_number())[-count:]
        return [
            json.loads(self._folder.read_text(self._name(number))) for number in numbers
        ]

    def latest(self) -> dict:
        """Return the latest record, or an empty dict if the log is empty."""
        return next(iter(self.recent(1)), {})

    def write(self, number: int, record: dict) -> None:
        """Append a record. Raises ``FileExistsError`` if another writer already used the number."""
        self._folder.create_text(self._name(number), json.dumps(record, indent=1))

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:012d}.json"


class VersionedTable:
    """A table that is fully overwritten by each commit."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType | str):
        self._spark = spark
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Folder(spark, location)
        self._journal = CommitLog(spark, self._folder.path("_versions"))
        self._written: dict[str, ManagedFolder] = {}

    @property
    def version(self) -> int | None:
        """The latest committed version, or None if the table does not exist yet."""
        return self._journal.latest().get("version")

    def has_reached(self, version: int) -> bool:
        """Return whether ``version`` or a later one is committed, so its work can be skipped."""
        latest_version = self.version
        return latest_version is not None and latest_version >= version

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._read(*self._layers())

    def commit(self, version: int, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._record(version, [self._write(version, rows)])

    def _layers(self) -> list[str]:
        """Return the directories that hold the current data files, oldest first."""
        record = self._journal.latest()
        return record["layers"] if record else []

    def _read(self, *layers: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *map(self._folder.path, layers)
        )

    def _write(self, version: int, rows: DataFrame) -> str:
        layer_dir = self._folder.new_subfolder(f"v{version}")
        layer = posixpath.basename(layer_dir.location)
        self._written[layer] = layer_dir
        typed_df = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self._schema)
        )
        typed_df.write.mode("append").parquet(layer_dir.location)
        return layer

    def _record(self, version: int, layers: list[str]) -> None:
        self._journal.write(
            self._journal.next_number(), {"version": version, "layers": layers}
        )
        self._remove_superseded()

    def _remove_superseded(self) -> None:
        """Delete layers created by this writer that no retained version references."""
        if len(self._written) <= RETAINED_VERSIONS:
            return
        recent_records = self._journal.recent(RETAINED_VERSIONS)
        referenced_layers = {
            layer for record in recent_records for layer in record["layers"]
        }
        for layer in set(self._written) - referenced_layers:
            self._written.pop(layer).remove()


class KeyedTable(VersionedTable):
    """A merge-on-read table for small upserts, with one row per value of ``keys``, including null.

    Each upsert writes a new layer whose rows override matching rows in older layers on read.
    Compaction runs only when there are too many layers, and includes an old layer only once the
    newer ones approach its size. Files are sorted by key so that lookups can skip most pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        super().__init__(spark, location, schema)
        self._keys = list(keys)

    def read(self) -> DataFrame:
        return self._resolved(self._layers())

    def rows_of(self, lookup_df: DataFrame) -> DataFrame:
        """Return current rows whose first key is in ``lookup_df``, which should be materialized."""
        key = self._keys[0]
        df = self._stacked(self._layers())
        keys_df = lookup_df.select(key).distinct()
        values = [row[key] for row in keys_df.take(MAX_LISTED_KEYS + 1)]
        if len(values) > MAX_LISTED_KEYS:
            return self._having(self.read(), keys_df, [key])
        matches_key = F.col(key).isin([value for value in values if value is not None])
        return self._newest(
            df.filter(matches_key | (F.col(key).isNull() & F.lit(None in values)))
        )

    def upsert(self, version: int, rows: DataFrame) -> None:
        """Insert or replace rows by key. ``rows`` must contain at most one row per key."""
        layers = [*self._layers(), self._write(version, rows)]
        if len(layers) > MAX_LAYERS:
            sizes = [self._folder.size_of(layer) for layer in layers]
            start = len(layers) - 2
            while start and sizes[start - 1] <= _LAYER_GROWTH_FACTOR * sum(
                sizes[start:]
            ):
                start -= 1
            compacted_df = self._resolved(layers[start:]).repartitionByRange(
                *self._keys
            )
            layers[start:] = [self._write(version, compacted_df)]
        self._record(version, layers)

    def add(self, version: int, deltas_df: DataFrame) -> None:
        """Add signed deltas to the stored values by key. Every non-key column is summed."""
        measure_columns = [
            name for name in self._schema.names if name not in self._keys
        ]
        union_df = union_all(
            [self.rows_of(deltas_df), deltas_df.withColumn("is_new", F.lit(True))]
        )
        aggs = {name: f"sum({name})" for name in measure_columns} | {
            "has_changed": "bool_or(is_new)"
        }
        self.upsert(
            version, aggregate_by(union_df, self._keys, aggs).filter("has_changed")
        )

    def _write(self, version: int, rows: DataFrame) -> str:
        return super()._write(version, rows.sortWithinPartitions(*self._keys))

    def _resolved(self, layers: list[str]) -> DataFrame:
        """Merge layers by key. The oldest, usually by far the largest, is filtered, not grouped."""
        if len(layers) <= 1:
            return self._read(*layers)
        updates_df = (
            self._newest(self._stacked(layers[1:]))
            if layers[2:]
            else self._read(layers[1])
        )
        newer_df = self._read(*layers[1:])
        return self._lacking(self._read(layers[0]), newer_df, self._keys).unionByName(
            updates_df
        )

    def _having(
        self, rows: DataFrame, distinct_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Semi join, pre-filtering a large table to avoid shuffling rows that cannot match."""
        if not self._is_large():
            return _null_safe_join(rows, distinct_df, keys, "semi")
        candidates_df = mark_candidates(rows, distinct_df, keys).filter(IS_CANDIDATE)
        # Spark would push a semi or anti join below the candidate filter.
        return _null_safe_join(candidates_df, distinct_df, keys, "inner").select(
            self._schema.names
        )

    def _lacking(
        self, rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Anti join. In a large table, rows that cannot match bypass the shuffle."""
        if not self._is_large():
            return _null_safe_join(rows, other_df, keys, "anti")
        marked_df = mark_candidates(rows, other_df, keys)
        joined_df = _null_safe_join(
            marked_df.filter(IS_CANDIDATE), other_df, keys, "left"
        )
        unmatched_dfs = [
            marked_df.filter(f"NOT {IS_CANDIDATE}"),
            joined_df.filter("_matched IS NULL"),
        ]
        return union_all(df.select(self._schema.names) for df in unmatched_dfs)

    def _is_large(self) -> bool:
        return sized_partitions(self._read(*self._layers()[:1])) is not None

    def _stacked(self, layers: list[str]) -> DataFrame:
        layer_dfs = [self._read(layer) for layer in layers] or [self._read()]
        return union_all(
            df.withColumn("layer", F.lit(i)) for i, df in enumerate(layer_dfs)
        )

    def _newest(self, layered_df: DataFrame) -> DataFrame:
        latest_record = F.max_by(F.struct(*self._schema.names), "layer").alias("newest")
        return layered_df.groupBy(self._keys).agg(latest_record).select("newest.*")


def _null_safe_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = (F.col(key).alias(f"other_{key}") for key in keys)
    keys_df = other_df.select(*other_keys, F.lit(True).alias("_matched"))
    return rows.join(
        keys_df, [F.col(key).eqNullSafe(F.col(f"other_{key}")) for key in keys], how
    )
