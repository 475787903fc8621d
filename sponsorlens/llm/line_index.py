"""An incremental index of the lines in a corpus, stored as LSM-style runs sorted by line hash.

Each run is a bucketed Parquet table. A batch finds its new lines with sort-merge anti joins against
the existing runs, then adds a run of its own. When a level is full, its runs are compacted into one
run on the next level, so a batch joins only logarithmically many runs and none of them is shuffled.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorlens.operators.joins import get_shuffle_partitions
from sponsorlens.operators.tables import create_summary_df
from sponsorlens.sources.storage import Folder, ManagedFolder
from sponsorlens.sources.versions import CommitLog

# ``keeper`` is non-null only in the run where the line first appeared.
_RUN_SCHEMA = "line_hash binary, n_documents bigint, keeper bigint"


class LineIndex:
    """Tracks how many documents contain each line, and which one retains it on deduplication.

    That document, ``keeper``, is the largest ``doc_id`` with the line in the first batch containing
    it. Batches are committed atomically, so an interrupted index can be reopened and resumed from
    ``batches``. Only one writer at a time is supported. ``buckets`` applies only to a new index and
    defaults to the number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        runs_per_level: int = 3,
        buckets: int | None = None,
    ):
        if runs_per_level < 2:
            raise ValueError("a level must hold at least two runs")
        self._spark = spark
        self._runs_per_level = runs_per_level
        self._folder = Folder(spark, location)
        self._journal = CommitLog(spark, self._folder.path("_batches"))
        self._buckets = self._journal.latest().get(
            "buckets", buckets or get_shuffle_partitions(spark)
        )
        self._written: dict[str, ManagedFolder] = {}

    @property
    def batches(self) -> int:
        """The number of committed batches."""
        return self._journal.next_number()

    @property
    def levels(self) -> list[list[str]]:
        """The run names on each level, starting with the newest and smallest level."""
        return self._journal.latest().get("levels", [])

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the rows whose ``line_hash`` is not yet in the index."""
        for level in reversed(self.levels):
            for run_name in level:
                lines = lines.join(
                    self._read(run_name).hint("merge"), "line_hash", "anti"
                )
        return lines

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``doc_id`` and ``line_hash`` rows.

        The batch must contain all lines of its documents, and no document that is already indexed.
        """
        line_counts = lines.groupBy("line_hash").agg(
            F.count_distinct("doc_id").alias("n_documents"),
            F.max("doc_id").alias("keeper"),
        )
        new_lines = self.unseen(line_counts.select("line_hash", "keeper"))
        run_name = self._write(
            line_counts.drop("keeper").join(
                new_lines.hint("merge"), "line_hash", "left"
            )
        )

        levels, compacted_runs = self.levels, []
        for level in levels:
            level.append(run_name)
            if len(level) < self._runs_per_level:
                break
            run_name = self._write(self._merge(level))
            compacted_runs += level
            level.clear()
        else:
            levels.append([run_name])
        self._journal.write(self.batches, {"buckets": self._buckets, "levels": levels})
        for obsolete_run in self._written.keys() & compacted_runs:
            self._written.pop(obsolete_run).remove()

    def entries(self) -> DataFrame:
        """Return ``line_hash``, ``n_documents`` and ``keeper`` for every indexed line."""
        return self._merge([run_name for level in self.levels for run_name in level])

    def _merge(self, run_names: Sequence[str]) -> DataFrame:
        if not run_names:
            return create_summary_df(self._spark, [], _RUN_SCHEMA)
        return reduce(_merge_runs, map(self._read, run_names))

    def _write(self, entries: DataFrame) -> str:
        folder = self._folder.new_subfolder("run")
        run_name = posixpath.basename(folder.location)
        self._written[run_name] = folder
        writer = entries.repartition(self._buckets, "line_hash").write
        with self._table_name() as table:
            writer.bucketBy(self._buckets, "line_hash").sortBy("line_hash").saveAsTable(
                table, format="parquet", path=self._address(run_name)
            )
        return run_name

    def _read(self, run_name: str) -> DataFrame:
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {self._buckets} BUCKETS LOCATION {{address}}",
                address=self._address(run_name),
            )
            return self._spark.table(table)

    def _address(self, run_name: str) -> str:
        return posixpath.join(self._folder.uri(), run_name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark keeps bucketing metadata only in its catalog. The table is external, so dropping it
        leaves the data files in place.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _merge_runs(one: DataFrame, other: DataFrame) -> DataFrame:
    """Combine two runs with a full outer sort-merge join.

    A join is used because grouping a union of bucketed tables produces split groups in Spark 4.1.
    """
    renamed = other.toDF("line_hash", "other_documents", "other_keeper")
    return one.join(renamed.hint("merge"), "line_hash", "full").selectExpr(
        "line_hash",
        "zeroifnull(n_documents) + zeroifnull(other_documents) AS n_documents",
        "coalesce(keeper, other_keeper) AS keeper",
    )
