"""Test CSV, database and versioned table round trips, and shared scratch storage."""

from __future__ import annotations

import random
import uuid
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from sponsorlens.operators.tables import create_summary_df
from sponsorlens.sources import versions
from sponsorlens.sources.scratch import (
    materialize,
    create_scratch_folder,
    temporary_tables,
)
from sponsorlens.sources.versions import CommitLog, KeyedTable, VersionedTable
from tests.builders import collect_sorted

BRANDS_HEADER = "brand_id,brand_name,industry,city,contact_email,onboard_date"


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a session that splits even small files into many input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    return session


@pytest.fixture
def typed_rows(spark):
    rows = [
        (f"P{day}", "星雲 ' ", date(2024, 1, day), day, Decimal("-0.07"))
        for day in range(1, 29)
    ]
    rows += [
        ("undated", None, None, None, None),
        ("old", "", date(1677, 9, 22), 0, Decimal(0)),
    ]
    return create_summary_df(
        spark, rows, "id string, label string, date date, n int, cents decimal(12,2)"
    )


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.commit(0, spark.range(30))
    return table


@pytest.mark.parametrize("listed_keys", [versions.MAX_LISTED_KEYS, 1])
def test_keyed_table_merges_match_reference_counter(
    spark, tmp_path, monkeypatch, listed_keys
):
    monkeypatch.setattr(versions, "MAX_LAYERS", 3)
    monkeypatch.setattr(versions, "MAX_LISTED_KEYS", listed_keys)
    keyed_table = KeyedTable(spark, str(tmp_path), "id bigint, amount bigint", ["id"])
    keyed_table.commit(0, spark.range(20_000).selectExpr("id", "id AS amount"))
    expected = Counter({n: n for n in range(20_000)})
    base_files = set(keyed_table.read().inputFiles())

    for version in range(1, 6):
        deltas = [(None, 1), (7, 5), (7, -2), (version, 10), (-version, 1)]
        keyed_table.add(
            version, create_summary_df(spark, deltas, "id bigint, amount bigint")
        )
        for key, amount in deltas:
            expected[key] += amount

    rows = keyed_table.read().collect()
    files = set(keyed_table.read().inputFiles())
    assert (dict(rows), len(rows)) == (expected, len(expected))
    assert base_files <= files and len({Path(file).parent for file in files}) <= 3


def test_failed_commit_leaves_table_unchanged(spark, table):
    failing_df = spark.range(50).selectExpr(
        "IF(id = 49, raise_error('stopped midway'), id) AS id"
    )
    with pytest.raises(PySparkException, match="stopped midway"):
        table.commit(1, failing_df)

    assert (table.version, table.read().count()) == (0, 30)
    table.commit(1, spark.range(5))
    assert table.read().count() == 5


def test_writer_removes_only_its_own_superseded_files(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "RETAINED_VERSIONS", 2)
    second_writer = VersionedTable(spark, str(tmp_path), "id bigint")

    for version in (1, 2, 3):
        second_writer.commit(version, spark.range(version))

    assert sorted(path.name.split("-")[0] for path in tmp_path.glob("v*")) == [
        "v0",
        "v2",
        "v3",
    ]


def test_commit_log_finds_next_sequence_number_at_every_length(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for length in range(10):
        assert commit_log.next_number() == length
        commit_log.write(length, {"entry": length})
    assert commit_log.recent(2) == [{"entry": 8}, {"entry": 9}]


def test_commit_log_rejects_duplicate_sequence_number(spark, tmp_path):
    CommitLog(spark, str(tmp_path)).write(0, {"writer": "first"})
    with pytest.raises(FileExistsError):
        CommitLog(spark, str(tmp_path)).write(0, {"writer": "second"})
    assert CommitLog(spark, str(tmp_path)).latest() == {"writer": "first"}


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_folder(spark).startswith(checkpoint_dir)


def test_materialized_rows_do_not_change_between_reads(spark):
    materialized_df = materialize(
        spark.range(20).selectExpr("java_method('java.util.UUID', 'randomUUID') AS id")
    )
    assert collect_sorted(materialized_df) == collect_sorted(materialized_df)


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with temporary_tables(spark) as materialize_temp:
        file = Path(
            materialize_temp(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert file.exists()
    assert not file.exists()
