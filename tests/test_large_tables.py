"""Test that task size and shuffle volume stay bounded and results stay correct on large tables."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from sponsorlens.catalog import get_all_queries
from sponsorlens.crosscheck import build_duckdb_sql
from sponsorlens.operators.joins import ROWS_PER_SLICE_SETTING, find_hot_keys
from sponsorlens.operators.ordering import RangePartitionedRows
from sponsorlens.plans.portfolio import open_raw
from sponsorlens.sources.schemas import TABLES
from sponsorlens.sources.versions import KeyedTable
from tests import builders
from tests.comparison import assert_matches_sql
from tests.stages import (
    StageMetrics,
    max_mean_rows_per_task,
    recorded_stages,
    rows_shuffled,
)

NUM_ROWS = 12_000


@pytest.fixture(scope="module")
def session(spark):
    """Create a session with two shuffle partitions, far too few for ``NUM_ROWS`` measurements."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(ROWS_PER_SLICE_SETTING, "100")
    return session


@pytest.fixture(scope="module")
def tables() -> dict[str, list[dict]]:
    """Build 150 campaigns measured on 80 days. The first is a hot key with ~1/11 of the rows."""
    date_range = {
        "campaign_start_date": "2024-01-01",
        "campaign_end_date": "2024-06-30",
    }
    return {
        "influencers": [{}] * 150,
        "campaigns": [date_range | {"influencer_id": f"I{i + 1}"} for i in range(150)],
        "performance": [
            {
                "campaign_id": f"C{i % 150 + 1 if i % 11 else 1}",
                "date": date(2024, 1, 1) + timedelta(2 * (i // 150)),
                "impressions": 100,
                "clicks": 10,
                "likes": i % 5,
                "conversions": i % 7,
                "revenue_generated": i % 90,
            }
            for i in range(NUM_ROWS)
        ],
        "performance_updates": [{"performance_id": f"P{i * 40}"} for i in range(250)],
    }


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory) -> str:
    return builders.write_raw_tables(tmp_path_factory.mktemp("large"), **tables)


def verify_query_and_get_stages(
    session, data_dir: str, query_name: str
) -> list[StageMetrics]:
    """Assert that a query's result matches its DuckDB reference SQL and return its stage metrics."""
    with recorded_stages(session) as stages:
        assert_matches_sql(
            get_all_queries()[query_name](session, data_dir),
            build_duckdb_sql(query_name),
            data_dir,
        )
    return stages


def test_dedup_and_budget_join_share_one_shuffle(session, data_dir):
    assert (
        rows_shuffled(
            verify_query_and_get_stages(session, data_dir, "clean_performance")
        )
        < 1.5 * NUM_ROWS
    )


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(session, tmp_path):
    raw_dir = builders.write_raw_tables(
        tmp_path, performance=[{"performance_id": "P1"}] * NUM_ROWS + [{}]
    )
    assert (
        rows_shuffled(
            verify_query_and_get_stages(session, raw_dir, "clean_performance")
        )
        < NUM_ROWS / 10
    )


def test_ids_with_one_version_are_not_compared_or_joined(session, data_dir):
    assert (
        rows_shuffled(
            verify_query_and_get_stages(session, data_dir, "measurement_conflicts")
        )
        < 4 * NUM_ROWS
    )


def test_all_versions_of_hot_key_are_quarantined(session, tmp_path):
    rows = [{"performance_id": "P1", "clicks": i} for i in range(NUM_ROWS)]
    raw_dir = builders.write_raw_tables(tmp_path, performance=[*rows, {}])
    verify_query_and_get_stages(session, raw_dir, "measurement_conflicts")


def test_bulk_key_lookup_shuffles_only_matching_rows(session, tmp_path):
    table = KeyedTable(session, str(tmp_path), "id bigint, amount bigint", ["id"])
    table.commit(
        0, session.range(NUM_ROWS).selectExpr("nullif(id, 0) AS id", "0 AS amount")
    )
    table.upsert(1, session.range(100).selectExpr("nullif(id, 0) AS id", "1 AS amount"))
    keys_df = session.range(300).selectExpr("int(nullif(id, 0)) AS id")

    with recorded_stages(session) as stages:
        actual = builders.collect_sorted(table.rows_of(keys_df))

    assert actual == [(i or None, int(i < 100)) for i in range(300)]
    assert rows_shuffled(stages) < NUM_ROWS / 2


def assert_measurements_are_not_sorted(spark, data_dir: str, query_name: str) -> None:
    """Assert that the query uses a shuffled hash join on campaign_id and returns correct results.

    The campaigns table is too large to hash in two partitions, but fits in the eight used for
    the measurements.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(ROWS_PER_SLICE_SETTING, "100")
    report_df = get_all_queries()[query_name](session, data_dir)

    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [campaign_id" in plan
    assert "SortMergeJoin [campaign_id" not in plan
    assert_matches_sql(report_df, build_duckdb_sql(query_name), data_dir)


def test_rank_lookup_scales_range_partitions_with_table_size(session):
    df = session.range(NUM_ROWS).selectExpr("id div 5000 AS value", "id")
    ranks = [1, 2, NUM_ROWS // 3, NUM_ROWS // 2, NUM_ROWS]

    with recorded_stages(session) as stages:
        rows_by_rank = RangePartitionedRows(df, ["value", "id"]).at(ranks)

    assert {rank: row.id for rank, row in rows_by_rank.items()} == {
        rank: rank - 1 for rank in ranks
    }
    assert max_mean_rows_per_task(stages) < NUM_ROWS / 5


def test_campaign_dedup_scales_task_count_with_table_size(session, tmp_path):
    campaigns = [{"campaign_id": f"C{i % (NUM_ROWS - 100)}"} for i in range(NUM_ROWS)]
    raw_dir = builders.write_raw_tables(tmp_path, campaigns=campaigns)

    with recorded_stages(session) as stages:
        cleaned_df = open_raw(session, raw_dir, trust_ids=True).campaigns
        totals = cleaned_df.selectExpr("count(*)", "sum(campaign_budget)").collect()

    assert totals == [(NUM_ROWS - 100, 100 * (NUM_ROWS - 100))]
    assert max_mean_rows_per_task(stages) < NUM_ROWS / 5


@pytest.fixture(scope="module")
def many_partners_dir(tmp_path_factory) -> str:
    """Write as many campaigns as measurements, and about half as many brands and influencers.

    The first id of each is a hot key, referenced by about 1/11 of the child rows.
    """

    def get_skewed_parent_id(index: int, num_parents: int) -> int:
        return index % num_parents + 1 if index % 11 else 1

    num_partners = NUM_ROWS // 2
    return builders.write_raw_tables(
        tmp_path_factory.mktemp("partners"),
        brands=[{}] * (num_partners - 10),
        influencers=[{}] * (num_partners - 20),
        campaigns=[
            {
                "brand_id": (
                    f"B{get_skewed_parent_id(i, num_partners)}" if i % 97 else None
                ),
                "influencer_id": f"I{get_skewed_parent_id(7 * i, num_partners)}",
            }
            for i in range(NUM_ROWS)
        ],
        performance=[
            {
                "campaign_id": f"C{get_skewed_parent_id(i, NUM_ROWS)}",
                "date": date(2023, 11, 1) + timedelta(i % 120),
                "conversions": i % 7,
                "revenue_generated": i % 90,
            }
            for i in range(NUM_ROWS)
        ],
    )


def test_find_hot_keys_avoids_counting_every_key(session):
    key_expr = "CASE WHEN id < 1000 THEN NULL WHEN id < 1101 THEN 1 WHEN id < 1201 THEN 2 ELSE id END"
    df = session.range(0, NUM_ROWS, numPartitions=2).selectExpr(f"{key_expr} AS key")

    with recorded_stages(session) as stages:
        hot_keys = dict(find_hot_keys(df, "key", partitions=8).collect())

    assert hot_keys == {None: 10, 1: 2}
    assert rows_shuffled(stages) < NUM_ROWS / 10
