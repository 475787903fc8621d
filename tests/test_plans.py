"""Test the physical plan properties that reports need to scale to large tables."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlens.catalog import get_area_queries
from sponsorlens.plans import views
from sponsorlens.plans.portfolio import open_raw
from sponsorlens.sources.parquet import write_table
from sponsorlens.sources.schemas import PERFORMANCE_CAMPAIGN_FK, TABLES

LAZY_QUERIES = {
    name: query
    for area in ("cleaning", "plans", "quality", "dashboards")
    for name, query in get_area_queries(area).items()
}


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", get_area_queries("dashboards"))
def test_performance_table_is_scanned_at_most_once(spark, small_dir, capsys, name):
    plan = get_query_plan(LAZY_QUERIES[name](spark, small_dir), capsys)
    assert plan.count("FileScan parquet [performance_id") <= 1


def test_broadcasts_do_not_duplicate_long_brand_name_per_campaign(portfolio_of):
    portfolio = portfolio_of(
        brands=[{"brand_name": "x" * 5000}],
        campaigns=[{}] * 5000,
        performance=[{}] * 20_000,
    )
    df = views.executive_analytics(portfolio).selectExpr("max(length(brand_name))")

    assert df.collect()[0][0] == 5000
    assert (
        0
        < max(iter_broadcast_sizes(df._jdf.queryExecution().executedPlan()))
        < 10 * 2**20
    )


def iter_broadcast_sizes(node) -> Iterator[int]:
    """Yield the size in bytes of each broadcast in a plan that has already been executed."""
    if node.nodeName() == "BroadcastExchange":
        yield node.metrics().apply("dataSize").value()
    children = [node.children().apply(i) for i in range(node.children().size())]
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    for child in children:
        yield from iter_broadcast_sizes(child)


@pytest.fixture(scope="module")
def skewed_warehouse(spark, small_dir, tmp_path_factory) -> str:
    """Write cleaned tables where one campaign has half of the measurements and return the path."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    portfolio = open_raw(spark, small_dir)
    hot_key = portfolio.partnered_campaigns.first().campaign_id
    tables = {name: portfolio.table(name) for name in TABLES}
    hot_key_df = portfolio.performance.withColumn("campaign_id", F.lit(hot_key))
    tables["performance"] = portfolio.performance.union(hot_key_df).repartition(8)
    for name, df in tables.items():
        write_table(df, warehouse_dir, name)
    return warehouse_dir
