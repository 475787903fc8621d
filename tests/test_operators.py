"""Test the distributed operators against brute-force reference implementations."""

from __future__ import annotations

import itertools
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from sponsorlens.operators import least_squares
from sponsorlens.operators.components import connected_components
from sponsorlens.operators.concurrency import run_concurrently
from sponsorlens.operators.joins import join_strategy, lookup_join
from sponsorlens.operators.ordering import (
    RangePartitionedRows,
    RankedLists,
    repeat_in_order,
    add_running_totals,
)
from sponsorlens.operators.pagerank import (
    bipartite_pagerank,
    compute_series_coefficients,
)
from sponsorlens.operators.tables import create_summary_df
from sponsorlens.sources.scratch import materialize
from tests.brute_force import reference_components, reference_pagerank
from tests.builders import collect_sorted
from tests.comparison import assert_same_rows


def january_date(day: int) -> date:
    return date(2024, 1, 1) + timedelta(day - 1)


def skewed_rows(spark):
    """Build a DataFrame with skewed keys: 50% zero, 25% null and the rest evenly distributed."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN NULL ELSE id % 200 END AS key"
    )
    return spark.range(4000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark_at_scale, how):
    df = skewed_rows(spark_at_scale)
    lookup_df = spark_at_scale.range(150).selectExpr("id AS key", "id * 2 AS value")
    assert_same_rows(
        lookup_join(df, lookup_df, "key", how, row_id="id"),
        df.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_and_null_keys(spark_at_scale):
    lookup_df = spark_at_scale.range(200).selectExpr("id AS key", "id AS value")
    joined_df = lookup_join(
        skewed_rows(spark_at_scale), lookup_df, "key", "left", row_id="id"
    )

    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]

    assert max(partition_sizes) < 1.4 * sum(partition_sizes) / 4


def test_join_strategy_depends_on_lookup_size(spark):
    strategies = [
        join_strategy(spark.range(num_rows)) for num_rows in (10**3, 10**6, 10**10)
    ]
    assert strategies == ["broadcast", "shuffle_hash", "merge"]


def test_highly_compressed_lookup_uses_sort_merge_join(spark):
    lookup_df = materialize(spark.range(20_000).selectExpr("space(5000) AS text"))
    assert join_strategy(lookup_df) == "merge"


def test_running_totals_accumulate_across_range_partitions(spark_at_scale):
    df = spark_at_scale.range(500).selectExpr("id", "id % 7 - 3 AS amount")

    result_df = add_running_totals(df, [F.desc("id")], {"so_far": "amount"}).orderBy(
        F.desc("id")
    )

    expected = itertools.accumulate(i % 7 - 3 for i in reversed(range(500)))
    assert [row.so_far for row in result_df.collect()] == list(expected)


def test_range_partitioned_rows_lookup_by_rank(spark_at_scale):
    df = spark_at_scale.range(300).selectExpr("id % 3 AS value", "id")
    sorted_rows = sorted((i % 3, i) for i in range(300))

    actual = RangePartitionedRows(df, ["value", "id"]).at(
        [1, 100, 101, 101, 250, 300, 301]
    )

    assert actual == {rank: sorted_rows[rank - 1] for rank in (1, 100, 101, 250, 300)}


def test_repeat_in_order_splits_large_count_across_partitions(spark_at_scale):
    df = create_summary_df(
        spark_at_scale, [("b", 101), ("a", 1), ("c", 5)], "name string, n bigint"
    )

    repeated_df = repeat_in_order(df, times="n", order="name")

    expected = [
        (name, i) for name, n in (("a", 1), ("b", 101), ("c", 5)) for i in range(n)
    ]
    assert repeated_df.collect() == expected
    assert repeated_df.select(F.spark_partition_id()).distinct().count() == 4


def test_ranked_lists_return_top_k_per_request(spark_at_scale):
    items_df = spark_at_scale.range(40).selectExpr("id % 2 AS list", "id AS item")
    requests_df = create_summary_df(
        spark_at_scale,
        [("few", 0, 2), ("all", 1, 99), ("unknown", 7, 3)],
        "reader string, list bigint, depth bigint",
    )

    top_items_df = RankedLists(items_df, "list", [F.desc("item")]).heads(
        requests_df, "reader"
    )

    expected = [("all", item) for item in range(1, 40, 2)] + [("few", 36), ("few", 38)]
    assert collect_sorted(top_items_df.select("reader", "item")) == expected


def test_connected_components_on_path_star_and_random_edges(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(400)]
    edges += [(1000, leaf) for leaf in range(1001, 1300)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]

    labels_df = connected_components(
        create_summary_df(spark, edges, "node int, neighbour int")
    )

    components = (
        labels_df.groupBy("component")
        .agg(F.collect_set("node").alias("nodes"))
        .collect()
    )
    assert {frozenset(row.nodes) for row in components} == reference_components(edges)


@pytest.mark.parametrize("damping", [0.05, 0.5, 0.85, 0.97])
def test_pagerank_polynomial_is_within_tolerance(damping):
    points = np.linspace(-1, 1, 2001)
    values = np.polynomial.polynomial.polyval(
        points, compute_series_coefficients(damping, 1e-9)
    )
    assert np.abs(values - (1 - damping) / (1 - damping * points)).max() < 1e-9


def test_pagerank_with_salted_hub_matches_reference(spark_at_scale):
    edges = [("hub", f"r{leaf}", 1 + leaf % 3) for leaf in range(30)] + [
        ("l1", "r1", 4),
        ("l2", "x", 1),
    ]
    edges_df = materialize(
        create_summary_df(spark_at_scale, edges, "l string, r string, weight bigint")
    )

    left_df, right_df = bipartite_pagerank(
        edges_df, "l", "r", damping=0.3, tolerance=1e-7
    )

    actual = {row[0]: row.score for row in left_df.collect() + right_df.collect()}
    assert actual == pytest.approx(reference_pagerank(edges, 0.3), abs=1e-5)


def test_least_squares_distinguishes_collinear_from_nearly_collinear(spark):
    huge = 2_000_000_000
    rows = [("collinear", x, 2 * x + 1, x * x) for x in range(6)]
    rows += [
        ("nearly", a, b, 5 + 2 * a - 3 * b)
        for a, b in [(0, 0), (1, 0), (0, 1), (huge, huge)]
    ]
    fits_df = (
        create_summary_df(spark, rows, "name string, a bigint, b bigint, y bigint")
        .groupBy("name")
        .agg(
            least_squares.solve_least_squares(
                least_squares.moment_matrix(["a", "b"], "y")
            )
        )
    )
    assert dict(fits_df.collect()) == {
        "collinear": (None, None),
        "nearly": ([5.0, 2.0, -3.0], 0.0),
    }


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
