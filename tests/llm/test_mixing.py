"""Tests that mix targets respect source weights and caps, and that sampling approximates them."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from sponsorlens.llm.mixing import apply_mix, compute_document_sizes, plan_mix
from sponsorlens.operators.tables import create_summary_df
from tests.builders import column, collect_sorted
from tests.llm import corpora

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"


def reference_mix_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weights[source] / sum(weights.values())
            for source in weights
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_mix_matches_iterative_reallocation_targets(request, session):
    rng = random.Random(6)
    sources = ["hot"] * 6 + ["a", "B", "b", "", "src10", "src2", "￿", "🎉", None]
    rows = [
        (doc_id, rng.choice(sources), rng.randint(0, 300)) for doc_id in range(3000)
    ]
    rows += [(3000, "tiny", 3), (3001, "void", 0)]
    sizes_df = create_summary_df(request.getfixturevalue(session), rows, SIZES_SCHEMA)
    source_totals = Counter()
    for _, source, size in rows:
        source_totals[source] += size

    plan_df = plan_mix(sizes_df)
    mixed_rows = apply_mix(sizes_df, plan_df).collect()

    targets = reference_mix_targets(source_totals)
    assert dict(plan_df.select("source", "target").collect()) == pytest.approx(targets)
    for source, target in targets.items():
        copy_counts = Counter(row.doc_id for row in mixed_rows if row.source == source)
        assert sum(
            rows[doc_id][2] * n for doc_id, n in copy_counts.items()
        ) == pytest.approx(target, rel=0.02)
        rate = target / (source_totals[source] or 1)
        assert all(
            abs(copy_counts[doc_id] - rate) < 1
            for doc_id, doc_source, _ in rows
            if doc_source == source
        )
    assert sorted(apply_mix(sizes_df.repartition(5), plan_df).collect()) == sorted(
        mixed_rows
    )


def test_mix_with_custom_weights_and_single_seed(spark):
    sizes_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "string(id % 3) AS source", "1L AS size"
    )
    weights_df = create_summary_df(
        spark, [("0", 3), ("1", 1), ("9", 5)], "source string, weight int"
    )

    plan_df = plan_mix(sizes_df, weights_df, budget=1, max_rate=4, seeds=[7])

    assert column(plan_df.select("source", "rate"), "rate") == [2.25, 0.75, 0]
    counts = dict(apply_mix(sizes_df, plan_df).groupBy("source").count().collect())
    assert counts == pytest.approx({"0": 22_500, "1": 7_500}, abs=200)


def test_sizes_count_words_split_on_ascii_whitespace(spark):
    df = corpora.documents(spark, [*corpora.EDGE_CASE_TEXTS, "w " * 500_000])
    sizes_df = compute_document_sizes(df.selectExpr("*", "'s' AS source", "-1 AS size"))
    assert column(sizes_df, "size") == [0, 0, 0, 1, 5, 2, 500_000]


def test_mix_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    rows = [(None, "a", None), (1, "b", None), (1, "b", None), (2, None, None)]
    df = corpora.with_colliding_columns(corpora.rows_of(spark, rows, ", source string"))

    mixed_df = apply_mix(df, plan_mix(compute_document_sizes(df), budget=5))

    assert collect_sorted(mixed_df.groupBy("doc_id").count()) == [
        (None, 2),
        (1, 4),
        (2, 2),
    ]
    corpora.assert_colliding_columns_preserved(mixed_df)
