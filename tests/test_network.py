"""Test PageRank against a reference solution and approximate network sizes against exact counts."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from sponsorlens.network import graph, size
from sponsorlens.plans import views
from sponsorlens.plans.portfolio import open_raw
from tests.brute_force import reference_pagerank
from tests.builders import collect_sorted


def test_brand_and_influencer_with_same_id_are_distinct_nodes(portfolio_of):
    portfolio = portfolio_of(
        brands=[{"brand_id": "X"}, {"brand_id": "Y"}],
        influencers=[{"influencer_id": "X"}, {"influencer_id": "Y"}],
        campaigns=[
            {"brand_id": "X", "influencer_id": "Y"},
            {"brand_id": "Y", "influencer_id": "X"},
        ],
    )
    assert collect_sorted(graph.partnership_components(portfolio)) == [
        ("brand", "X", "X", 1, 1),
        ("brand", "Y", "Y", 1, 1),
        ("influencer", "X", "Y", 1, 1),
        ("influencer", "Y", "X", 1, 1),
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_network_rank_matches_reference_pagerank(spark, request, folder):
    portfolio = open_raw(spark, request.getfixturevalue(folder))
    edges = [
        (("brand", row.brand_id), ("influencer", row.influencer_id))
        for row in portfolio.partnered_campaigns.collect()
    ]
    weighted_edges = [(*edge, weight) for edge, weight in Counter(edges).items()]

    rows_by_node = {
        row[:2]: row for row in graph.partnership_network_rank(portfolio).collect()
    }

    def get_values(col_name: str) -> dict:
        return {node: row[col_name] for node, row in rows_by_node.items()}

    assert get_values("score") == pytest.approx(
        reference_pagerank(weighted_edges, 0.85), rel=1e-8
    )
    assert get_values("campaigns") == Counter(node for edge in edges for node in edge)
    assert get_values("partners") == Counter(
        node for edge in set(edges) for node in edge
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_network_size_is_close_to_exact_counts(spark, request, folder):
    portfolio = open_raw(spark, request.getfixturevalue(folder))
    dated_df = views.executive_analytics(portfolio).filter("date IS NOT NULL")
    ids_by_period = defaultdict(list)
    for day, *ids in dated_df.select(
        "date", "campaign_id", "brand_id", "influencer_id"
    ).collect():
        for period in (f"{day:%Y-%m}", f"{day:%Y}", "all"):
            ids_by_period[period].append(ids)

    estimates = size.approx_network_size(portfolio).collect()

    assert {row.period for row in estimates} == set(ids_by_period)
    for period, measurement_count, *approx_counts in estimates:
        exact_counts = [
            len(set(ids)) for ids in zip(*ids_by_period[period], strict=True)
        ]
        assert measurement_count == len(ids_by_period[period])
        assert approx_counts == pytest.approx(exact_counts, rel=0.03, abs=1)
