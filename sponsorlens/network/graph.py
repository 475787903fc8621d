"""Connected components and centrality of the brand-influencer partnership graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlens.operators.components import connected_components
from sponsorlens.operators.joins import lookup_join
from sponsorlens.operators.pagerank import bipartite_pagerank
from sponsorlens.operators.tables import aggregate_by
from sponsorlens.plans.portfolio import Portfolio
from sponsorlens.sources.scratch import materialize

_COMPONENT_AGGREGATES = {
    "component_id": "min(IF(member_type = 'brand', member_id, NULL))",
    "component_brands": "count_if(member_type = 'brand')",
    "component_influencers": "count_if(member_type = 'influencer')",
}


def partnerships(portfolio: Portfolio) -> DataFrame:
    """Return one edge per known brand-influencer pair, with its campaign count as ``weight``."""
    pairs = portfolio.partnered_campaigns.groupBy("brand_id", "influencer_id")
    return pairs.agg(F.count("*").alias("weight"))


def partnership_components(portfolio: Portfolio) -> DataFrame:
    """Return each member's connected component, labelled by its smallest brand id, and its size."""
    edges = materialize(partnerships(portfolio))
    # Map each influencer to one of their brands. This yields a brand-only graph with the same
    # components and no more edges than the original.
    representatives = edges.groupBy("influencer_id").agg(
        F.min("brand_id").alias("node")
    )
    brand_edges = lookup_join(
        edges, representatives, "influencer_id", row_id="brand_id", size_like=edges
    )
    labels = connected_components(
        brand_edges.selectExpr("node", "brand_id AS neighbour")
    )

    brands = edges.select("brand_id").distinct().selectExpr("*", "brand_id AS node")
    nodes = _union_members(brands, representatives)
    labelled_nodes = lookup_join(
        nodes, labels, "node", "left", row_id="member_id", size_like=edges
    )
    members = materialize(
        labelled_nodes.selectExpr(
            "member_type", "member_id", "coalesce(component, node) AS component"
        )
    )
    components = aggregate_by(members, ["component"], _COMPONENT_AGGREGATES)
    return lookup_join(members, components, "component", row_id="member_id").drop(
        "component"
    )


def partnership_network_rank(portfolio: Portfolio, damping: float = 0.85) -> DataFrame:
    """Return each member's partner count, campaign count and campaign-weighted PageRank."""
    edges = materialize(partnerships(portfolio))
    brands, influencers = bipartite_pagerank(
        edges, "brand_id", "influencer_id", damping
    )
    return _union_members(brands, influencers).withColumnRenamed("weight", "campaigns")


def _union_members(brands: DataFrame, influencers: DataFrame) -> DataFrame:
    def to_members(df: DataFrame, member_type: str) -> DataFrame:
        return df.selectExpr(
            f"'{member_type}' AS member_type",
            f"{member_type}_id AS member_id",
            f"* EXCEPT ({member_type}_id)",
        )

    return to_members(brands, "brand").unionByName(
        to_members(influencers, "influencer")
    )
