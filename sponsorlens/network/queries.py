"""Entry points that run the network analyses on a directory of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sponsorlens.network import graph, size
from sponsorlens.plans.portfolio import open_trusted


def partnership_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of brands and influencers linked by shared campaigns."""
    return graph.partnership_components(open_trusted(spark, data_dir))


def partnership_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each brand and influencer in the partnership graph."""
    return graph.partnership_network_rank(open_trusted(spark, data_dir))


def approx_network_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active campaigns, brands and influencers per month, per year and overall."""
    return size.approx_network_size(open_trusted(spark, data_dir))
