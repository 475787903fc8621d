"""RFM analyses, computed from a folder of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sponsorlens.plans.portfolio import open_trusted
from sponsorlens.rfm.clusters import cluster_entities
