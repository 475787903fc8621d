"""Near-duplicate clustering from per-task similarity links, without materializing the edge list.

Rows with identical content are first deduplicated to one representative. A task that compares
representatives emits at most one row for each, however densely they are linked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlens.operators.components import connected_components
from sponsorlens.operators.joins import lookup_join
from sponsorlens.sources.scratch import Materializer

LINK_COUNT_SCHEMA = "node bigint, neighbour bigint, n_links bigint"


class LinkCounter:
    """Counts the links among one task's representatives and maintains their spanning forest."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self._nodes = nodes
        self._copies = copies
        self._roots = np.arange(len(nodes))
        self._links = np.zeros(len(nodes), np.int64)

    def add(self, position: int, neighbours: np.ndarray) -> None:
        """Record links from a node to its neighbours. Add each pair only once, in either order."""
        self._links[position] += self._copies[neighbours].sum()
        self._links[neighbours] += self._copies[position]
        roots = self._roots[np.append(neighbours, position)]
        if (roots != roots[0]).any():
            self._roots[np.isin(self._roots, roots)] = roots[
                self._nodes[roots].argmin()
            ]

    def table(self) -> pa.Table:
        """Return a ``LINK_COUNT_SCHEMA`` row for each linked node.

        ``neighbour`` is the smallest node reachable from it within this task.
        """
        columns = {"node": self._nodes, "neighbour": self._nodes[self._roots]}
        return pa.table({**columns, "n_links": self._links}).filter(self._links > 0)


def select_representatives(df: DataFrame, key: str) -> DataFrame:
    """Return the smallest ``key`` (``node``) and row count (``copies``) per non-null ``digest``."""
    grouped = df.filter("digest IS NOT NULL").groupBy("digest")
    return grouped.agg(F.min(key).alias("node"), F.count("*").alias("copies"))


def assign_components(
    df: DataFrame,
    key: str,
    representatives: DataFrame,
    link_counts: DataFrame,
    store: Materializer,
) -> DataFrame:
    """Replace ``digest`` with ``n_links`` and ``component_id``. Null-digest rows are singletons.

    ``representatives`` is the output of ``select_representatives`` for ``df``. All three input
    DataFrames should be materialized.
    """
    labels = store(connected_components(link_counts.select("node", "neighbour")))
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    components = lookup_join(
        labels, component_ids, "component", row_id="node", size_like=labels
    )
    node_stats = (
        representatives.selectExpr(
            "node", "digest", "copies - 1 AS n_links", "node AS component_id"
        )
        .unionByName(link_counts.select("node", "n_links"), allowMissingColumns=True)
        .unionByName(
            components.select("node", "component_id"), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(
            F.max("digest").alias("digest"),
            F.sum("n_links").alias("n_links"),
            F.min("component_id").alias("component_id"),
        )
    )
    linked_digests = store(node_stats.filter("n_links > 0").drop("node"))
    return (
        lookup_join(df, linked_digests, "digest", "left", row_id=key)
        .withColumn("n_links", F.zeroifnull("n_links"))
        .withColumn("component_id", F.coalesce("component_id", key))
        .drop("digest")
    )
