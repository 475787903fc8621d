"""Connected components by iterative graph contraction.

Each iteration merges every node into the minimum of itself and its neighbours under a hash-based
ordering, then drops the resulting self-loops. The graph shrinks geometrically regardless of its
diameter. Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlens.operators.joins import lookup_join
from sponsorlens.sources.scratch import materialize

# Reusing an ordering contracts hubs quickly; reseeding it breaks up chains that contract slowly.
_ITERATIONS_PER_ORDERING = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge to another node.

    ``edges`` is undirected, with columns ``node`` and ``neighbour``. Each component is labelled
    with one of its node ids, chosen deterministically.
    """
    iterations: list[tuple[DataFrame, DataFrame]] = []
    graph = materialize(_symmetrize_edges(edges))
    while not graph.isEmpty():
        merge_targets = _select_merge_targets(
            graph, order=len(iterations) // _ITERATIONS_PER_ORDERING
        )
        iterations.append((graph, merge_targets))
        graph = materialize(_contract_edges(graph, merge_targets))

    labels = graph.withColumnRenamed("neighbour", "component")
    for previous_graph, merge_targets in reversed(iterations):
        labels = _propagate_labels(merge_targets, labels, previous_graph)
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    return symmetric_edges.filter("node != neighbour").distinct()


def _select_merge_targets(graph: DataFrame, order: int) -> DataFrame:
    def sort_key(column: str) -> str:
        return f"struct(xxhash64({order}, {column}) AS position, {column} AS id)"

    target = f"least({sort_key('node')}, min({sort_key('neighbour')})).id AS target"
    return graph.groupBy("node").agg(F.expr(target))


def _contract_edges(graph: DataFrame, merge_targets: DataFrame) -> DataFrame:
    """Map both endpoints of each edge to their merge targets, reversing the edge between joins."""
    join = partial(
        lookup_join, key="node", row_id="neighbour", keys_like=graph, size_like=graph
    )
    reversed_edges = join(graph, merge_targets).selectExpr(
        "neighbour AS node", "node AS neighbour", "target AS other_target"
    )
    contracted_edges = join(reversed_edges, merge_targets).selectExpr(
        "target AS node", "other_target AS neighbour"
    )
    return contracted_edges.filter("node != neighbour").distinct()


def _propagate_labels(
    merge_targets: DataFrame, contracted_labels: DataFrame, graph: DataFrame
) -> DataFrame:
    """Assign each node its target's label, or the target's id if it has no remaining edges."""
    target_labels = contracted_labels.withColumnRenamed("node", "target")
    joined_df = lookup_join(
        merge_targets, target_labels, "target", "left", row_id="node", size_like=graph
    )
    return joined_df.selectExpr("node", "coalesce(component, target) AS component")
