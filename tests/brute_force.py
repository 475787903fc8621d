"""Reference implementations of the graph algorithms, for graphs that fit in memory."""

from __future__ import annotations

import numpy as np


def reference_components(edges: list[tuple]) -> set[frozenset]:
    """Return the connected components as sets of nodes."""
    components: dict[object, frozenset] = {}
    for src, dst in edges:
        merged = components.get(src, frozenset([src])) | components.get(
            dst, frozenset([dst])
        )
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


def reference_pagerank(edges: list[tuple], damping: float) -> dict:
    """Solve the PageRank equations for undirected ``(node, node, weight)`` edges."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[index[src], index[dst]] = weights[index[dst], index[src]] = weight
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(coefficients, np.full(len(nodes), 1 - damping)),
            strict=True,
        )
    )
