"""Weighted PageRank on an undirected bipartite graph.

Let ``P`` be the transition matrix, which distributes each node's value to its neighbours in
proportion to edge weight. The scores are ``f(P)`` applied to the all-ones vector, where
``f(t) = (1 - d) / (1 - d t)``. Standard power iteration evaluates the Taylor series of ``f``.
On an undirected graph the spectrum of ``P`` is real and within [-1, 1], where a Chebyshev
polynomial reaches the same accuracy with under a third of the terms. Each term costs one join and
one aggregation over the edges, and the number of terms is known in advance.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlens.operators.joins import join_strategy, lookup_join
from sponsorlens.operators.tables import aggregate_by
from sponsorlens.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 7


def bipartite_pagerank(
    stored_edges: DataFrame,
    left: str,
    right: str,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> tuple[DataFrame, DataFrame]:
    """Return the left and right nodes, each with ``partners``, ``weight`` and ``score``.

    ``stored_edges`` has one row per connected pair, with a positive ``weight``. Scores average 1.
    """
    coefficients = compute_series_coefficients(damping, tolerance)
    degree = len(coefficients) - 1
    # Each row stores its current power and uses it to look up the coefficient. Every iteration then
    # generates the same code, so the JVM only has to warm up once.
    coefficient_array = (
        "array(" + ", ".join(f"{coefficient!r}D" for coefficient in coefficients) + ")"
    )
    next_term = f"{coefficient_array}[max(power) - 1] + sum(share * weight)"

    # Horner's rule alternates sides, so choose the starting side that makes it end on the left.
    src, dst = (right, left) if degree % 2 else (left, right)
    scores = _aggregate_by_node(
        stored_edges, src, score=f"{coefficient_array}[{degree}]", power=str(degree)
    )
    for iteration in range(1, degree + 1):
        scores = _aggregate_by_node(
            _compute_edge_contributions(stored_edges, scores, src, dst), dst, next_term
        )
        src, dst = dst, src
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == degree:
            scores = materialize(scores)

    pagerank_expr = f"1 - {damping!r}D + {damping!r}D * sum(share * weight)"
    right_scores = _aggregate_by_node(
        _compute_edge_contributions(stored_edges, scores, left, right),
        right,
        pagerank_expr,
    )
    return scores.drop("power"), right_scores.drop("power")


def compute_series_coefficients(damping: float, tolerance: float) -> list[float]:
    """Return polynomial coefficients approximating ``f`` within ``tolerance`` on [-1, 1].

    The constant term comes first.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    root = math.sqrt(1 - damping**2)
    decay = (1 - root) / damping
    scale = 2 * (1 - damping) / root
    num_terms = max(2, math.ceil(math.log(tolerance * (1 - decay) / scale, decay)))

    # Converting to the monomial basis amplifies the coefficients and their rounding errors.
    log_growth = num_terms * math.log(decay * (1 + math.sqrt(2)))
    if log_growth > math.log(tolerance / np.finfo(float).eps):
        num_taylor_terms = max(2, math.ceil(math.log(tolerance, damping)))
        return [(1 - damping) * damping**power for power in range(num_taylor_terms)]
    chebyshev_coefficients = [
        scale / 2,
        *(scale * decay**degree for degree in range(1, num_terms)),
    ]
    return np.polynomial.chebyshev.cheb2poly(chebyshev_coefficients).tolist()


def _compute_edge_contributions(
    edges: DataFrame, scores: DataFrame, src: str, dst: str
) -> DataFrame:
    """Join each edge to ``share``, its source node's score per unit of edge weight."""
    shares = scores.selectExpr(src, "score / weight AS share", "power")
    if join_strategy(edges) == "broadcast":
        # The edges never change, so one broadcast is reused until the next checkpoint.
        return shares.join(F.broadcast(edges), src)
    return lookup_join(edges, shares, src, row_id=dst, size_like=edges)


def _aggregate_by_node(
    edges: DataFrame, node: str, score: str, power: str = "max(power) - 1"
) -> DataFrame:
    aggregates = {
        "partners": "count(*)",
        "weight": "sum(weight)",
        "score": score,
        "power": power,
    }
    return aggregate_by(edges, [node], aggregates)
