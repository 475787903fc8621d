"""Test exact RFM scores against pandas, and invariants of approximate and clustered segments."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from sponsorlens.operators.tables import create_summary_df
from sponsorlens.rfm.clusters import cluster_entities
from tests.builders import column, collect_sorted

METRICS_SCHEMA = "id string, recency int, frequency bigint, monetary decimal(22,2)"
SCORE_DIRECTIONS = {
    "r_score": ("recency", -1),
    "f_score": ("frequency", 1),
    "m_score": ("monetary", 1),
}


@pytest.mark.parametrize(
    ("amounts", "clusters"), [([900, -5, 900, 0], [2, 1, 2, 1]), ([7, 7, 7], [1, 1, 1])]
)
def test_identical_points_are_assigned_to_same_cluster(spark, amounts, clusters):
    rows = [(f"E{i}", 3, 1, Decimal(amount)) for i, amount in enumerate(amounts)]
    assert (
        column(
            cluster_entities(create_summary_df(spark, rows, METRICS_SCHEMA)), "cluster"
        )
        == clusters
    )
