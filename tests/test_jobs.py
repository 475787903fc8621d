"""Test batch job output and behaviour when a job is interrupted and rerun."""

from __future__ import annotations

from pathlib import Path

import pytest
from sponsorlens.jobs.ingest import ingest_lines
from sponsorlens.jobs.key_enforcement import load_with_key_enforcement
from sponsorlens.sources.schemas import TABLES
from tests.builders import column, collect_sorted

NAMESPACE = "odd_run"


def fail_if_called(*args):
    raise RuntimeError("this stage must not run")


def test_quarantines_malformed_lines_without_affecting_valid_lines(
    spark, portfolio_of, tmp_path
):
    # The malformed lines are synthetic test data.
    expected_statuses = {
        'A,"C1,2024-01-01': "bad_quotes",
        '"A","C,1",2024-01-01,7': "accepted",
        "A,C2": "repeated",
        "B,,,,,,,,,,": "too_many_fields",
        '"NA",C1': "missing_id",
        " ": "accepted",
    }
    rows = [{"line_text": text} for text in [*expected_statuses, ""]] + [
        {"line_text": "id", "line_no": 1}
    ]
    lines_df = portfolio_of(performance_lines=rows).source("performance_lines")

    result_df = ingest_lines(lines_df, str(tmp_path))

    assert column(result_df, "status") == list(expected_statuses.values())
    assert column(result_df, "campaign_id") == [None, "C,1", None, None, None, None]
    assert column(result_df, "impressions") == [None, 7, None, None, None, 0]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert dict(quarantine_df.select("line_text", "status").collect()) == {
        text: status
        for text, status in expected_statuses.items()
        if status != "accepted"
    }
