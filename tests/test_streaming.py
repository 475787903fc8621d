"""Test that streaming jobs match batch results regardless of micro-batch boundaries or crashes."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sponsorlens.jobs.restatements import PerformanceTable
from sponsorlens.plans.portfolio import open_raw
from sponsorlens.sources.parquet import stream_raw
from sponsorlens.streaming.base import deduplicate_within_arrow_batches
from sponsorlens.streaming.measurements import (
    CampaignPayback,
    DailyPlatformKpis,
    EffectivenessFeed,
)
from sponsorlens.streaming.updates import RestatedRfmMetrics, UpdateQuality
from tests import builders
from tests.builders import column, collect_sorted

JOBS = {
    "stream_effectiveness_feed": EffectivenessFeed,
    "stream_daily_platform_kpis": DailyPlatformKpis,
    "stream_campaign_payback": CampaignPayback,
    "stream_restated_rfm_metrics": RestatedRfmMetrics,
    "stream_update_quality": UpdateQuality,
}


class StreamInputFolder:
    """Streaming source directory for one raw table. Each file becomes one micro-batch."""

    def __init__(self, spark, input_dir: Path, table: str):
        self._table = table
        self._files = input_dir / f"{table}.parquet"
        self._files.mkdir(parents=True)
        self.stream = stream_raw(spark, str(input_dir), table, batch_bytes=1)

    def deliver(self, rows: list[dict]) -> None:
        file_index = len(list(self._files.iterdir()))
        pq.write_table(
            builders.build_raw_table(self._table, rows),
            self._files / f"{file_index}.parquet",
        )


def test_feed_quarantines_rows_with_unknown_or_missing_campaign(
    spark, portfolio_of, tmp_path
):
    source = StreamInputFolder(spark, tmp_path / "in", "performance")
    job = EffectivenessFeed(
        portfolio_of(), str(tmp_path / "out"), redelivery_window="1 day"
    )
    assert job.result().count() == 0
    for _ in range(2):
        source.deliver([{}, {"campaign_id": "unknown"}, {"campaign_id": "N/A"}])

    assert column(job.drain(source.stream), "performance_id") == ["P1"]
    assert collect_sorted(job.quarantine().select("performance_id", "reason")) == [
        ("P2", "unknown_campaign"),
        ("P3", "missing_campaign"),
    ]


def test_late_arriving_refund_updates_payback_date(spark, portfolio_of, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "in", "performance")
    job = CampaignPayback(portfolio_of(), str(tmp_path / "out"))
    revenue = {"2024-01-02": 101, "2024-01-03": -50, "2024-01-04": 60}
    source.deliver(
        [{"date": day, "revenue_generated": amount} for day, amount in revenue.items()]
    )
    assert job.drain(source.stream).first().payback_date.day == 2

    source.deliver(
        [{"performance_id": "late", "date": "2024-01-01", "revenue_generated": -1}]
    )
    assert job.drain(source.stream).first().payback_date.day == 4


def test_micro_batch_writes_only_affected_campaigns(spark, portfolio_of, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "in", "performance")
    output_dir = tmp_path / "out"
    job = CampaignPayback(portfolio_of(campaigns=[{}] * 3), str(output_dir))
    source.deliver([{"campaign_id": f"C{i}"} for i in (1, 2, 3)])
    job.drain(source.stream)
    files_before = set(output_dir.rglob("*.parquet"))

    source.deliver(
        [{"performance_id": "later", "campaign_id": "C2", "revenue_generated": 500}]
    )

    assert column(job.drain(source.stream), "revenue") == [0, 500, 0]
    written_df = spark.read.parquet(
        *map(str, set(output_dir.rglob("*.parquet")) - files_before)
    )
    assert column(written_df.select("campaign_id"), "campaign_id") == ["C2", "C2"]


def test_rfm_metrics_update_without_rescan_when_latest_row_is_restated(
    spark, portfolio_of, tmp_path, monkeypatch
):
    rows = [{"date": "2024-01-01"}, {"date": "2024-01-09"}, {"campaign_id": "C3"}]
    source = StreamInputFolder(spark, tmp_path / "in", "performance_updates")
    job = RestatedRfmMetrics(portfolio_of(performance=rows), str(tmp_path / "out"))
    assert column(job.drain(source.stream), "recency") == [1, 9]
    monkeypatch.delattr(PerformanceTable, "read")

    update = {"campaign_id": "C2", "date": "2024-01-05", "revenue_generated": 3}
    source.deliver(
        [update | {"performance_id": "P2"}, update | {"performance_id": "P3"}]
    )

    assert collect_sorted(job.drain(source.stream)) == [
        ("C1", 5, 1, 0, 0),
        ("C2", 1, 2, 6, 2),
    ]


def test_deduplicates_hot_key_before_shuffle(spark):
    df = spark.range(0, 3000, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id)) AS id"
    )

    deduplicated_ids = column(deduplicate_within_arrow_batches(df, "id"), "id")

    assert (deduplicated_ids.count("hot"), len(set(deduplicated_ids))) == (3, 2001)


def test_starting_job_does_not_modify_session_conf(spark, odd_dir, tmp_path):
    conf_before = spark.conf.getAll
    job = UpdateQuality(open_raw(spark, odd_dir), str(tmp_path))
    job.drain(stream_raw(spark, odd_dir, "performance_updates"))
    assert spark.conf.getAll == conf_before
