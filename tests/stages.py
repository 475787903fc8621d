"""Helpers for recording shuffle read and write metrics per Spark stage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    tasks: int
    rows_fetched: int
    rows_shuffled: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark evicts skipped stages from the status store first, so their info may be missing.
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        attempt = store.lastStageAttempt(stage_id)
        if num_tasks := attempt.numCompleteTasks():
            stages.append(
                StageMetrics(
                    num_tasks,
                    attempt.shuffleReadRecords(),
                    attempt.shuffleWriteRecords(),
                )
            )


def rows_shuffled(stages: list[StageMetrics]) -> int:
    return sum(stage.rows_shuffled for stage in stages)


def max_mean_rows_per_task(stages: list[StageMetrics]) -> float:
    """Return the highest per-stage mean of shuffle records read per task."""
    return max(stage.rows_fetched / stage.tasks for stage in stages)
