"""Collect stage metrics from Spark's status store for the jobs run by a block of code."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_METRICS = (
    "numCompleteTasks resultSize inputRecords shuffleWriteBytes shuffleWriteRecords outputBytes"
).split()


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with aggregated stage metrics when the block exits."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    totals.update(get_job_group_metrics(spark, job_group_id))


def get_job_group_metrics(spark: SparkSession, job_group_id: str) -> Counter:
    """Sum stage metrics over the completed jobs in a job group, such as one streaming query run."""
    sc, totals = spark.sparkContext, Counter()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    # Long-running sessions evict skipped stages first, and those add nothing to the totals.
    retained_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    for stage in map(store.lastStageAttempt, retained_ids):
        totals.update({name: getattr(stage, name)() for name in _METRICS})
    return totals
