"""Helpers for collecting execution metrics from the Spark jobs in a block of code."""

from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4


@dataclass
class ExecutionMetrics:
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    most_tasks: int = 0


@contextmanager
def measured_costs(spark):
    """Yield an ``ExecutionMetrics`` instance that is populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = ExecutionMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if stage_info := tracker.getStageInfo(stage_id):
            metrics.most_tasks = max(metrics.most_tasks, stage_info.numTasks)
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
            metrics.shuffled_rows += stage.shuffleWriteRecords()


def without_broadcasts(spark):
    """Return a session with automatic broadcast joins disabled, so small tables join like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def random_text_sql(num_words):
    """Return SQL that generates poorly compressible text of 32-character words from an ``id`` column."""
    return (
        f"concat_ws(' ', transform(sequence(1, {num_words}), n -> md5(id || ' ' || n)))"
    )
