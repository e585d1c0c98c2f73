"""Collect Spark stage metrics for an action."""

import uuid
from dataclasses import dataclass


@dataclass(frozen=True)
class StageMetrics:
    result: object
    shuffled_rows: int
    shuffled_bytes: int
    widest_stage: int
    shuffled_rows_per_task: float
    read_rows: int


def collect_stage_metrics(spark, action):
    """Run ``action`` and return its result with metrics aggregated across the stages of its jobs."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    # Long sessions quickly evict skipped stages from the status store. They ran no tasks, so can be ignored.
    retained_stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_stage_ids
    ]
    return StageMetrics(
        result,
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
        max(stage.numTasks() for stage in stages),
        max(stage.shuffleWriteRecords() / max(stage.numTasks(), 1) for stage in stages),
        sum(stage.inputRecords() for stage in stages),
    )
