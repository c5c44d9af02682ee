"""Collect task metrics for the Spark jobs run in a block of code."""

import uuid
from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def measured(spark):
    """Yield a list that is populated on exit with metrics for every task run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    tasks = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield tasks
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage_tasks = status_store.taskList(stage_id, 0, 2**31 - 1)
        for index in range(stage_tasks.size()):
            metrics = stage_tasks.apply(index).taskMetrics().get()
            task_stats = SimpleNamespace(
                memory=metrics.peakExecutionMemory(),
                rows_received=metrics.shuffleReadMetrics().recordsRead(),
                bytes_shuffled=metrics.shuffleWriteMetrics().bytesWritten(),
            )
            tasks.append(task_stats)
