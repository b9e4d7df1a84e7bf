"""Test helper for capturing Spark stage metrics."""

import uuid
from contextlib import contextmanager


@contextmanager
def stages_of(spark):
    """Yield a list that is populated on exit with the metrics of every stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages.extend(
        map(
            store.lastStageAttempt,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
    )
    assert stages, "nothing ran"
