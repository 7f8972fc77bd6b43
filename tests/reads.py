"""Count the rows that Spark tasks read from files."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total input rows of all jobs it triggers."""
    context, tag = spark.sparkContext, uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)

    scala_context = context._jsc.sc()
    tracker = context.statusTracker()
    scala_context.listenerBus().waitUntilEmpty()
    job_ids = scala_context.statusTracker().getJobIdsForTag(tag)
    assert job_ids, "the action started no job"
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }

    def get_stage_input_rows(stage_id: int) -> int:
        try:
            return scala_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        except Py4JJavaError as error:
            # In a long session the status store evicts skipped stages first; they read no rows.
            if "No stage with id" not in str(error):
                raise
            return 0

    return sum(map(get_stage_input_rows, stage_ids))
