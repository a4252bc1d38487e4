"""Helpers for inspecting Spark physical plans and task metrics."""

from __future__ import annotations

import contextlib
import io
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession


def explain_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextlib.contextmanager
def _track_task_metric(spark: SparkSession, metric: str) -> Iterator[Callable[[], int]]:
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_last_stage_id() -> int:
        context.listenerBus().waitUntilEmpty()
        jobs = context.statusStore().jobsList(None)
        return (
            -1
            if jobs.isEmpty()
            else max(tracker.getJobInfo(jobs.head().jobId()).stageIds)
        )

    baseline_stage_id = get_last_stage_id()

    def get_metric_total() -> int:
        # In a long session Spark evicts even recent skipped stages. They ran no tasks, so they are safe to ignore.
        stage_ids = filter(
            tracker.getStageInfo, range(baseline_stage_id + 1, get_last_stage_id() + 1)
        )
        return sum(
            getattr(context.statusStore().lastStageAttempt(stage_id), metric)()
            for stage_id in stage_ids
        )

    yield get_metric_total


def counting_rows_read(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[Callable[[], int]]:
    """Yield a function that returns the number of rows Spark tasks have read from files since entering the context."""
    return _track_task_metric(spark, "inputRecords")


def counting_rows_shuffled(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[Callable[[], int]]:
    """Like `counting_rows_read`, but count shuffle read records."""
    return _track_task_metric(spark, "shuffleReadRecords")
