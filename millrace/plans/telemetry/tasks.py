"""Run history of scheduled tasks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.defaults import AS_OF
from millrace.functions.dates import is_on_or_after
from millrace.operators.ranking import top_per_group
from millrace.sources.raw import Source, read_raw

TEN_MINUTES_AGO = AS_OF - timedelta(minutes=10)


def task_run_history(
    spark: SparkSession,
    source: Source,
    since: datetime = TEN_MINUTES_AGO,
    task_name: str | None = None,
    k: int = 5,
) -> DataFrame:
    """Return the latest ``k`` runs per task scheduled at or after ``since``, including future runs.

    Optionally filter to a single ``task_name``.
    """
    runs_df = read_raw(spark, source, "task_runs").filter(
        is_on_or_after("scheduled_time", since)
    )
    if task_name is not None:
        runs_df = runs_df.filter(F.col("task_name") == task_name)
    latest_df = top_per_group(
        runs_df.distinct(),
        ["task_name"],
        [F.desc("scheduled_time"), F.desc("run_id")],
        k,
        "recency",
    )
    return latest_df.select(
        "run_id",
        "task_name",
        "recency",
        "state",
        "error_message",
        "scheduled_time",
        "completed_time",
    )
