"""Production issue reports: open issue aging and per-line issue logs."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.defaults import AS_OF
from millrace.functions.dates import count_hour_boundaries, timestamp_ntz_literal
from millrace.functions.text import decode
from millrace.operators.ranking import add_row_numbers
from millrace.plans.manufacturing.tables import explode_issues
from millrace.sources.raw import Source, read_raw

SEVERITY_ORDER = {"High": 1, "Medium": 2, "Low": 3}

_ISSUE_COLUMNS = (
    "wo_id",
    "issue_no",
    "plant_id",
    "production_line",
    "issue_id",
    "issue_type",
)


def open_issue_aging(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each plant's open issues with their age in clock hours, ranked by severity and then oldest first."""
    issues_df = explode_issues(read_raw(spark, source, "work_orders")).filter(
        F.col("status") == "Open"
    )
    hours_open = count_hour_boundaries("created_at", timestamp_ntz_literal(as_of))
    issues_df = issues_df.select(
        *_ISSUE_COLUMNS,
        "severity",
        "description",
        hours_open.alias("hours_open"),
        "created_at",
    )
    severity_rank = decode("severity", SEVERITY_ORDER, len(SEVERITY_ORDER) + 1)
    order_by = [severity_rank, F.asc_nulls_last("created_at"), "wo_id", "issue_no"]
    return add_row_numbers(issues_df, ["plant_id"], order_by, "queue_position").drop(
        "created_at"
    )


def line_issue_log(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Return each production line's issues since the start of the day ``days`` days ago, numbered newest first."""
    start_time = datetime.combine(as_of.date() - timedelta(days=days), time.min)
    issues_df = (
        explode_issues(read_raw(spark, source, "work_orders"))
        .filter(
            F.col("created_at").between(
                timestamp_ntz_literal(start_time), timestamp_ntz_literal(as_of)
            )
        )
        .select(*_ISSUE_COLUMNS, "description", "severity", "status", "created_at")
    )
    order_by = [F.desc("created_at"), "wo_id", "issue_no"]
    return add_row_numbers(
        issues_df, ["plant_id", "production_line"], order_by, "log_position"
    )
