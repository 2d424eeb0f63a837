"""Log and lifecycle event queries on the event table. Record-level results are deduplicated."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.defaults import AS_OF
from millrace.functions.dates import is_on_or_after, timestamp_ntz_literal
from millrace.functions.json_values import (
    json_members,
    json_number,
    json_string,
    may_contain_any,
)
from millrace.functions.numbers import coalesce_zero, percent, sum_where
from millrace.functions.text import decode
from millrace.operators.ranking import top_per_group
from millrace.operators.reshape import parse_json_objects
from millrace.sources.raw import Source, read_raw

NOTEBOOK = "NOTEBOOK"

# Log levels in ascending order of severity; each tuple holds the aliases of one level.
LOG_LEVELS = (
    ("TRACE",),
    ("DEBUG",),
    ("INFO",),
    ("WARN", "WARNING"),
    ("ERROR",),
    ("CRITICAL", "FATAL"),
)
OFF = "OFF"
ERROR_AND_WARNING_LEVELS = ("ERROR", "WARN", "WARNING")


def with_severity(records_df: DataFrame) -> DataFrame:
    """Add a ``severity`` column with each record's raw severity text, or null if it is missing."""
    parsed_df = parse_json_objects(records_df, _record="record_attributes")
    return parsed_df.withColumn(
        "severity", json_string("_record", "severity_text")
    ).drop("_record")


def with_resource_attributes(records_df: DataFrame) -> DataFrame:
    """Add ``service_name``, ``container_name`` and ``executable_type`` columns from the resource attributes."""
    attribute_keys = {
        "service_name": "service.name",
        "container_name": "service.container.name",
        "executable_type": "executable.type",
    }
    parsed_df = parse_json_objects(records_df, _resource="resource_attributes")
    return parsed_df.withColumns(
        {name: json_string("_resource", key) for name, key in attribute_keys.items()}
    ).drop("_resource")


def get_latest_per_key(records_df: DataFrame, key: str, k: int) -> DataFrame:
    """Return the latest ``k`` distinct records per key, ranked in a ``recency`` column."""
    return top_per_group(
        records_df.distinct(),
        [key],
        [F.desc("logged_at"), F.desc("record_id")],
        k,
        "recency",
    )


def filter_by_log_level(
    records_df: DataFrame, emit_level: str, store_level: str
) -> DataFrame:
    """Keep log records whose severity is a known level at or above both thresholds, and all non-log records."""
    meets_threshold = _severity_at_least(
        max(_level_rank(emit_level), _level_rank(store_level))
    )
    return with_severity(records_df).filter(
        (F.col("record_type") != "LOG") | meets_threshold
    )


def recent_logs_and_events(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    minutes: int = 60,
    executable_type: str = NOTEBOOK,
    logs: int = 100,
    events: int = 20,
) -> DataFrame:
    """Return the latest logs and container lifecycle events for an executable type in the last ``minutes`` minutes."""
    limits = {"LOG": logs, "EVENT": events}
    detail_cols = ("logged_at", "severity", "message", "service_name", "container_name")
    records_df = _get_recent_records(
        spark, source, as_of, minutes, executable_type
    ).filter(F.col("record_type").isin(*limits))
    latest_df = get_latest_per_key(
        records_df.select("record_id", "record_type", *detail_cols),
        "record_type",
        max(logs, events),
    )
    latest_df = latest_df.filter(F.col("recency") <= decode("record_type", limits))
    return latest_df.select("record_id", "record_type", "recency", *detail_cols)


def log_search(
    spark: SparkSession,
    source: Source,
    marker: str = "[AUDIT]",
    as_of: datetime = AS_OF,
    minutes: int = 60,
    executable_type: str = NOTEBOOK,
) -> DataFrame:
    """Return records of any type from the last ``minutes`` minutes whose message contains the literal ``marker``."""
    records_df = _get_recent_records(
        spark, source, as_of, minutes, executable_type
    ).filter(F.col("message").contains(marker))
    return records_df.select(
        "record_id", "logged_at", "record_type", "severity", "message"
    ).distinct()


def service_errors(spark: SparkSession, source: Source, k: int = 20) -> DataFrame:
    """Return the latest ``k`` errors and warnings per service."""
    records_df = read_raw(spark, source, "telemetry_records").filter(
        may_contain_any("record_attributes", *ERROR_AND_WARNING_LEVELS)
    )
    errors_df = (
        with_resource_attributes(
            with_severity(records_df).filter(
                F.col("severity").isin(*ERROR_AND_WARNING_LEVELS)
            )
        )
        .filter(F.isnotnull("service_name"))
        .select(
            "record_id",
            "service_name",
            "logged_at",
            "severity",
            F.col("record_value").alias("message"),
        )
    )
    latest_df = get_latest_per_key(errors_df, "service_name", k)
    return latest_df.select(
        "record_id", "service_name", "recency", "logged_at", "severity", "message"
    )


def recent_service_states(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    k: int = 5,
    service_name: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Return the latest ``k`` lifecycle states per service.

    Optionally filter to a single ``service_name`` and to events logged at or after ``since``.
    """
    is_past_event = (F.col("record_type") == "EVENT") & (
        F.col("logged_at") <= timestamp_ntz_literal(as_of)
    )
    events_df = read_raw(spark, source, "telemetry_records").filter(
        is_past_event & is_on_or_after("logged_at", since)
    )
    service_filter = F.isnotnull("service_name")
    if service_name is not None:
        events_df = events_df.filter(
            may_contain_any("resource_attributes", service_name)
        )
        service_filter = F.col("service_name") == service_name
    states_df = (
        with_resource_attributes(events_df)
        .filter(service_filter)
        .select(
            "record_id",
            "service_name",
            "container_name",
            "logged_at",
            F.col("record_value").alias("state"),
        )
    )
    return get_latest_per_key(states_df, "service_name", k)


def structured_log_metrics(
    spark: SparkSession, source: Source, executable_type: str = NOTEBOOK
) -> DataFrame:
    """Extract event names and model metrics from log messages that are JSON objects, skipping plain text."""
    logs_df = read_raw(spark, source, "telemetry_records").filter(
        F.col("record_type") == "LOG"
    )
    structured_df = parse_json_objects(logs_df, message="record_value").filter(
        F.isnotnull("message")
    )
    return (
        _filter_by_executable_type(structured_df, executable_type)
        .select(
            "record_id",
            "logged_at",
            json_string("message", "event").alias("event_name"),
            json_number("message", "metrics", "mse").alias("mse"),
            json_number("message", "metrics", "r2").alias("r2"),
            F.array_size(F.map_keys(json_members("message", "metrics"))).alias(
                "metric_count"
            ),
        )
        .distinct()
    )


def log_level_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count and message bytes that would be ingested at each log level threshold, to compare costs."""
    logs_df = with_severity(
        read_raw(spark, source, "telemetry_records").filter(
            F.col("record_type") == "LOG"
        )
    )
    volumes_df = logs_df.groupBy("severity").agg(
        F.count("*").alias("rows"), F.sum(F.octet_length("record_value")).alias("bytes")
    )
    level_stats = [
        F.struct(
            F.lit(aliases[0]).alias("level"),
            coalesce_zero(sum_where(_severity_at_least(rank), "rows")).alias(
                "kept_rows"
            ),
            coalesce_zero(sum_where(_severity_at_least(rank), "bytes")).alias(
                "kept_bytes"
            ),
            percent(
                coalesce_zero(sum_where(_severity_at_least(rank), "rows")),
                F.sum("rows"),
            ).alias("kept_pct"),
        )
        for rank, aliases in enumerate(LOG_LEVELS)
    ]
    return volumes_df.agg(F.array(*level_stats).alias("settings")).select(
        F.inline("settings")
    )


def _get_recent_records(
    spark: SparkSession,
    source: Source,
    as_of: datetime,
    minutes: int,
    executable_type: str,
) -> DataFrame:
    logged_at = F.col("logged_at")
    in_window = (
        logged_at > timestamp_ntz_literal(as_of - timedelta(minutes=minutes))
    ) & (logged_at <= timestamp_ntz_literal(as_of))
    records_df = _filter_by_executable_type(
        read_raw(spark, source, "telemetry_records").filter(in_window), executable_type
    )
    return with_severity(records_df).withColumnRenamed("record_value", "message")


def _filter_by_executable_type(
    records_df: DataFrame, executable_type: str
) -> DataFrame:
    candidates_df = records_df.filter(
        may_contain_any("resource_attributes", executable_type)
    )
    return with_resource_attributes(candidates_df).filter(
        F.col("executable_type") == executable_type
    )


def _severity_at_least(rank: int) -> Column:
    """Check whether ``severity`` is a known level at or above ``rank``, ignoring ASCII case."""
    pattern = "|".join(alias for aliases in LOG_LEVELS[rank:] for alias in aliases)
    return (
        F.col("severity").rlike(rf"(?i)\A(?:{pattern})\z") if pattern else F.lit(False)
    )


def _level_rank(level: str) -> int:
    for rank, aliases in enumerate((*LOG_LEVELS, (OFF,))):
        if level.upper() in aliases:
            return rank
    raise ValueError(f"Unknown log level {level!r}")
