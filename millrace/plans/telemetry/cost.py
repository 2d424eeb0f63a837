"""Compute cost monitoring: metering readings and cost spike alerts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.defaults import AS_OF
from millrace.functions.dates import (
    is_on_or_after,
    timestamp_ntz_literal,
    format_timestamp,
)
from millrace.functions.numbers import exact, ratio
from millrace.operators.joins import lookup_join
from millrace.plans.telemetry.logs import get_latest_per_key
from millrace.sources.raw import Source, read_raw
from millrace.sources.stored import StoredTable
from millrace.sources.workspace import resolve_output_folder

# A reading is a spike if it exceeds SPIKE_MULTIPLIER times its warehouse's mean over the last BASELINE_DAYS days.
SPIKE_MULTIPLIER = 2.0
BASELINE_DAYS = 30


def usage_readings(records_df: DataFrame) -> DataFrame:
    """Return metering records with non-null ``warehouse_name`` and ``credits_used``. Duplicates are not removed."""
    metering_df = records_df.filter(F.col("record_type") == "METERING").dropna(
        subset=["warehouse_name", "credits_used"]
    )
    return metering_df.select(
        "record_id", "warehouse_name", "logged_at", "credits_used"
    )


def with_spike_flags(readings_df: DataFrame, multiplier: float) -> DataFrame:
    """Add the baseline mean, each reading's ratio to it, and a ``spike`` flag for ratios strictly above ``multiplier``.

    Expects the baseline sum and count in ``span_credits`` and ``span_readings``. The comparison cross-multiplies
    instead of dividing to avoid rounding errors.
    """
    credits_used = F.col("credits_used")
    avg_credits = ratio("span_credits", "span_readings")
    is_spike = credits_used * F.col("span_readings") > F.col("span_credits") * exact(
        multiplier
    )
    return readings_df.withColumns(
        {
            "average_credits": avg_credits,
            "multiplier": ratio(credits_used, avg_credits),
            "spike": is_spike,
        }
    )


def cost_spike_alerts(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = BASELINE_DAYS,
    multiplier: float = SPIKE_MULTIPLIER,
) -> DataFrame:
    """Insert an unsent alert for each new spike in the last ``days`` days and return the alerts table.

    The baseline mean includes the spike itself. Existing alerts are never updated, so their sent flags are preserved.
    """
    in_window = F.col("logged_at").between(
        timestamp_ntz_literal(as_of - timedelta(days=days)),
        timestamp_ntz_literal(as_of),
    )
    readings_df = usage_readings(
        read_raw(spark, source, "telemetry_records").filter(in_window)
    ).distinct()
    baselines_df = readings_df.groupBy("warehouse_name").agg(
        F.sum("credits_used").alias("span_credits"), F.count("*").alias("span_readings")
    )
    credits_str = F.col("credits_used").cast("string")
    alerts_df = (
        with_spike_flags(
            lookup_join(readings_df, baselines_df, "warehouse_name", "inner"),
            multiplier,
        )
        .filter("spike")
        .select(
            "record_id",
            F.concat(F.lit("cost-spike-"), F.col("record_id").cast("string")).alias(
                "alert_id"
            ),
            "warehouse_name",
            "logged_at",
            "credits_used",
            "average_credits",
            "multiplier",
            F.format_string(
                "Cost spike detected: %s credits at %s",
                credits_str,
                format_timestamp("logged_at"),
            ).alias("message"),
            timestamp_ntz_literal(as_of).alias("detected_at"),
            F.lit(False).alias("alert_sent"),
        )
    )
    table = _alerts_table(spark, resolve_output_folder(spark, out_dir))
    table.append_missing(alerts_df, ["alert_id"])
    return table.read()


def mark_alerts_sent(
    spark: SparkSession, out_dir: str, delivered_df: DataFrame
) -> None:
    """Set ``alert_sent`` on the stored alerts whose ``alert_id`` appears in ``delivered_df``."""
    table = _alerts_table(spark, out_dir)
    joined_df = lookup_join(
        table.read(),
        delivered_df.select("alert_id", F.lit(True).alias("sent")).distinct(),
        "alert_id",
    )
    table.replace(
        joined_df.withColumn("alert_sent", F.coalesce("sent", "alert_sent")).drop(
            "sent"
        )
    )


def recent_metering(
    spark: SparkSession,
    source: Source,
    k: int = 20,
    service_type: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Return the latest ``k`` hourly usage readings per service type.

    Optionally filter to a single ``service_type`` and to readings logged at or after ``since``.
    """
    condition = (F.col("record_type") == "METERING") & is_on_or_after(
        "logged_at", since
    )
    if service_type is not None:
        condition &= F.col("service_type") == service_type
    metering_df = read_raw(spark, source, "telemetry_records").filter(condition)
    metering_df = metering_df.select(
        "record_id", "service_type", "logged_at", "warehouse_name", "credits_used"
    )
    return get_latest_per_key(metering_df, "service_type", k).select(
        "record_id",
        "service_type",
        "recency",
        F.col("logged_at").alias("start_time"),
        F.expr("logged_at + INTERVAL 1 HOUR").alias("end_time"),
        "warehouse_name",
        "credits_used",
    )


def _alerts_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/cost_alerts")
