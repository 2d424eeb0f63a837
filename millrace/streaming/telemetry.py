"""Streaming telemetry jobs: log ingestion and cost alerts."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.dates import to_epoch_hour, from_epoch_hour
from millrace.operators.joins import lookup_join
from millrace.operators.ranking import latest_per_key
from millrace.operators.reshape import union_by_name
from millrace.plans.telemetry.cost import (
    BASELINE_DAYS,
    SPIKE_MULTIPLIER,
    usage_readings,
    with_spike_flags,
)
from millrace.plans.telemetry.logs import filter_by_log_level
from millrace.sources.dated import DatePartitionedTable
from millrace.sources.raw import stream_raw
from millrace.sources.workspace import resolve_output_folder
from millrace.streaming.runner import AVAILABLE_NOW, Pace, run_batches, run_stream

HOURS_BETWEEN_CHECKS = 6

_CHECK_KEYS = ["warehouse_name", "check_no"]
_CHECK_SCHEMA = "warehouse_name string, check_no bigint, log_date date"
_READING_SCHEMA = f"record_id bigint, logged_at timestamp_ntz, credits_used decimal(18,6), {_CHECK_SCHEMA}"
_TOTAL_SCHEMA = f"rows bigint, credits decimal(28,6), {_CHECK_SCHEMA}"
_SPIKE_RESULT_SCHEMA = f"spike boolean, span_readings bigint, average_credits double, multiplier double, {_READING_SCHEMA}"


def stream_log_ingest(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    emit_level: str = "INFO",
    store_level: str = "INFO",
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append full records to a date-partitioned event table, dropping logs below either log level threshold."""
    folder = resolve_output_folder(spark, out_dir)
    records_df = stream_raw(spark, source, "telemetry_records", pace.files_per_batch)
    filtered_df = filter_by_log_level(records_df, emit_level, store_level).withColumn(
        "log_date", F.col("logged_at").cast("date")
    )
    table_path = f"{folder}/event_table"
    run_stream(
        filtered_df.writeStream.format("parquet")
        .partitionBy("log_date")
        .option("path", table_path),
        folder,
        "logs",
        pace,
    )
    output_columns = (
        "record_id",
        "logged_at",
        "log_date",
        "record_type",
        "severity",
        "resource_attributes",
        "record_value",
    )
    return (
        spark.read.schema(filtered_df.schema)
        .parquet(table_path)
        .select(*output_columns)
    )


def stream_cost_alerts(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    days: int = BASELINE_DAYS,
    multiplier: float = SPIKE_MULTIPLIER,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one alert per usage reading that is flagged as a spike at the next six-hourly check.

    Each check compares readings with the warehouse's mean over the preceding ``days`` days. A late reading changes
    that baseline, so it can raise, update or retract the alerts of every check whose window contains it.
    """
    folder = resolve_output_folder(spark, out_dir)
    monitor = _CostMonitor(spark, folder, days, multiplier)
    readings_df = usage_readings(
        stream_raw(spark, source, "telemetry_records", pace.files_per_batch)
    )
    run_batches(
        readings_df,
        lambda batch_df, _: monitor.add(batch_df),
        folder,
        "cost_alerts",
        pace,
    )
    return monitor.current_alerts()


class _CostMonitor:
    """Maintains date-partitioned tables of usage readings, totals per warehouse and check, and spike results.

    A batch reads only the partitions it affects; for on-time readings, that is their own date plus the totals in the
    preceding baseline window. Totals and spike results are versioned by the number of readings they were computed
    from, and the highest count wins. Replaying a batch after a restart therefore only appends redundant rows.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int, multiplier: float):
        self.readings = DatePartitionedTable(
            spark, f"{folder}/usage_readings", _READING_SCHEMA
        )
        self.totals = DatePartitionedTable(
            spark, f"{folder}/usage_totals", _TOTAL_SCHEMA
        )
        self.verdicts = DatePartitionedTable(
            spark, f"{folder}/live_cost_alerts", _SPIKE_RESULT_SCHEMA
        )
        self.days = days
        self.multiplier = multiplier

    def add(self, batch_df: DataFrame) -> None:
        """Ingest a batch of readings and re-evaluate every check whose baseline window it changes."""
        check_no = F.floor(to_epoch_hour("logged_at") / HOURS_BETWEEN_CHECKS) + 1
        batch_df = batch_df.withColumns(
            {"check_no": check_no, "log_date": F.col("logged_at").cast("date")}
        )
        batch_dates = {
            day for (day,) in batch_df.select("log_date").distinct().collect()
        }
        self.readings.append(batch_df)

        readings_by_check = (
            self.readings.read(batch_dates).distinct().groupBy(*_CHECK_KEYS, "log_date")
        )
        self.totals.append(
            readings_by_check.agg(
                F.count("*").alias("rows"), F.sum("credits_used").alias("credits")
            )
        )
        baselines_df = self._changed_spans(
            batch_df, _expand_dates(batch_dates, self.days, self.days)
        )
        self._judge(baselines_df, _expand_dates(batch_dates, 0, self.days))

    def current_alerts(self) -> DataFrame:
        """Return the active alerts, excluding those retracted because of late readings."""
        check_time = from_epoch_hour(F.col("check_no") * HOURS_BETWEEN_CHECKS).alias(
            "check_time"
        )
        active_alerts_df = latest_per_key(
            self.verdicts.read(), ["record_id"], "span_readings"
        ).filter("spike")
        return active_alerts_df.select(
            "record_id",
            "warehouse_name",
            "logged_at",
            check_time,
            "credits_used",
            "average_credits",
            "multiplier",
        )

    def _changed_spans(
        self, batch_df: DataFrame, partition_dates: set[date]
    ) -> DataFrame:
        """Return the rolling totals for each check whose baseline window contains a reading from the batch."""
        change_flags_df = batch_df.select(*_CHECK_KEYS, F.lit(True).alias("changed"))
        checks = union_by_name(
            [self.totals.read(partition_dates), change_flags_df]
        ).groupBy(_CHECK_KEYS)
        checks = checks.agg(
            F.max(F.struct("rows", "credits")).alias("total"),
            F.count("changed").alias("changes"),
        )
        lookback_checks = self.days * 24 // HOURS_BETWEEN_CHECKS - 1
        baseline_window = (
            Window.partitionBy("warehouse_name")
            .orderBy("check_no")
            .rangeBetween(-lookback_checks, 0)
        )
        baselines_df = checks.select(
            *_CHECK_KEYS,
            F.sum("total.credits")
            .over(baseline_window)
            .cast("decimal(30,6)")
            .alias("span_credits"),
            F.sum("total.rows").over(baseline_window).alias("span_readings"),
            F.sum("changes").over(baseline_window).alias("changes"),
        )
        return baselines_df.filter(F.col("changes") > 0)

    def _judge(self, baselines_df: DataFrame, affected_dates: set[date]) -> None:
        """Evaluate readings against these baselines and store results for current or previously flagged spikes."""
        candidates_df = lookup_join(
            self.readings.read(affected_dates), baselines_df, _CHECK_KEYS, "inner"
        )
        alerted_df = (
            self.verdicts.read(affected_dates)
            .select("record_id", F.lit(True).alias("alerted"))
            .distinct()
        )
        evaluated_df = lookup_join(
            with_spike_flags(candidates_df, self.multiplier), alerted_df, "record_id"
        )
        self.verdicts.append(evaluated_df.filter("spike OR alerted").distinct())


def _expand_dates(
    dates: Iterable[date], days_before: int, days_after: int
) -> set[date]:
    return {
        day + timedelta(days=offset)
        for day in dates
        for offset in range(-days_before, days_after + 1)
    }
