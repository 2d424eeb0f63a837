from datetime import timedelta
from decimal import Decimal

import pytest

from millrace.defaults import AS_OF
from millrace.plans.telemetry import cost, logs, tasks
from tests.support import get_executed_plan, collect_sorted_rows, settings, make_source


def make_metering_readings(spark, *credits):
    """Build a source of daily metering readings for one warehouse, with credits given newest first."""
    records = [
        {
            "record_id": days_ago,
            "record_type": "METERING",
            "warehouse_name": "etl",
            "logged_at": AS_OF - timedelta(days=days_ago),
            "credits_used": Decimal(credits_used),
        }
        for days_ago, credits_used in enumerate(credits)
    ]
    return make_source(spark, telemetry_records=records)


def test_spike_threshold_is_exclusive(spark):
    assert cost.cost_spike_alerts(
        spark, make_metering_readings(spark, "0.2", "0.1", "0")
    ).isEmpty()
    assert (
        cost.cost_spike_alerts(
            spark, make_metering_readings(spark, "0.200001", "0.1", "0")
        ).count()
        == 1
    )


def test_lookback_window_and_multiplier_are_configurable(spark):
    alerts_df = cost.cost_spike_alerts(
        spark, make_metering_readings(spark, 3, 1, 50), days=1, multiplier=1.4
    )
    assert collect_sorted_rows(alerts_df, "record_id", "multiplier", "message") == [
        (0, 1.5, "Cost spike detected: 3.000000 credits at 2026-06-30 12:00:00")
    ]


def test_rerun_inserts_only_new_alerts_and_preserves_sent_flags(spark, out_dir):
    first_run_df = cost.cost_spike_alerts(
        spark, make_metering_readings(spark, 9, 1, 1, 1, 1), out_dir
    )
    cost.mark_alerts_sent(spark, out_dir, first_run_df.select("alert_id"))
    second_run_df = cost.cost_spike_alerts(
        spark,
        make_metering_readings(spark, 9, 1, 1, 1, 1, 9),
        out_dir,
        AS_OF + timedelta(hours=6),
    )
    assert collect_sorted_rows(
        second_run_df, "record_id", "alert_sent", "detected_at"
    ) == [
        (0, True, AS_OF),
        (5, False, AS_OF + timedelta(hours=6)),
    ]


def test_unknown_log_level_raises_value_error(spark):
    with pytest.raises(ValueError, match="LOUD"):
        logs.filter_by_log_level(
            make_metering_readings(spark)["telemetry_records"], "INFO", "LOUD"
        )


def test_log_search_pushes_down_filters_and_prunes_columns(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        plan = get_executed_plan(logs.log_search(spark, sample_dir))
    pushed_filters, read_schema = plan.split("PushedFilters")[1].split("ReadSchema")
    assert (
        "GreaterThan(logged_at" in pushed_filters
        and "StringContains(record_value" in pushed_filters
    )
    assert "credits_used" not in read_schema and "ingested_at" not in read_schema


def test_history_jobs_filter_by_name_and_start_time(spark):
    entries = [(0, "etl", 0), (1, "etl", 2), (2, "etl", 3), (3, "etl2", 1)]
    records = [
        {
            "record_id": entry_id + id_offset,
            "record_type": record_type,
            "logged_at": AS_OF - timedelta(hours=hours_ago),
            "service_type": name,
            "resource_attributes": f'{{"service.name": "{name}"}}',
        }
        for entry_id, name, hours_ago in entries
        for record_type, id_offset in (("EVENT", 0), ("METERING", 10))
    ]
    runs = [
        {
            "run_id": entry_id,
            "task_name": name,
            "scheduled_time": AS_OF - timedelta(hours=hours_ago),
        }
        for entry_id, name, hours_ago in entries
    ]
    source = make_source(spark, telemetry_records=records, task_runs=runs)
    since = AS_OF - timedelta(hours=2)
    states_df = logs.recent_service_states(
        spark, source, service_name="etl", since=since
    )
    assert collect_sorted_rows(states_df, "record_id", "recency") == [(0, 1), (1, 2)]
    readings_df = cost.recent_metering(spark, source, service_type="etl", since=since)
    assert collect_sorted_rows(readings_df, "record_id", "recency") == [
        (10, 1),
        (11, 2),
    ]
    assert collect_sorted_rows(
        tasks.task_run_history(spark, source, since, "etl"), "run_id", "recency"
    ) == [(0, 1), (1, 2)]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (tasks.task_run_history, "task_name"),
        (cost.recent_metering, "service_type"),
        (logs.recent_service_states, "service_name"),
    ],
)
def test_history_filters_are_pushed_down(spark, sample_dir, job, name):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": 2000,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        pushed_filters = get_executed_plan(
            job(spark, sample_dir, since=AS_OF, **{name: "etl"})
        ).split("PushedFilters")[1]
    assert "GreaterThanOrEqual(" in pushed_filters and ",etl)" in pushed_filters
