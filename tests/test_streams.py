import random
import threading
import time
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from millrace.catalog import JOBS
from millrace.sources.literals import create_dataframe
from millrace.sources.stored import StoredTable
from millrace.streaming import telemetry, tickets
from millrace.streaming.runner import Pace
from tests.expected import get_reference_sql
from tests.messy_tables import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    create_duckdb_views,
    collect_sorted_rows,
    write_tables,
)

NOON = datetime(2026, 6, 1, 12)

STREAMED_TABLES = {
    "stream_ticket_routing": "support_tickets",
    "stream_index_refresh": "support_tickets",
    "stream_log_ingest": "telemetry_records",
    "stream_cost_alerts": "telemetry_records",
    "stream_order_merge": "order_feed",
}


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_stream_matches_batch_with_out_of_order_data_and_restarts(
    spark, tmp_path, out_dir, name, table
):
    rows = generate_messy_tables(seed=2)[table]
    random.Random(0).shuffle(rows)
    batches = [rows[start::5] for start in range(5)]
    for new_batches in (batches[:2], batches[2:], []):
        for batch in new_batches:
            source = write_tables(tmp_path / "raw", {table: batch})
        result = JOBS[name](spark, source, out_dir, pace=Pace(files_per_batch=1))
        assert_matches_sql(result, create_duckdb_views(source), get_reference_sql(name))


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_stream_starts_on_empty_source_directory(spark, tmp_path, out_dir, name, table):
    with pytest.raises(FileNotFoundError, match=table):
        JOBS[name](spark, str(tmp_path / "raw"), out_dir)
    (tmp_path / "raw" / f"{table}.parquet").mkdir(parents=True)
    empty_df = JOBS[name](spark, str(tmp_path / "raw"), out_dir)
    assert empty_df.isEmpty()
    source = write_tables(
        tmp_path / "raw", {table: generate_messy_tables(seed=3)[table]}
    )
    result = JOBS[name](spark, source, out_dir)
    assert result.dtypes == empty_df.dtypes
    assert_matches_sql(result, create_duckdb_views(source), get_reference_sql(name))


@pytest.mark.parametrize(
    "name", ["stream_ticket_routing", "stream_index_refresh", "stream_order_merge"]
)
def test_micro_batch_does_not_read_sink_and_recovers_from_failure_after_write(
    spark, tmp_path, out_dir, monkeypatch, name
):
    table = STREAMED_TABLES[name]
    original_append = StoredTable.append
    original_read = StoredTable.read
    rows = generate_messy_tables(seed=4)[table]

    def append_then_fail(*args):
        original_append(*args)
        raise RuntimeError("stopped on purpose")

    def read_asserting_no_active_streams(stored_table):
        assert not spark.streams.active
        return original_read(stored_table)

    monkeypatch.setattr(StoredTable, "read", read_asserting_no_active_streams)
    with monkeypatch.context() as failure_patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        failure_patch.setattr(StoredTable, "append", append_then_fail)
        JOBS[name](spark, write_tables(tmp_path / "raw", {table: rows[::2]}), out_dir)
    source = write_tables(tmp_path / "raw", {table: rows[1::2]})
    assert_matches_sql(
        JOBS[name](spark, source, out_dir),
        create_duckdb_views(source),
        get_reference_sql(name),
    )


def test_late_readings_retract_and_raise_alerts(spark, tmp_path, out_dir):
    def ingest_readings(*readings):
        records = [
            {
                "record_id": record_id,
                "record_type": "METERING",
                "warehouse_name": "etl",
                "logged_at": NOON - timedelta(days=days_ago),
                "credits_used": Decimal(credits),
            }
            for record_id, days_ago, credits in readings
        ]
        source = write_tables(tmp_path / "raw", {"telemetry_records": records})
        return collect_sorted_rows(
            telemetry.stream_cost_alerts(spark, source, out_dir),
            "record_id",
            "average_credits",
        )

    assert ingest_readings((1, 2, 1), (2, 1, 1), (3, 0, 10)) == [(3, 4.0)]
    assert ingest_readings((4, 29, 8)) == []
    assert ingest_readings((5, 28, 0), (4, 29, 8)) == [(3, 4.0)]
    assert ingest_readings((6, 30, 8)) == [(3, 4.0)]


@pytest.mark.parametrize(
    ("emit", "store", "kept"),
    [
        ("debug", "WARNING", [0, 3, 4, 5]),
        ("ERROR", "TRACE", [0, 5]),
        ("OFF", "TRACE", [0]),
    ],
)
def test_log_ingest_filters_by_emit_and_store_levels(
    spark, tmp_path, out_dir, emit, store, kept
):
    records = [
        {
            "record_id": record_id,
            "logged_at": NOON,
            "record_type": "LOG" if record_id else "EVENT",
            "record_attributes": f'{{"severity_text": "{severity}"}}',
        }
        for record_id, severity in enumerate(
            ["DEBUG", "INFO", "LOUD", "warn", "WARNING", "FATAL"]
        )
    ]
    source = write_tables(tmp_path / "raw", {"telemetry_records": records})
    assert collect_sorted_rows(
        telemetry.stream_log_ingest(spark, source, out_dir, emit, store), "record_id"
    ) == [(n,) for n in kept]
    assert Path(out_dir, "event_table", "log_date=2026-06-01").is_dir()


def test_index_refresh_replaces_entries_only_for_updated_tickets(
    spark, tmp_path, out_dir
):
    def ingest_tickets(*versions):
        rows = [
            {
                "ticket_id": ticket_id,
                "received_at": NOON + timedelta(hours=hour),
                "ticket_text": text,
            }
            for ticket_id, hour, text in versions
        ]
        source = write_tables(tmp_path / "raw", {"support_tickets": rows})
        return collect_sorted_rows(
            tickets.stream_index_refresh(spark, source, out_dir), "ticket_id", "term"
        )

    ingest_tickets(("a", 1, "old glue"), ("b", 1, "glue"), ("c", 1, "glue tape"))
    assert ingest_tickets(("a", 2, "new"), ("b", 3, None)) == [
        ("a", "new"),
        ("c", "glue"),
        ("c", "tape"),
    ]
    last_write_dir = StoredTable(spark, f"{out_dir}/ticket_index").live_folders()[-1]
    assert collect_sorted_rows(
        spark.read.parquet(last_write_dir), "ticket_id", "term"
    ) == [("a", None), ("a", "new"), ("b", None)]

    assert ingest_tickets(("b", 2, "glue again")) == [
        ("a", "new"),
        ("c", "glue"),
        ("c", "tape"),
    ]
    matches_df = tickets.ticket_index(spark, out_dir).search(
        create_dataframe(spark, [("glue",)], "query_text string"), 5
    )
    assert collect_sorted_rows(matches_df, "ticket_id") == [("c",)]


def test_stream_with_processing_time_trigger_runs_until_stopped(
    spark, tmp_path, out_dir
):
    def write_ticket(ticket_id):
        return write_tables(
            tmp_path / "raw",
            {"support_tickets": [{"ticket_id": ticket_id, "received_at": NOON}]},
        )

    def wait_for_row_count(expected_count):
        deadline = time.monotonic() + 60
        while not (
            routed_table.exists() and routed_table.read().count() == expected_count
        ):
            assert stream_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.2)

    routed_table = StoredTable(spark, f"{out_dir}/routed_tickets")
    job_args = (spark, write_ticket("first"), out_dir)
    stream_thread = threading.Thread(
        target=tickets.stream_ticket_routing,
        args=job_args,
        kwargs={"pace": Pace("1 second")},
    )
    stream_thread.start()
    try:
        wait_for_row_count(1)
        write_ticket("second")
        wait_for_row_count(2)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        stream_thread.join(60)
    assert not stream_thread.is_alive()
