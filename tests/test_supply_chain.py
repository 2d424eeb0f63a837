import re
from datetime import date
from decimal import Decimal
from pathlib import Path

from millrace.defaults import AS_OF
from millrace.plans.supply_chain import csv_load, delays, orders, reports, sql
from millrace.sources.raw import read_raw
from millrace.sources.stored import StoredTable
from tests.support import (
    create_duckdb_views,
    get_executed_plan,
    collect_sorted_rows,
    make_source,
)


def test_csv_load_round_trips_exported_tables(spark, data_dir, out_dir):
    audit_by_table = {
        row.table_name: row
        for row in csv_load.supply_chain_csv_load(spark, data_dir, out_dir).collect()
    }
    for name, exported_df in csv_load.get_flat_tables(spark, data_dir).items():
        loaded_df = StoredTable(spark, f"{out_dir}/{name}").read()
        assert (loaded_df.dtypes, collect_sorted_rows(loaded_df)) == (
            exported_df.dtypes,
            collect_sorted_rows(exported_df),
        )
        file_sizes = [
            file.stat().st_size
            for file in Path(out_dir).glob(f"landing/*/{name}/*.csv")
        ]
        assert (audit_by_table[name].file_count, audit_by_table[name].file_bytes) == (
            len(file_sizes),
            sum(file_sizes),
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = {
        tuple(row[:2]): row[2:]
        for row in create_duckdb_views(data_dir)
        .sql(sql.EXACT_DISTINCT_METRICS)
        .fetchall()
    }
    estimated = {
        tuple(row[:2]): row[2:]
        for row in collect_sorted_rows(orders.approx_distinct_metrics(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for key, (line_count, *exact_counts) in exact.items():
        assert estimated[key][0] == line_count
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(estimated[key][1:], exact_counts)
        )


def test_report_renders_all_order_details(spark, out_dir):
    rush_order = {
        "order_id": 1,
        "customer_name": "Größe <&> Co",
        "sales_region": "North",
        "order_date": date(2026, 1, 2),
        "requested_ship_date": date(2026, 1, 9),
        "status": "backordered",
        "priority": "rush",
        "channel": "web",
        "sales_rep": "r.ep",
        "shipments": [
            {"carrier": "third"},
            {"fulfillment_id": 10, "carrier": "second"},
            {"fulfillment_id": 9, "carrier": "first"},
        ],
    }
    order_lines = [
        {"line_item_id": 1, "order_id": 1, "total_amount": Decimal("-1234.5")}
    ]
    source = make_source(
        spark,
        sales_orders=[rush_order, {"order_id": 2, "customer_name": ""}],
        order_lines=order_lines,
    )
    full_report, empty_report = (
        reports.order_reports(spark, source, out_dir).orderBy("order_id").collect()
    )

    header_values = [
        "Größe &lt;&amp;&gt; Co",
        "North",
        "2026-01-02",
        "2026-01-09",
        "backordered",
        "rush",
        "web",
        "r.ep",
    ]
    expected_fragments = [
        *header_values,
        full_report.line_rows,
        "-1,234.50",
        "first",
        "second",
        "third",
        "2026-06-30 12:00",
    ]
    assert re.search(".*".join(map(re.escape, expected_fragments)), full_report.html)
    assert (
        reports.NO_LINES_HTML in empty_report.html
        and reports.NO_SHIPMENTS_HTML in empty_report.html
    )
    exported_files = {
        file.name: file.read_text("utf-8")
        for file in Path(out_dir, "order_report_files").iterdir()
    }
    assert exported_files == {"ORDER_1_2026-06-30_12_00.html": full_report.html}


def test_large_order_renders_as_single_report(spark):
    order_lines = [
        {"line_item_id": -n, "order_id": 1, "product_name": f"p{n}", "total_amount": 1}
        for n in range(50_000)
    ]
    source = make_source(
        spark,
        sales_orders=[{"order_id": 1, "customer_name": "Acme"}],
        order_lines=order_lines,
    )
    [report] = reports.order_reports(spark, source, export_where=None).collect()
    assert (report.line_count, report.total_text) == (50_000, "50,000.00")
    assert re.findall("<td>p([0-9]+)", report.line_rows) == [
        str(n) for n in reversed(range(50_000))
    ]


def test_reports_scan_and_shuffle_each_table_once(spark, sample_dir):
    tables = (
        read_raw(spark, sample_dir, name) for name in ("sales_orders", "order_lines")
    )
    plan = get_executed_plan(reports.render_reports(*tables, AS_OF))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (2, 2)


def test_each_delay_is_matched_to_next_resolution(spark):
    def make_order(order_id, status, *notes):
        note_records = [
            {"note_type": note_type, "note_content": content}
            for note_type, content in notes
        ]
        return {"order_id": order_id, "status": status, "notes": note_records}

    weather_note = ("issue", "DELAY: weather at the hub")
    hub_note = ("escalation", "Hub delay")
    sales_orders = [
        make_order(
            1,
            "shipped",
            ("resolution", "refund"),
            weather_note,
            hub_note,
            ("resolution", "Fresh one, credit"),
            hub_note,
        ),
        make_order(
            2,
            "backordered",
            ("issue", "weather delay"),
            weather_note,
            ("resolution", "replacement"),
        ),
        make_order(
            3,
            None,
            ("update", "delay"),
            ("issue", None),
            ("issue", "delayed"),
            ("resolution", None),
        ),
    ]
    assert collect_sorted_rows(
        delays.delay_reasons_and_resolutions(
            spark, make_source(spark, sales_orders=sales_orders)
        )
    ) == [
        ("congestion", "replacement", 1, 1, 0, 0.5, "Hub delay", "Fresh one, credit"),
        ("congestion", "unresolved", 1, 1, 0, 0.5, "Hub delay", None),
        ("other", "other", 1, 1, 0, 1.0, "delayed", None),
        (
            "weather",
            "replacement",
            3,
            2,
            1,
            1.0,
            "DELAY: weather at the hub",
            "Fresh one, credit",
        ),
    ]
