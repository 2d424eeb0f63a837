from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from millrace.defaults import AS_OF
from millrace.operators.changes import SafeDivision
from millrace.operators.validation import (
    Check,
    Field,
    RuleViolation,
    TableRules,
    accepted,
    validate_rows,
)
from millrace.plans.feed import changes, loads
from millrace.plans.feed.rules import CHECKED_ORDER_RULES, ORDER_RULES
from millrace.sources.literals import create_dataframe
from millrace.sources.stored import StoredTable
from tests.support import collect_sorted_rows, make_source


def order(feed_id, **overrides):
    defaults = {
        "order_id": str(feed_id),
        "customer_name": "Acme",
        "order_date": "2026-05-01",
        "total_amount": "10",
    }
    return {
        "feed_id": feed_id,
        "batch_id": 1,
        "received_at": AS_OF,
        "quantity": "2",
        **defaults,
        **overrides,
    }


def make_feed(spark, *rows):
    return make_source(spark, order_feed=rows)["order_feed"]


def stage_changes(spark, *rows):
    return accepted(
        validate_rows(
            make_feed(spark, *rows),
            ORDER_RULES.for_changes(["order_id"]),
            ["feed_id", "batch_id"],
        )
    )


@pytest.fixture
def table(spark, out_dir):
    return loads.open_feed_table(spark, out_dir, "orders", CHECKED_ORDER_RULES, AS_OF)


def test_invalid_row_is_logged_once_with_first_error(spark, table):
    table.insert(
        make_feed(
            spark,
            order(1, total_amount=None),
            order(2, order_id=None, customer_name="x" * 51, quantity="many"),
            order(3, order_id=None, status="x" * 21),
            order(4, customer_name=None, order_date=None, total_amount="-1"),
            order(5, total_amount="-1"),
        )
    )
    errors_df = table.errors.read()
    assert collect_sorted_rows(table.rows.read(), "feed_id", "order_date") == [
        (1, date(2026, 5, 1))
    ]
    assert collect_sorted_rows(errors_df, "feed_id", "error_code", "error_column") == [
        (2, "CAST", "quantity"),
        (3, "LENGTH", "status"),
        (4, "NOT_NULL", "customer_name"),
        (5, "CHECK", "total_amount"),
    ]
    error_row = errors_df.filter("feed_id = 2").first()
    assert (
        error_row.error_time,
        error_row.original_row["quantity"],
        error_row.original_row["order_id"],
    ) == (AS_OF, "many", None)


def test_missing_column_uses_default_value(spark):
    rules = TableRules(
        (Field("name", default="unused"), Field("sent", BooleanType(), default="false"))
    )
    assert collect_sorted_rows(
        accepted(
            validate_rows(create_dataframe(spark, [(None,)], "name string"), rules, [])
        )
    ) == [(None, False)]


def test_failed_strict_statements_leave_table_unchanged(spark, table):
    table.insert(make_feed(spark, order(1), order(2, quantity="0")), strict=True)
    rows_before = collect_sorted_rows(table.rows.read())
    with pytest.raises(RuleViolation, match="nonnegative_amount"):
        table.insert(
            make_feed(spark, order(3), order(4, total_amount="-1")), strict=True
        )
    with pytest.raises(RuleViolation, match="divides by zero"):
        table.update(
            F.lit(True),
            {"total_amount": SafeDivision(F.col("total_amount"), F.col("quantity"))},
            strict=True,
        )
    with pytest.raises(RuleViolation, match="customer_name is required"):
        table.merge(
            stage_changes(spark, order(5), order(6, customer_name=None)),
            ["order_id"],
            ["status"],
            strict=True,
        )
    assert collect_sorted_rows(table.rows.read()) == rows_before
    assert table.errors.read().isEmpty()


def test_failed_row_update_preserves_all_original_values(spark, table):
    table.insert(
        make_feed(
            spark,
            order(1, quantity="3"),
            order(2, quantity="-1"),
            order(3, quantity="9" * 9),
        )
    )
    table.update(
        F.lit(True),
        {
            "total_amount": F.col("total_amount") * F.col("quantity"),
            "status": F.lit("BILLED"),
        },
    )
    assert collect_sorted_rows(
        table.rows.read(), "feed_id", "total_amount", "status"
    ) == [
        (1, 30, "BILLED"),
        (2, 10, None),
        (3, 10, None),
    ]
    assert collect_sorted_rows(
        table.errors.read(), "feed_id", "error_code", "original_row.total_amount"
    ) == [
        (2, "CHECK", "10.00"),
        (3, "CAST", "10.00"),
    ]


def test_merge_upserts_valid_rows_and_logs_errors(spark, table):
    table.insert(make_feed(spark, order(1), order(2, order_id="1"), order(3), order(4)))
    staged_df = stage_changes(
        spark,
        order(11, order_id="1", customer_name=None, total_amount=None),
        order(13, order_id="3", total_amount="-5"),
        order(15),
        order(16, order_date=None),
    )
    for _ in range(2):
        table.merge(staged_df, ["order_id"], ["total_amount"])
        assert collect_sorted_rows(
            table.rows.read(), "feed_id", "customer_name", "total_amount"
        ) == [
            (1, "Acme", None),
            (2, "Acme", None),
            (3, "Acme", 10),
            (4, "Acme", 10),
            (15, "Acme", 10),
        ]
        assert collect_sorted_rows(table.errors.read(), "feed_id", "error_code") == [
            (3, "CHECK"),
            (16, "NOT_NULL"),
        ]


def test_merge_rejects_duplicate_source_keys(spark, table):
    table.insert(make_feed(spark, order(1)))
    with pytest.raises(RuleViolation, match="same key"):
        table.merge(
            stage_changes(spark, order(2, order_id="1"), order(3, order_id="01")),
            ["order_id"],
            ["status"],
        )


def test_check_constraints_are_added_and_dropped_by_name(spark):
    stock_df = create_dataframe(
        spark, [(1, 5), (None, 5), (7, 5)], "reorder_at int, capacity int"
    )
    rules = TableRules().add_check(Check("positive", "reorder_at > 0"), stock_df)
    with pytest.raises(RuleViolation, match="1 existing rows"):
        rules.add_check(Check("below_capacity", "reorder_at < capacity"), stock_df)
    with pytest.raises(ValueError, match="already"):
        rules.add_check(Check("positive", "capacity > 0"), stock_df)
    assert rules.drop_check("positive") == TableRules()
    with pytest.raises(ValueError, match="no check"):
        rules.drop_check("below_capacity")


def test_failed_batch_is_reported_and_loaded_after_correction(spark, out_dir):
    valid_rows = [order(1), order(2, batch_id=2)]
    loads.strict_batch_insert(
        spark,
        make_source(spark, order_feed=[*valid_rows, order(3, batch_id=2, quantity="")]),
        out_dir,
    )
    batch_status_df = StoredTable(spark, f"{out_dir}/strict_orders_batches").read()
    assert collect_sorted_rows(batch_status_df, "batch_id", "reason") == [
        (1, None),
        (2, "quantity cannot be read as bigint"),
    ]
    report_df = loads.strict_batch_insert(
        spark,
        make_source(spark, order_feed=[*valid_rows, order(3, batch_id=2)]),
        out_dir,
    )
    assert collect_sorted_rows(
        report_df, "batch_id", "landed_rows", "landed_amount"
    ) == [(1, 1, Decimal(10)), (2, 2, Decimal(20))]


def test_late_arriving_rows_of_loaded_batch_are_inserted(spark, table):
    table.insert_whole_batches(make_feed(spark, order(1)), "batch_id")
    table.insert_whole_batches(make_feed(spark, order(1), order(2)), "batch_id")
    assert collect_sorted_rows(table.rows.read(), "feed_id") == [(1,), (2,)]


def test_invalid_late_arriving_row_fails_as_separate_insert(spark, out_dir):
    loads.strict_batch_insert(spark, make_source(spark, order_feed=[order(1)]), out_dir)
    late_source = make_source(
        spark, order_feed=[order(1), order(2), order(3, quantity="many")]
    )
    assert collect_sorted_rows(
        loads.strict_batch_insert(spark, late_source, out_dir)
    ) == [
        (1, 1, 0, None, True, 1, Decimal(10)),
        (1, 2, 1, 3, False, 0, Decimal(0)),
    ]


def test_incremental_merge_stages_only_newer_changes(spark, out_dir):
    initial_rows = [order(10, order_id="1"), order(20, order_id="2")]
    changes.order_merge_upsert(
        spark, make_source(spark, order_feed=initial_rows), out_dir
    )
    stale_row = order(5, order_id="1", total_amount="5")
    newer_row = order(30, order_id="2", total_amount="30")
    merged_df = changes.order_merge_upsert(
        spark,
        make_source(spark, order_feed=[*initial_rows, stale_row, newer_row]),
        out_dir,
    )
    assert collect_sorted_rows(merged_df, "order_id", "total_amount", "action") == [
        (1, 10, "KEPT"),
        (2, 30, "UPDATED"),
    ]
    assert collect_sorted_rows(
        StoredTable(spark, f"{out_dir}/staged_order_changes").read(), "feed_id"
    ) == [(30,)]


def test_distinct_update_errors_for_same_row_are_each_logged_once(spark, table):
    table.insert(make_feed(spark, order(1)))
    for amount in (-1, 10**9, -1):
        table.update(F.lit(True), {"total_amount": F.lit(amount)})
    assert collect_sorted_rows(table.errors.read(), "error_code") == [
        ("CAST",),
        ("CHECK",),
    ]


def test_merge_job_is_idempotent(spark, messy_dir, out_dir):
    first_run_df = changes.order_merge_upsert(spark, messy_dir, out_dir)
    error_table = StoredTable(spark, f"{out_dir}/merged_orders_errors")
    logged_errors = collect_sorted_rows(error_table.read(), "feed_id", "statement")
    assert {statement for _, statement in logged_errors} == {"INSERT", "STAGE", "MERGE"}
    assert collect_sorted_rows(
        changes.order_merge_upsert(spark, messy_dir, out_dir).drop("action")
    ) == collect_sorted_rows(first_run_df.drop("action"))
    assert (
        collect_sorted_rows(error_table.read(), "feed_id", "statement") == logged_errors
    )
