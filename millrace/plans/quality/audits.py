"""Data quality rules for the raw tables, and the jobs that validate the data against them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import data_tests
from millrace.operators.data_tests import ColumnTest, accepted_values, not_null, unique
from millrace.operators.reshape import (
    explode_structs,
    prune_array_fields,
    union_with_label,
)
from millrace.operators.validation import Check, TableRules, count_check_violations
from millrace.sources import master_codes
from millrace.sources.raw import Source, read_raw
from millrace.sources.schemas import RAW_SCHEMAS

# Accepted values for sales order status and priority.
ORDER_STATUSES = ("completed", "shipped", "processing", "cancelled", "backordered")
ORDER_PRIORITIES = ("standard", "expedited", "rush")

SOURCE_TESTS = (
    not_null("order_lines", "order_id", name="line_order_present"),
    not_null("order_lines", "total_amount", name="line_amount_present"),
    unique("order_lines", "order_id", "item_number", name="line_grain"),
    unique(
        "daily_production",
        "plant_id",
        "line_name",
        "production_date",
        "shift_name",
        name="production_grain",
    ),
    unique("crm_accounts", "erp_link", name="link_unique"),
    accepted_values("sales_orders", "status", ORDER_STATUSES, name="status_accepted"),
    accepted_values(
        "sales_orders", "priority", ORDER_PRIORITIES, name="priority_accepted"
    ),
)

LINE_CHECKS = (
    Check("positive_price", "unit_price > 0"),
    Check("nonnegative_quantity", "quantity >= 0"),
    Check("quantity_limit", "quantity <= 100000"),
    Check("name_length", "length(product_name) >= 3"),
    Check("name_not_null", "product_name IS NOT NULL"),
)
ORDER_CHECKS = (
    Check("valid_status", f"status IN {ORDER_STATUSES}"),
    Check("ship_after_order", "order_date < requested_ship_date"),
)
PROPOSED_RULES = {
    "order_lines": TableRules(checks=LINE_CHECKS),
    "sales_orders": TableRules(checks=ORDER_CHECKS),
}


def source_schema_tests(
    spark: SparkSession, source: Source, tests: Sequence[ColumnTest] = SOURCE_TESTS
) -> DataFrame:
    """Run the not-null, uniqueness and accepted-values tests on the raw tables."""
    tables = {
        name: read_raw(spark, source, name) for name in {test.table for test in tests}
    }
    return data_tests.run_column_tests(tables, tests).select(
        "test_name", "failures", "failing_rows", "passed"
    )


def constraint_report(
    spark: SparkSession,
    source: Source,
    proposed: Mapping[str, TableRules] = PROPOSED_RULES,
) -> DataFrame:
    """Count the existing rows that violate each proposed check constraint, and report whether it can be added.

    ``TableRules.add_check`` accepts exactly the checks for which ``can_add`` is true; ``drop_check`` removes a check.
    """
    reports = {
        table: count_check_violations(read_raw(spark, source, table), rules.checks)
        for table, rules in proposed.items()
    }
    return union_with_label("table_name", **reports).select(
        "constraint_name",
        "table_name",
        "check_clause",
        "rows_checked",
        "violations",
        "unknown_rows",
        "can_add",
    )


def relationship_tests(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphaned foreign keys in the ERP and CRM tables. Null keys are ignored."""
    read_table = partial(read_raw, spark, source)
    lines = read_table("order_lines")
    orders = read_table("sales_orders")
    customers = read_table("erp_customers")
    accounts = read_table("crm_accounts")
    deals = read_table("crm_opportunities")
    codes = read_table("master_codes")
    return union_with_label(
        "relationship",
        line_order=data_tests.find_orphan_keys(lines, "order_id", orders, "order_id"),
        line_material=data_tests.find_orphan_keys(
            lines,
            "material_number",
            master_codes.filter_by_code_type(codes, "material"),
            "code",
        ),
        order_customer=data_tests.find_orphan_keys(
            orders, "customer_number", customers, "customer_number"
        ),
        account_customer=data_tests.find_orphan_keys(
            accounts, "erp_link", customers, "customer_number"
        ),
        opportunity_account=data_tests.find_orphan_keys(
            deals, "account_id", accounts, "account_id"
        ),
    )


def join_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report the join keys that cause fan-out in three error-prone joins, and how many extra rows each produces."""
    read_table = partial(read_raw, spark, source)
    lines = read_table("order_lines")
    orders = read_table("sales_orders")
    customers = read_table("erp_customers")
    accounts = read_table("crm_accounts")
    companies = master_codes.companies(read_table("master_codes"))
    shipments = explode_structs(
        prune_array_fields(orders, "shipments", "fulfillment_id"),
        "shipments",
        ["order_id"],
    )
    return union_with_label(
        "join_name",
        lines_to_shipments=data_tests.find_fanout_keys(
            lines, "order_id", shipments, "order_id"
        ),
        orders_to_accounts=data_tests.find_fanout_keys(
            orders, "customer_number", accounts, "erp_link"
        ),
        customers_to_companies=data_tests.find_fanout_keys(
            customers, "country_code", companies, "country_code"
        ),
    )


def row_count_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count of every raw table, as a first sanity check after a data load."""
    return data_tests.row_counts(
        {name: read_raw(spark, source, name) for name in RAW_SCHEMAS}
    )
