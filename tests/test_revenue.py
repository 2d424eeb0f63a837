from datetime import date, datetime
from decimal import Decimal

import pytest

from millrace.plans.revenue import (
    accounts,
    build,
    fulfillment,
    health,
    onboarding,
    reconciliation,
    sql,
)
from millrace.sources.stored import StoredTable
from tests.support import (
    assert_matches_sql,
    create_duckdb_views,
    collect_sorted_rows,
    make_source,
)


@pytest.fixture(scope="module")
def books(spark):
    """Return ERP and CRM source tables in which each customer is named after its reconciliation scenario."""
    erp_rows = [
        ("close", 1, "USD", 100),
        ("foreign", 1, "USD", 100),
        ("foreign", 1, "EUR", 50),
        ("late", 3, "USD", 100),
        ("lonely", 2, "USD", 70),
        ("odd", 2, "USD", 100),
    ]
    crm_rows = [
        ("close", 1, "110.04"),
        ("foreign", 1, "100"),
        ("late", 4, "100"),
        ("odd", 2, "110.05"),
    ]
    return make_source(
        spark,
        sales_orders=[
            {
                "order_id": order_id,
                "customer_number": name,
                "order_date": date(2026, month, 5),
                "currency": currency,
            }
            for order_id, (name, month, currency, _) in enumerate(erp_rows)
        ],
        order_lines=[
            {
                "line_item_id": order_id,
                "order_id": order_id,
                "quantity": Decimal(1),
                "unit_price": Decimal(row[-1]),
            }
            for order_id, row in enumerate(erp_rows)
        ],
        crm_accounts=[
            {"account_id": name, "erp_link": name} for name, _, _ in crm_rows
        ],
        crm_opportunities=[
            {
                "account_id": name,
                "stage_name": "Closed Won",
                "close_date": date(2026, month, 9),
                "amount": Decimal(amount),
            }
            for name, month, amount in crm_rows
        ],
    )


def test_classifies_each_variance_cause(spark, books):
    assert collect_sorted_rows(
        reconciliation.variance_causes(spark, books), "customer_number", "cause"
    ) == [
        ("foreign", "CURRENCY"),
        ("late", "TIMING"),
        ("lonely", "MISSING_DATA"),
        ("odd", "UNEXPLAINED"),
    ]


def test_crm_revenue_is_not_double_counted_across_currencies(spark, books):
    summary = reconciliation.reconciliation_summary(spark, books).first()
    assert (summary.flagged_customers, summary.unreconciled_amount) == (
        4,
        50 + 100 + 70 + Decimal("10.05"),
    )


def test_reconciliation_is_sorted_by_variance_descending(spark, books):
    report = reconciliation.revenue_reconciliation(spark, books).collect()
    assert [row.customer_number for row in report] == [
        "late",
        "lonely",
        "foreign",
        "odd",
        "close",
        "foreign",
    ]


def test_reconciliation_period_threshold_and_customer_are_configurable(spark, books):
    report = reconciliation.revenue_reconciliation(
        spark, books, date(2026, 3, 1), date(2026, 4, 30), 100, "late"
    )
    assert collect_sorted_rows(report, "revenue_month", "variance_pct", "flagged") == [
        (date(2026, 3, 1), 100, False),
        (date(2026, 4, 1), 100, False),
    ]


def test_onboarding_thresholds_are_configurable(spark):
    account = {
        "account_id": "a",
        "annual_revenue": Decimal(500),
        "created_date": date(2026, 6, 1),
    }
    source = make_source(spark, crm_accounts=[account])
    assert onboarding.onboarding_check(spark, source).first().status == "UNLINKED_OK"
    for overrides in (
        {"large_revenue": 499},
        {"stale_days": 28},
        {"as_of": datetime(2026, 12, 1)},
    ):
        assert (
            onboarding.onboarding_check(spark, source, **overrides).first().status
            == "UNLINKED_INVESTIGATE"
        )


def test_onboarding_is_sorted_by_urgency_and_value(spark, sample_dir):
    sort_keys = [
        (row.urgency, -row.won_amount)
        for row in onboarding.onboarding_check(spark, sample_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_medallion_build_creates_tables_and_views(spark, messy_dir, out_dir):
    build.medallion_build(spark, messy_dir, out_dir)
    connection = create_duckdb_views(messy_dir)
    for name in ("customer_master", "order_lines_enriched", "opportunity_enriched"):
        assert_matches_sql(
            StoredTable(spark, f"{out_dir}/{name}").read(),
            connection,
            getattr(sql, name.upper()),
        )
    for name in ("customer_360", "revenue_summary"):
        assert all(out_dir in file for file in spark.table(name).inputFiles())
        assert_matches_sql(spark.table(name), connection, getattr(sql, name.upper()))


def test_health_check_warns_and_writes_detail_tables(spark, out_dir):
    source = make_source(spark, crm_accounts=[{"account_id": "a", "erp_link": ""}])
    assert (
        health.cross_system_health_check(spark, source, out_dir).first().verdict
        == "WARN"
    )
    assert collect_sorted_rows(
        StoredTable(spark, f"{out_dir}/unlinked_accounts").read(), "account_id"
    ) == [("a",)]
    assert StoredTable(spark, f"{out_dir}/compared_accounts").read().isEmpty()


def test_contact_lookup_is_safe_from_sql_injection(spark):
    # Synthetic email addresses.
    contacts = [{"email": "o'neil@shop.example"}, {"email": "other@shop.example"}]
    source = make_source(
        spark, crm_accounts=[{"account_id": "a", "contacts": contacts}]
    )
    assert collect_sorted_rows(
        accounts.contact_lookup(spark, source, "o'neil@shop.example"), "contact_no"
    ) == [(1,)]
    for email in ("x' OR '1' = '1", "%"):
        assert accounts.contact_lookup(spark, source, email).isEmpty()
    assert collect_sorted_rows(
        spark.sql("SELECT contact_no FROM contacts_by_email('other@shop.example')")
    ) == [(2,)]


def test_net_revenue_supports_percentage_discounts(spark):
    source = make_source(
        spark,
        orders=[{"o_orderkey": 1}],
        part=[{"p_partkey": 1, "p_retailprice": 10.0}],
        lineitem=[
            {"l_orderkey": 1, "l_partkey": 1, "l_quantity": 2.0, "l_discount": 25.0}
        ],
    )
    assert collect_sorted_rows(
        build.net_revenue_fact(spark, source, full_discount=100), "net_revenue"
    ) == [(15.0,)]


def test_deal_is_matched_to_next_non_cancelled_order(spark):
    def make_order(order_id, day, status=None, ship_dates=()):
        shipments = [{"ship_date": ship_date} for ship_date in ship_dates]
        order = {
            "order_id": order_id,
            "customer_number": "C",
            "order_date": date(2026, 6, day),
        }
        return {**order, "status": status, "shipments": shipments}

    won_stage = {"stage_name": "Closed Won"}
    closed_deals = [
        ("a", "A", 1),
        ("b", "A", 5),
        ("c", "A", 6),
        ("d", "A", 21),
        ("e", "A", None),
        ("f", "B", 1),
    ]
    source = make_source(
        spark,
        erp_customers=[{"customer_number": "C"}],
        crm_accounts=[
            {"account_id": "A", "erp_link": "C"},
            {"account_id": "B", "erp_link": "c"},
        ],
        crm_opportunities=[
            {
                "opportunity_id": deal_id,
                "account_id": account_id,
                "close_date": day and date(2026, 6, day),
                **won_stage,
            }
            for deal_id, account_id, day in closed_deals
        ],
        sales_orders=[
            make_order(1, 2, "cancelled"),
            make_order(4, 5),
            make_order(3, 5, ship_dates=[None, date(2026, 6, 9), date(2026, 6, 4)]),
            make_order(2, 20, ship_dates=[date(2026, 7, 1)]),
        ],
    )
    result = fulfillment.deal_fulfillment_tracking(spark, source)
    assert collect_sorted_rows(
        result,
        "opportunity_id",
        "order_id",
        "days_to_order",
        "progress",
        "fulfillment_risk",
    ) == [
        ("a", 3, 4, "SHIPPED", False),
        ("b", 3, 0, "SHIPPED", False),
        ("c", 2, 14, "ORDERED", False),
        ("d", None, None, "NO_ORDER", True),
        ("e", None, None, "NO_ORDER", True),
        ("f", None, None, "UNLINKED", True),
    ]
