"""Fulfillment tracking that matches CRM deals to subsequent ERP orders and shipments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.defaults import AS_OF
from millrace.operators.as_of import asof_join_forward
from millrace.operators.joins import lookup_join, salted_join
from millrace.plans.revenue.models import is_won
from millrace.sources.raw import Source, read_raw


def deal_fulfillment_tracking(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Match each deal to its customer's next order and that order's first shipment; flag won deals with no order.

    The next order is the earliest non-cancelled order on or after the deal's close date. Orders and shipments with a
    null date, or a date after ``as_of``, are ignored.
    """
    as_of_date = as_of.date()
    accounts = read_raw(spark, source, "crm_accounts").select(
        "account_id", F.col("erp_link").alias("customer_number")
    )
    customers = read_raw(spark, source, "erp_customers").select("customer_number")
    links = lookup_join(accounts, customers, "customer_number", "left_semi")
    deals = salted_join(
        read_raw(spark, source, "crm_opportunities"),
        links,
        "account_id",
        "opportunity_id",
        "left",
    )

    first_ship_date = F.array_min(
        F.filter("shipments.ship_date", lambda ship_date: ship_date <= as_of_date)
    )
    orders = (
        read_raw(spark, source, "sales_orders")
        .filter(
            (F.col("order_date") <= as_of_date)
            & ~F.col("status").eqNullSafe("cancelled")
        )
        .select(
            "customer_number",
            "order_id",
            "order_date",
            first_ship_date.alias("first_ship_date"),
        )
    )
    fulfillment_status = (
        F.when(F.isnull("customer_number"), "UNLINKED")
        .when(F.isnull("order_id"), "NO_ORDER")
        .when(F.isnull("first_ship_date"), "ORDERED")
        .otherwise("SHIPPED")
    )
    return asof_join_forward(
        deals, orders, "customer_number", "close_date", "order_date", "order_id"
    ).select(
        "opportunity_id",
        "stage_name",
        "amount",
        "close_date",
        "customer_number",
        "order_id",
        "order_date",
        F.datediff("order_date", "close_date").alias("days_to_order"),
        "first_ship_date",
        fulfillment_status.alias("progress"),
        F.coalesce(is_won() & F.isnull("order_id"), F.lit(False)).alias(
            "fulfillment_risk"
        ),
    )
