"""Predefined KPI queries on the supply-chain metrics model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.ranking import top_per_group
from millrace.plans.supply_chain.model import build_supply_chain_model
from millrace.sources.raw import Source

_LINE_METRICS = ("total_revenue", "total_quantity", "avg_unit_price", "avg_discount")


def regional_order_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return order, line and shipment metrics per region, excluding lines with no matching order."""
    shipping_metrics = (
        "total_fulfillments",
        "total_shipping_cost",
        "avg_shipping_cost",
        "avg_days_to_ship",
        "on_time_count",
    )
    model = build_supply_chain_model(spark, source)
    return model.query(
        ["sales_region"],
        ["total_orders", *_LINE_METRICS, *shipping_metrics],
        orphans=False,
    )


def revenue_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Return line metrics by region, by month, and by category and channel. Each breakdown covers every line."""
    grouping_sets = {
        "region": ["sales_region"],
        "month": ["order_month"],
        "category_channel": ["category", "channel"],
    }
    return build_supply_chain_model(spark, source).breakdowns(
        grouping_sets, ["line_count", *_LINE_METRICS]
    )


def top_customers(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Return the top ``k`` customers by billed revenue, grouped by customer name."""
    customers_df = build_supply_chain_model(spark, source).query(
        ["customer_name"],
        ["total_revenue", "total_orders"],
        having=F.isnotnull("total_revenue"),
        orphans=False,
    )
    top_k_df = top_per_group(
        customers_df, [], [F.desc("total_revenue"), "customer_name"], k, "customer_rank"
    )
    return top_k_df.select("customer_rank", *customers_df.columns)


def shipping_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return on-time rate, days to ship and shipping cost by warehouse, by carrier and by order priority."""
    timeliness_metrics = (
        "total_fulfillments",
        "on_time_count",
        "on_time_pct",
        "avg_days_to_ship",
    )
    return build_supply_chain_model(spark, source).by_each(
        {"warehouse": "warehouse", "carrier": "carrier", "priority": "priority"},
        [*timeliness_metrics, "avg_shipping_cost", "total_shipping_cost"],
    )
