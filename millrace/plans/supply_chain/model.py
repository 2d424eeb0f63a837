"""Supply-chain metrics model over orders, order lines and shipments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import MONEY_TYPE
from millrace.operators.metrics import (
    MetricsModel,
    ParentRelationship,
    Table,
    count,
    mean,
    percentage,
    column_dimensions,
    total,
)
from millrace.operators.reshape import explode_structs
from millrace.sources.raw import Source, read_raw


def shipped_on_time(ship_date: Column) -> Column:
    """Return whether an order shipped by its requested date: false for backorders, else null if a date is missing."""
    return ~F.col("status").eqNullSafe("backordered") & (
        ship_date <= F.col("requested_ship_date")
    )


def explode_shipments(orders_df: DataFrame) -> DataFrame:
    """Return one row per shipment with its order's columns, ``days_to_ship`` and ``on_time``."""
    return explode_structs(
        orders_df, "shipments", orders_df.drop("shipments").columns, "shipment_no"
    ).withColumns(
        {
            "days_to_ship": F.datediff("ship_date", "order_date"),
            "on_time": shipped_on_time(F.col("ship_date")),
        }
    )


def build_supply_chain_model(spark: SparkSession, source: Source) -> MetricsModel:
    """Build the metrics model. Orders of every status are included, and currencies are not converted."""
    orders_df = read_raw(spark, source, "sales_orders")
    return MetricsModel(
        orders=Table(
            orders_df,
            dimensions={
                **column_dimensions(
                    "order_id",
                    "customer_name",
                    "sales_region",
                    "status",
                    "priority",
                    "channel",
                ),
                **column_dimensions("sales_rep", "order_date", "requested_ship_date"),
                "order_month": "trunc(order_date, 'month')",
            },
            metrics={"total_orders": count()},
        ),
        lines=Table(
            read_raw(spark, source, "order_lines"),
            parent=ParentRelationship("orders", key="order_id"),
            dimensions=column_dimensions("product_name", "category"),
            metrics={
                "line_count": count(),
                "total_revenue": total("total_amount", MONEY_TYPE),
                "total_quantity": total("quantity", "decimal(38,3)"),
                "avg_unit_price": mean("unit_price"),
                "avg_discount": mean("discount_pct"),
            },
        ),
        shipments=Table(
            explode_shipments(orders_df),
            parent=ParentRelationship("orders"),
            dimensions=column_dimensions(
                "warehouse", "carrier", "ship_date", "on_time"
            ),
            metrics={
                "total_fulfillments": count("fulfillment_id IS NOT NULL"),
                "on_time_count": count("on_time"),
                "on_time_pct": percentage(
                    "if(on_time, 1, 0)", "if(fulfillment_id IS NOT NULL, 1, 0)"
                ),
                "avg_days_to_ship": mean("days_to_ship"),
                "avg_shipping_cost": mean("shipping_cost"),
                "total_shipping_cost": total("shipping_cost", MONEY_TYPE),
            },
        ),
    )
