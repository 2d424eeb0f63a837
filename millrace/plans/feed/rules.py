"""Schemas and constraints for the reseller feed's target tables."""

from dataclasses import replace

from pyspark.sql.types import DateType, DecimalType, LongType

from millrace.operators.validation import Check, Field, TableRules

ORDER_RULES = TableRules(
    fields=(
        Field("order_id", LongType(), required=True),
        Field("customer_name", required=True, max_length=50),
        Field("order_date", DateType(), required=True),
        Field("total_amount", DecimalType(10, 2)),
        Field("quantity", LongType()),
        Field("status", max_length=20),
    )
)

CHECKED_ORDER_RULES = replace(
    ORDER_RULES,
    checks=(Check("nonnegative_amount", "total_amount >= 0", "total_amount"),),
)

# Columns that a reseller may update on an existing order.
RESTATED_COLUMNS = ("total_amount", "status")

SHIPMENT_PRIORITIES = ("LOW", "MEDIUM", "HIGH")

SHIPMENT_RULES = TableRules(
    fields=(
        Field("order_id", LongType(), required=True),
        Field("customer_name", required=True, max_length=50),
        Field("weight_kg", DecimalType(8, 2)),
        Field("ship_date", DateType(), required=True),
        Field("priority", max_length=10),
    ),
    checks=(
        Check("positive_weight", "weight_kg > 0", "weight_kg"),
        Check("known_priority", f"priority IN {SHIPMENT_PRIORITIES}", "priority"),
    ),
)
