"""Sales order fact tables and aggregations that the metrics model cannot express."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import month_start
from millrace.functions.lists import count_elements
from millrace.functions.numbers import MONEY_TYPE, coalesce_zero, percent
from millrace.functions.text import mentions
from millrace.operators.joins import salted_join
from millrace.operators.reshape import explode_structs, union_by_name
from millrace.plans.supply_chain.model import explode_shipments
from millrace.sources import master_codes
from millrace.sources.raw import Source, read_raw

PROBLEM_NOTE_TYPES = ("issue", "escalation")

# 2^14 registers per HyperLogLog (HLL) sketch: about 16 KB, for a standard error of 0.8%.
SKETCH_BITS = 14


def fulfillment_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Return days to ship and the on-time flag for each shipment, excluding cancelled orders."""
    orders_df = read_raw(spark, source, "sales_orders").filter(
        ~F.col("status").eqNullSafe("cancelled")
    )
    shipment_columns = (
        "fulfillment_id",
        "ship_date",
        "warehouse",
        "carrier",
        "shipping_cost",
    )
    return explode_shipments(orders_df).select(
        "order_id", "shipment_no", *shipment_columns, "days_to_ship", "on_time"
    )


def order_counts_with_notes(
    spark: SparkSession, source: Source, keyword: str = "delay"
) -> DataFrame:
    """Count orders by channel and status, with issue, feedback and delay counts from notes, and delayed revenue."""
    note_types = F.col("notes.note_type")
    orders_df = read_raw(spark, source, "sales_orders")
    is_delayed = F.exists(
        "notes.note_content", lambda content: mentions(content, [keyword])
    )
    note_stats_df = orders_df.select(
        "channel",
        "status",
        F.lit(1).alias("orders"),
        F.exists(
            note_types, lambda note_type: note_type.isin(*PROBLEM_NOTE_TYPES)
        ).alias("has_issue"),
        count_elements(note_types, lambda note_type: note_type == "feedback").alias(
            "feedback_notes"
        ),
    )
    order_totals_df = (
        read_raw(spark, source, "order_lines")
        .groupBy("order_id")
        .agg(F.sum("total_amount").alias("billed"))
    )
    delayed_df = (
        orders_df.filter(is_delayed)
        .join(order_totals_df, "order_id", "left")
        .select("channel", "status", F.lit(1).alias("delayed"), "billed")
    )
    return (
        union_by_name([note_stats_df, delayed_df])
        .groupBy("channel", "status")
        .agg(
            F.count("orders").alias("total_orders"),
            F.count_if("has_issue").alias("orders_with_issues"),
            F.sum("feedback_notes").alias("feedback_notes"),
            F.count("delayed").alias("delayed_orders"),
            coalesce_zero(F.sum("billed"), MONEY_TYPE).alias("delayed_revenue"),
        )
    )


def open_escalations(spark: SparkSession, source: Source) -> DataFrame:
    """Return escalation notes that have no later resolution note on the same order."""
    resolution_positions = F.transform(
        "notes.note_type",
        lambda note_type, index: F.when(note_type == "resolution", index + 1),
    )
    orders_df = read_raw(spark, source, "sales_orders").withColumn(
        "last_resolved", F.array_max(resolution_positions)
    )
    order_columns = (
        "order_id",
        "customer_name",
        "sales_rep",
        "order_date",
        "status",
        "priority",
    )
    return (
        explode_structs(
            orders_df, "notes", [*order_columns, "last_resolved"], "note_no"
        )
        .filter(
            (F.col("note_type") == "escalation")
            & (F.col("note_no") > coalesce_zero("last_resolved"))
        )
        .select(*order_columns, "note_no", "note_content")
    )


def category_issue_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the issue rate per product category, with counts of orders, orders with issues and resolved orders."""
    note_types = F.col("notes.note_type")
    has_problem = F.arrays_overlap(note_types, F.lit(list(PROBLEM_NOTE_TYPES)))
    orders_df = read_raw(spark, source, "sales_orders").select(
        "order_id",
        has_problem.alias("problem"),
        F.array_contains(note_types, "resolution").alias("resolution"),
    )
    order_categories_df = (
        read_raw(spark, source, "order_lines").select("order_id", "category").distinct()
    )
    return (
        order_categories_df.join(orders_df, "order_id")
        .groupBy("category")
        .agg(
            F.count("*").alias("orders"),
            F.count_if("problem").alias("orders_with_issues"),
            F.count_if(F.col("problem") & F.col("resolution")).alias("resolved_orders"),
            percent(F.count_if("problem"), F.count("*")).alias("issue_pct"),
        )
    )


def daily_product_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily sales for every product from the first order date to the last, filling gaps with zero."""
    orders_df = read_raw(spark, source, "sales_orders").select(
        "order_id", F.col("order_date").alias("sale_date")
    )
    date_spine = orders_df.select(
        F.sequence(F.min("sale_date"), F.max("sale_date"))
    ).scalar()
    grid_df = master_codes.materials(
        read_raw(spark, source, "master_codes")
    ).withColumn("days", date_spine)
    grid_df = grid_df.select(
        F.explode("days").alias("sale_date"),
        "material_number",
        F.col("material_description").alias("product_name"),
    )
    daily_sales_df = (
        salted_join(
            read_raw(spark, source, "order_lines"),
            orders_df,
            "order_id",
            "line_item_id",
        )
        .groupBy("sale_date", "material_number")
        .agg(
            F.count("*").alias("line_count"), F.sum("total_amount").alias("total_sales")
        )
    )
    return grid_df.join(
        daily_sales_df, ["sale_date", "material_number"], "left"
    ).withColumns(
        {
            "line_count": coalesce_zero("line_count"),
            "total_sales": coalesce_zero("total_sales", MONEY_TYPE),
        }
    )


def approx_distinct_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct orders and customers per product category, by month and for all time.

    Order lines are aggregated once into monthly HLL sketches, which are merged to get the all-time estimates.
    """
    orders_df = read_raw(spark, source, "sales_orders").filter(
        F.isnotnull("order_date")
    )
    orders_df = orders_df.select("order_id", "order_date", "customer_number")
    monthly_sketches_df = (
        salted_join(
            read_raw(spark, source, "order_lines"),
            orders_df,
            "order_id",
            "line_item_id",
        )
        .groupBy("category", month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
            # HLL sketches ignore empty strings, so add a prefix to count an empty customer number too.
            F.hll_sketch_agg(
                F.concat(F.lit("#"), "customer_number"), SKETCH_BITS
            ).alias("customers"),
        )
    )
    periods = F.array(
        F.substring_index(F.col("month").cast("string"), "-", 2), F.lit("all")
    )
    return (
        monthly_sketches_df.withColumn("period", F.explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )
