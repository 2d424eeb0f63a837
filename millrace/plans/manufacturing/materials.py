"""Material availability and shortages for next week's production schedule."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.defaults import AS_OF
from millrace.functions.dates import next_monday
from millrace.functions.lists import count_elements
from millrace.functions.numbers import coalesce_zero, percent
from millrace.operators.ranking import concat_in_order
from millrace.plans.manufacturing.tables import explode_materials
from millrace.sources.raw import Source, read_raw

# Inclusive window around the target Monday in which a work order counts as due.
DUE_BEFORE = timedelta(days=2)
DUE_AFTER = timedelta(days=5)


def work_orders_due(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    lines: Sequence[str] | None = None,
) -> DataFrame:
    """Return the work orders due around next Monday on the given lines (all by default), with shortage counts."""
    due_df = read_raw(spark, source, "work_orders").filter(
        _is_due(next_monday(as_of.date()), lines)
    )
    return due_df.withColumn("shortages", _count_materials(operator.lt)).drop(
        "materials", "deliveries", "issues"
    )


def material_availability_check(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    lines: Sequence[str] | None = None,
) -> DataFrame:
    """Count each plant's orders due around next Monday and those with unconfirmed material, and add stock metrics.

    The stock metrics cover all of the plant's work orders, regardless of due date or line.
    """
    target_date = next_monday(as_of.date())
    is_due = _is_due(target_date, lines)
    material_count = F.sum(count_elements("materials.qty_required"))
    in_stock_count = F.sum(_count_materials(operator.ge))
    return (
        read_raw(spark, source, "work_orders")
        .groupBy("plant_id")
        .agg(
            F.lit(target_date).alias("target_date"),
            F.count_if(is_due).alias("orders_due"),
            F.count_if(
                is_due & ~F.col("material_status").eqNullSafe("Available")
            ).alias("orders_at_risk"),
            material_count.alias("materials"),
            F.sum(_count_materials(operator.lt)).alias("shortages"),
            coalesce_zero(percent(in_stock_count, material_count), "double").alias(
                "available_pct"
            ),
        )
    )


def material_shortages(spark: SparkSession, source: Source) -> DataFrame:
    """Return material shortages with the shortfall and affected work order. Stock is not pooled across orders."""
    return (
        explode_materials(read_raw(spark, source, "work_orders"))
        .withColumn("qty_short", F.col("qty_required") - F.col("qty_on_hand"))
        .filter(F.col("qty_short") > 0)
        .select(
            "wo_id",
            "material_no",
            "plant_id",
            "material_name",
            "qty_short",
            "expected_resolution",
            "impact_severity",
        )
    )


def material_availability_by_line(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each line's orders due around next Monday and the percentage with material available."""
    available_count = F.count_if(F.col("material_status").contains("Available"))
    return (
        read_raw(spark, source, "work_orders")
        .filter(
            _is_due(next_monday(as_of.date()), None) & F.isnotnull("production_line")
        )
        .groupBy("plant_id", "production_line")
        .agg(
            F.count("*").alias("orders_due"),
            concat_in_order("wo_id", ["due_date"], ",").alias("due_orders"),
            available_count.alias("orders_available"),
            percent(available_count, F.count("*")).alias("availability_pct"),
        )
    )


def _is_due(target_date: date, lines: Sequence[str] | None) -> Column:
    in_window = F.col("due_date").between(
        target_date - DUE_BEFORE, target_date + DUE_AFTER
    )
    return (
        in_window
        if lines is None
        else in_window & F.col("production_line").isin(list(lines))
    )


def _count_materials(compare: Callable[[Column, Column], Column]) -> Column:
    """Count a work order's materials where ``compare(on_hand, required)`` is true. Null quantities never match."""
    matches = F.zip_with(
        "materials.qty_on_hand",
        "materials.qty_required",
        lambda on_hand, required: compare(on_hand, required),
    )
    return count_elements(matches, lambda is_match: is_match)
