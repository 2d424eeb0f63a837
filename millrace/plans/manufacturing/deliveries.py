"""On-time delivery metrics based on the planner's ``on_time`` flag. Deliveries with a null flag count only in totals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.defaults import AS_OF
from millrace.functions.dates import week_start
from millrace.functions.numbers import percent
from millrace.operators.reshape import prune_array_fields
from millrace.plans.manufacturing.tables import explode_deliveries
from millrace.sources.raw import Source, read_raw

ON_TIME_TARGET_PCT = 95


def on_time_delivery(
    spark: SparkSession, source: Source, target_pct: int = ON_TIME_TARGET_PCT
) -> DataFrame:
    """Return the on-time percentage per plant and product, compared with the target."""
    deliveries_df = explode_deliveries(
        prune_array_fields(
            read_raw(spark, source, "work_orders"), "deliveries", "on_time"
        )
    )
    return deliveries_df.groupBy("plant_id", "product_name").agg(
        *_on_time_metrics(target_pct)
    )


def on_time_weekly_trend(
    spark: SparkSession, source: Source, target_pct: int = ON_TIME_TARGET_PCT
) -> DataFrame:
    """Return the on-time percentage per plant and promised week, and the change from the prior week with deliveries."""
    previous_pct = F.lag("on_time_pct").over(
        Window.partitionBy("plant_id").orderBy("week_start")
    )
    return (
        explode_deliveries(
            prune_array_fields(
                read_raw(spark, source, "work_orders"),
                "deliveries",
                "promise_date",
                "on_time",
            )
        )
        .filter(F.isnotnull("promise_date"))
        .groupBy("plant_id", week_start("promise_date").alias("week_start"))
        .agg(*_on_time_metrics(target_pct))
        .withColumn(
            "change_pts", F.coalesce(F.col("on_time_pct") - previous_pct, F.lit(0.0))
        )
    )


def at_risk_deliveries(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the deliveries flagged as late, with the risk reason and days until due (negative when overdue)."""
    late_df = explode_deliveries(read_raw(spark, source, "work_orders")).filter(
        ~F.col("on_time")
    )
    return late_df.select(
        "wo_id",
        "delivery_no",
        "plant_id",
        "product_name",
        "promise_date",
        "estimated_ship",
        "risk_reason",
        F.datediff("promise_date", F.lit(as_of.date())).alias("days_until_due"),
    )


def _on_time_metrics(target_pct: int) -> list[Column]:
    total_count = F.count("*")
    on_time_count = F.count_if("on_time")
    return [
        total_count.alias("deliveries"),
        on_time_count.alias("on_time_count"),
        percent(on_time_count, total_count).alias("on_time_pct"),
        F.lit(target_pct).alias("target_pct"),
        (on_time_count * 100 >= total_count * target_pct).alias("meets_target"),
    ]
