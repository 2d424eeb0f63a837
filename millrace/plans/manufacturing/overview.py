"""Week-over-week summaries with one row per plant."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.defaults import AS_OF
from millrace.functions.dates import in_trailing_days
from millrace.functions.lists import count_elements
from millrace.functions.numbers import (
    display_percent,
    coalesce_zero,
    percent,
    sum_where,
)
from millrace.functions.text import case_when
from millrace.operators.ranking import top_per_group
from millrace.plans.manufacturing.production import get_recent_production
from millrace.plans.manufacturing.tables import OEE_FACTORS
from millrace.sources.raw import Source, read_raw


def plant_dashboard(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF, weeks: int = 8
) -> DataFrame:
    """Return KPIs for every plant that reported production in the last ``weeks`` weeks.

    A plant's current week is the seven days ending on its latest report, so late reporting does not look like idle time.
    Deltas are 0 if the previous week has no rows. Delivery, issue and order metrics cover all of its work orders.
    """
    daily_df = (
        get_recent_production(spark, source, as_of, 7 * weeks)
        .filter(F.isnotnull("plant_id"))
        .groupBy("plant_id", "production_date")
        .agg(
            F.sum("oee").alias("oee_sum"),
            F.count("oee").alias("oee_rows"),
            F.sum("good_units_produced").alias("units"),
        )
        .withColumn(
            "latest_date", F.max("production_date").over(Window.partitionBy("plant_id"))
        )
    )
    age_days = F.datediff("latest_date", "production_date")
    is_current = age_days < 7
    is_previous = age_days.between(7, 13)

    def oee_pct(in_week: Column) -> Column:
        return percent(sum_where(in_week, "oee_sum"), sum_where(in_week, "oee_rows"))

    def units_per_day(in_week: Column) -> Column:
        return F.call_function(
            "div",
            coalesce_zero(sum_where(in_week, "units")),
            F.greatest(F.count_if(in_week), F.lit(1)),
        )

    has_previous = F.bool_or(is_previous)
    production_metrics_df = daily_df.groupBy("plant_id", "latest_date").agg(
        oee_pct(is_current).alias("oee_pct"),
        F.when(has_previous, oee_pct(is_current) - oee_pct(is_previous))
        .otherwise(0)
        .alias("oee_delta"),
        units_per_day(is_current).alias("units_per_day"),
        F.when(has_previous, units_per_day(is_current) - units_per_day(is_previous))
        .otherwise(0)
        .alias("units_delta"),
    )
    order_metrics_df = (
        read_raw(spark, source, "work_orders")
        .groupBy("plant_id")
        .agg(
            F.sum(count_elements("deliveries.on_time")).alias("promised"),
            F.sum(count_elements("deliveries.on_time", lambda on_time: on_time)).alias(
                "kept"
            ),
            F.sum(
                count_elements("issues.status", lambda status: status == "Open")
            ).alias("open"),
            F.count_if(F.col("material_status") != "Available").alias("at_risk"),
        )
    )
    return production_metrics_df.join(order_metrics_df, "plant_id", "left").select(
        *production_metrics_df.columns,
        coalesce_zero("promised").alias("deliveries"),
        coalesce_zero("kept").alias("on_time_deliveries"),
        percent("kept", "promised").alias("on_time_pct"),
        coalesce_zero("open").alias("open_issues"),
        coalesce_zero("at_risk").alias("at_risk_orders"),
    )


def oee_drop_drivers(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Return each plant's OEE drivers: the factor that dropped most, the line with most downtime, and new issues.

    The current week runs from ``days`` days before the as-of date through that date; the previous week is equally long.
    """
    production_df = get_recent_production(spark, source, as_of, 2 * days + 1).filter(
        F.isnotnull("plant_id")
    )
    is_current = in_trailing_days("production_date", as_of, days)

    def mean_pct(in_week: Column, col_name: str) -> Column:
        return display_percent(F.avg(F.when(in_week, F.col(col_name))))

    comparison_df = (
        production_df.groupBy("plant_id")
        .agg(
            F.bool_or(is_current).alias("reported"),
            mean_pct(is_current, "oee").alias("oee_pct"),
            mean_pct(~is_current, "oee").alias("earlier_oee_pct"),
            *(
                mean_pct(is_current, f"{factor}_pct").alias(f"avg_{factor}")
                for factor in OEE_FACTORS
            ),
            *(
                mean_pct(~is_current, f"{factor}_pct").alias(f"earlier_{factor}")
                for factor in OEE_FACTORS
            ),
        )
        .filter("reported")
    )
    drops = {
        factor: F.round(F.col(f"earlier_{factor}") - F.col(f"avg_{factor}"), 1)
        for factor in OEE_FACTORS
    }
    max_drop = F.greatest(*drops.values())
    main_driver = case_when(
        ((drop > 0) & (drop == max_drop), factor) for factor, drop in drops.items()
    )

    downtime_df = (
        production_df.filter(is_current & F.isnotnull("line_name"))
        .groupBy("plant_id", "line_name")
        .agg(coalesce_zero(F.sum("downtime_minutes")).alias("minutes"))
    )
    worst_lines_df = top_per_group(
        downtime_df, ["plant_id"], [F.desc("minutes"), "line_name"], 1, "place"
    )
    new_issue_count = count_elements(
        "issues.created_at", lambda ts: in_trailing_days(ts.cast("date"), as_of, days)
    )
    issues_df = (
        read_raw(spark, source, "work_orders")
        .groupBy("plant_id")
        .agg(F.sum(new_issue_count).alias("raised"))
    )
    return (
        comparison_df.join(worst_lines_df, "plant_id", "left")
        .join(issues_df, "plant_id", "left")
        .select(
            "plant_id",
            "oee_pct",
            "earlier_oee_pct",
            *(f"avg_{factor}" for factor in OEE_FACTORS),
            main_driver.alias("main_driver"),
            F.col("line_name").alias("downtime_line"),
            coalesce_zero("raised").alias("new_issues"),
        )
    )
