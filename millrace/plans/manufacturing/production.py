"""OEE and throughput by line and by week. Production rows are not deduplicated."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.defaults import AS_OF
from millrace.functions.dates import in_trailing_days, week_start
from millrace.functions.numbers import (
    display_percent,
    coalesce_zero,
    percent,
    stable_percent,
)
from millrace.operators.ranking import add_row_numbers
from millrace.operators.regression import fit_and_evaluate
from millrace.plans.manufacturing.tables import OEE_FACTORS, with_oee
from millrace.sources.raw import Source, read_raw

# Production targets and the lower bounds (in percent) of the utilization bands.
OEE_TARGET_PCT = 85
DAILY_TARGET_UNITS = 150
HIGH_UTILIZATION, MEDIUM_UTILIZATION = 80, 60


def get_recent_production(
    spark: SparkSession, source: Source, as_of: datetime, days: int
) -> DataFrame:
    """Return the production rows from ``days`` days before the as-of date through that date, with their OEE."""
    return with_oee(
        read_raw(spark, source, "daily_production").filter(
            in_trailing_days("production_date", as_of, days)
        )
    )


def oee_percentage_aggs() -> list[Column]:
    """Return aggregate expressions for the mean OEE and the mean of each factor, as percentages to one decimal."""
    factor_aggs = (
        display_percent(F.avg(f"{factor}_pct")).alias(f"avg_{factor}")
        for factor in OEE_FACTORS
    )
    return [display_percent(F.avg("oee")).alias("oee_pct"), *factor_aggs]


def line_oee_and_utilization(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Return each line's recent OEE, output, downtime and utilization band, ranked by ascending OEE within its plant."""
    utilization = F.col("utilization_pct")
    band = (
        F.when(utilization >= HIGH_UTILIZATION, "High")
        .when(utilization >= MEDIUM_UTILIZATION, "Medium")
        .when(utilization.isNotNull(), "Low")
    )
    line_metrics_df = (
        get_recent_production(spark, source, as_of, days)
        .groupBy("plant_id", "line_name")
        .agg(
            display_percent(F.avg("oee")).alias("oee_pct"),
            F.sum("good_units_produced").alias("good_units"),
            F.sum("downtime_minutes").alias("downtime_minutes"),
            stable_percent(F.avg("availability_pct")).alias("utilization_pct"),
        )
        .withColumn("utilization_band", band)
    )
    order_by = [F.asc_nulls_last("oee_pct"), F.asc_nulls_last("line_name")]
    ranked_df = add_row_numbers(line_metrics_df, ["plant_id"], order_by, "worst_rank")
    return ranked_df.withColumn("worst_rank", F.col("worst_rank").cast("int"))


def oee_breakdown(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Return each plant's OEE and its three factors over the trailing ``days`` days."""
    return (
        get_recent_production(spark, source, as_of, days)
        .groupBy("plant_id")
        .agg(*oee_percentage_aggs())
    )


def oee_weekly_trend(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    weeks: int = 8,
    target_pct: int = OEE_TARGET_PCT,
) -> DataFrame:
    """Return OEE and its factors per plant and calendar week, against the target. The first and last weeks may be partial."""
    return (
        get_recent_production(spark, source, as_of, 7 * weeks)
        .groupBy("plant_id", week_start("production_date").alias("week_start"))
        .agg(*oee_percentage_aggs())
        .withColumns(
            {
                "target_pct": F.lit(target_pct),
                "meets_target": F.col("oee_pct") >= target_pct,
            }
        )
    )


def throughput_vs_average(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF, weeks: int = 4
) -> DataFrame:
    """Compare each plant's weekly good units with its average over the preceding weeks, ignoring weeks with no rows."""
    trailing_window = (
        Window.partitionBy("plant_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * weeks, -7)
    )
    moving_avg = F.avg("throughput").over(trailing_window)
    return (
        read_raw(spark, source, "daily_production")
        .filter(F.col("production_date") <= as_of.date())
        .groupBy("plant_id", week_start("production_date").alias("week_start"))
        .agg(coalesce_zero(F.sum("good_units_produced")).alias("throughput"))
        .withColumns(
            {
                "prior_weeks": F.count("*").over(trailing_window).cast("int"),
                "prior_average": moving_avg,
            }
        )
        .withColumn("pct_of_average", percent("throughput", "prior_average"))
    )


def line_daily_vs_target(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    days: int = 14,
    target_units: int = DAILY_TARGET_UNITS,
) -> DataFrame:
    """Return good units and OEE per line and day, compared with a daily unit target that covers all shifts."""
    return (
        get_recent_production(spark, source, as_of, days)
        .groupBy("plant_id", "line_name", "production_date")
        .agg(
            F.sum("good_units_produced").alias("good_units"),
            (F.avg("oee") * 100).alias("oee_pct"),
        )
        .withColumns(
            {
                "target_units": F.lit(target_units),
                "gap_units": F.col("good_units") - target_units,
            }
        )
    )


def linear_regression_eval(
    spark: SparkSession,
    source: Source,
    train_share: float = 0.8,
    run_id: str | None = None,
) -> DataFrame:
    """Regress good units on the three OEE factors, and evaluate the model using a chronological train/test split."""
    return fit_and_evaluate(
        read_raw(spark, source, "daily_production"),
        features={factor: f"{factor}_pct" for factor in OEE_FACTORS},
        label="good_units_produced",
        day="production_date",
        train_share=train_share,
        run_id=run_id,
    )
