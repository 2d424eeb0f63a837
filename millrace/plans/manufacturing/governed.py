"""Predefined queries on the manufacturing metrics model, and row-level access control by plant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.access import AccessPolicy
from millrace.operators.metrics import Filters
from millrace.operators.reshape import union_with_label
from millrace.plans.manufacturing.tables import OEE_FACTORS, build_manufacturing_model
from millrace.sources import master_codes
from millrace.sources.raw import Source, read_raw


def governed_production_metrics(
    spark: SparkSession,
    source: Source,
    where: Filters | None = None,
    having: Column | str | None = None,
) -> DataFrame:
    """Return the seven production metrics per plant, grouped separately by line, date, product and shift."""
    return build_manufacturing_model(spark, source).by_each(
        {
            "line": "production_line",
            "date": "production_date",
            "product": "product_name",
            "shift": "shift_name",
        },
        ["oee", *OEE_FACTORS, "throughput", "scrap_rate", "total_downtime_minutes"],
        within=["plant_id"],
        where=where,
        having=having,
    )


def work_order_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return work order count, total quantity and at-risk count per plant, grouped separately by status and line."""
    return build_manufacturing_model(spark, source).by_each(
        {"status": "status", "line": "production_line"},
        ["order_count", "total_quantity", "at_risk_count"],
        within=["plant_id"],
    )


def issue_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return total and open issue counts and mean resolution time in clock hours per plant, issue type and severity."""
    return build_manufacturing_model(spark, source).query(
        ["plant_id", "issue_type", "severity"],
        ["issue_count", "open_issue_count", "avg_resolution_hours"],
    )


def dimension_pick_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Return the plant, line and product combinations in production and work orders, for dashboard filters."""
    model = build_manufacturing_model(spark, source)
    dimensions = ["plant_id", "production_line", "product_name"]
    return union_with_label(
        "source_table",
        daily_production=model.dimension_values("production", dimensions),
        work_orders=model.dimension_values("work_orders", dimensions),
    ).withColumnRenamed("production_line", "line_name")


def build_plant_access_policy(spark: SparkSession, source: Source) -> AccessPolicy:
    """Build the row access policy for all manufacturing tables: admins see all rows, others their assigned plants."""
    return AccessPolicy(
        master_codes.get_plant_users(read_raw(spark, source, "master_codes")),
        "plant_id",
    )


def get_visible_tables(
    spark: SparkSession, source: Source, user_email: str, user_role: str
) -> Source:
    """Return the manufacturing tables filtered to the rows a user can access, usable as any manufacturing job's source."""
    policy = build_plant_access_policy(spark, source)
    return {
        name: policy.restrict(read_raw(spark, source, name), user_email, user_role)
        for name in ("daily_production", "work_orders")
    }


def get_assigned_viewers(spark: SparkSession, source: Source) -> DataFrame:
    """Return every user with a plant assignment, with the role set to ``VIEWER``."""
    users_df = (
        build_plant_access_policy(spark, source)
        .assignments.select("user_email")
        .distinct()
    )
    return users_df.withColumn("user_role", F.lit("VIEWER"))


def row_access_metrics(
    spark: SparkSession, source: Source, viewers: DataFrame | None = None
) -> DataFrame:
    """Return summary metrics over the rows that each viewer (``user_email``, ``user_role``) can access.

    ``viewers`` defaults to all users with a plant assignment. The tables are read once for any number of viewers.
    """
    policy = build_plant_access_policy(spark, source)
    model = build_manufacturing_model(spark, source)
    if viewers is None:
        viewers = get_assigned_viewers(spark, source)
    metrics = [
        "production_rows",
        "throughput",
        "oee",
        "order_count",
        "open_issue_count",
    ]
    visible_df = policy.share_out(model.subtotals(["plant_id"], metrics), viewers)
    producing_plant_count = F.count_if(
        F.isnotnull("plant_id") & (model.of_subtotal("production_rows") > 0)
    )
    return visible_df.groupBy("user_email", "user_role").agg(
        model.over_subtotals("production_rows"),
        producing_plant_count.alias("plants"),
        model.over_subtotals("throughput"),
        model.over_subtotals("oee"),
        model.over_subtotals("order_count").alias("work_order_count"),
        model.over_subtotals("open_issue_count").alias("open_issues"),
    )
