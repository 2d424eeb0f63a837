"""Flattened manufacturing tables, their metrics model and the job that loads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import count_hour_boundaries
from millrace.operators.metrics import (
    MetricsModel,
    Table,
    count,
    mean,
    percentage,
    column_dimensions,
    total,
)
from millrace.operators.reshape import (
    explode_structs,
    prune_array_fields,
    union_with_label,
)
from millrace.sources import master_codes
from millrace.sources.raw import Source, read_raw
from millrace.sources.stored import replace_tables
from millrace.sources.workspace import resolve_output_folder

# Row-level overall equipment effectiveness (OEE). Reports average this rather than multiplying the factor averages.
OEE_EXPR = "availability_pct * performance_pct * quality_pct"
OEE_FACTORS = ("availability", "performance", "quality")

_WORK_ORDER_COLUMNS = ["wo_id", "plant_id", "production_line"]


def with_oee(production: DataFrame) -> DataFrame:
    """Add a row-level ``oee`` column."""
    return production.withColumn("oee", F.expr(OEE_EXPR))


def explode_materials(work_orders: DataFrame) -> DataFrame:
    """Return one row per work order material."""
    return explode_structs(work_orders, "materials", _WORK_ORDER_COLUMNS, "material_no")


def explode_deliveries(work_orders: DataFrame) -> DataFrame:
    """Return one row per work order delivery."""
    return explode_structs(
        work_orders, "deliveries", [*_WORK_ORDER_COLUMNS, "product_name"], "delivery_no"
    )


def explode_issues(work_orders: DataFrame) -> DataFrame:
    """Return one row per work order issue. ``status`` is the issue status, not the work order status."""
    return explode_structs(work_orders, "issues", _WORK_ORDER_COLUMNS, "issue_no")


def build_manufacturing_model(spark: SparkSession, source: Source) -> MetricsModel:
    """Build the governed metrics model. All three tables share the plant and production line dimensions."""
    work_orders = read_raw(spark, source, "work_orders")
    issue_dimensions = ("issue_id", "issue_type", "severity", "created_at")
    issues = explode_issues(
        prune_array_fields(
            work_orders, "issues", *issue_dimensions, "status", "resolved_at"
        )
    )
    return MetricsModel(
        production=Table(
            read_raw(spark, source, "daily_production"),
            dimensions={
                **column_dimensions(
                    "plant_id",
                    "plant_name",
                    "product_name",
                    "shift_name",
                    "production_date",
                ),
                "production_line": "line_name",
            },
            metrics={
                "production_rows": count(),
                "oee": mean(OEE_EXPR),
                **{factor: mean(f"{factor}_pct") for factor in OEE_FACTORS},
                "throughput": total("good_units_produced"),
                "scrap_rate": percentage("scrapped_units", "total_units_produced"),
                "total_downtime_minutes": total("downtime_minutes"),
            },
        ),
        work_orders=Table(
            work_orders,
            dimensions=column_dimensions(
                *_WORK_ORDER_COLUMNS,
                "product_name",
                "status",
                "material_status",
                "due_date",
            ),
            metrics={
                "order_count": count(),
                "total_quantity": total("quantity"),
                "at_risk_count": count(
                    "status = 'At Risk' OR material_status = 'Shortage'"
                ),
            },
        ),
        issues=Table(
            issues.withColumn(
                "resolution_hours", count_hour_boundaries("created_at", "resolved_at")
            ),
            dimensions={
                **column_dimensions(*_WORK_ORDER_COLUMNS, *issue_dimensions),
                "issue_status": "status",
            },
            metrics={
                "issue_count": count(),
                "open_issue_count": count("status = 'Open'"),
                "avg_resolution_hours": mean("resolution_hours"),
            },
        ),
    )


def plant_data_load(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Replace the six flat tables, expose ``production_with_oee`` to SQL, and count each plant's stored rows."""
    work_orders = read_raw(spark, source, "work_orders")
    tables = replace_tables(
        spark,
        resolve_output_folder(spark, out_dir),
        production=read_raw(spark, source, "daily_production"),
        work_orders=work_orders.drop("materials", "deliveries", "issues"),
        materials=explode_materials(work_orders),
        deliveries=explode_deliveries(work_orders),
        issues=explode_issues(work_orders),
        user_assignments=master_codes.get_plant_users(
            read_raw(spark, source, "master_codes")
        ),
    )
    production = with_oee(tables["production"])
    production.createOrReplaceTempView("production_with_oee")

    count_inputs = {
        "production_rows": production.select("plant_id", "oee"),
        "work_order_rows": tables["work_orders"].select("plant_id"),
        "material_rows": tables["materials"].select("plant_id"),
        "delivery_rows": tables["deliveries"].select("plant_id"),
        "issue_rows": tables["issues"].select("plant_id"),
        "assignment_rows": tables["user_assignments"].select("plant_id"),
    }
    count_exprs = [
        F.count_if(F.col("counted_as") == name).alias(name) for name in count_inputs
    ]
    by_plant = union_with_label("counted_as", **count_inputs).groupBy("plant_id")
    return by_plant.agg(
        *count_exprs, F.count("oee").alias("oee_rows"), F.avg("oee").alias("mean_oee")
    )
