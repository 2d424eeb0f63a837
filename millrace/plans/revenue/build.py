"""Jobs that build and persist the revenue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.data_tests import (
    accepted_values,
    not_null,
    run_column_tests,
    unique,
)
from millrace.operators.joins import lookup_join, salted_join
from millrace.plans.revenue import models
from millrace.sources.raw import Source, read_raw
from millrace.sources.stored import StoredTable, replace_tables
from millrace.sources.workspace import resolve_output_folder

MODEL_TESTS = (
    not_null("customer_master", "customer_number"),
    unique("customer_master", "customer_number"),
    not_null("order_lines_enriched", "order_id"),
    not_null("opportunity_enriched", "opportunity_id"),
    unique("opportunity_enriched", "opportunity_id"),
    not_null("customer_360", "customer_number"),
    unique("customer_360", "customer_number"),
    accepted_values(
        "customer_360", "engagement_status", list(models.ENGAGEMENT_STATUSES.values())
    ),
    not_null("revenue_summary", "revenue_month"),
)


def medallion_build(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the three cleaned models, register the two reporting models as views over them, and test all five.

    Returns one row per test. A failed test is reported and does not stop the build.
    """
    tables = replace_tables(
        spark,
        resolve_output_folder(spark, out_dir),
        customer_master=models.customer_master(spark, source),
        order_lines_enriched=models.order_lines_enriched(spark, source),
        opportunity_enriched=models.opportunity_enriched(spark, source),
    )
    views = {
        "customer_360": models.summarize_customers(*tables.values()),
        "revenue_summary": models.summarize_revenue(*tables.values()),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return run_column_tests(tables | views, MODEL_TESTS).select(
        F.col("table_name").alias("model"),
        "column_name",
        "test_name",
        F.col("table_rows").alias("model_rows"),
        "failures",
        "passed",
    )


def net_revenue_fact(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    full_discount: float = 1.0,
) -> DataFrame:
    """Write a fact table of revenue per order line before and after the line discount, with order and product details.

    ``full_discount`` is the value that represents a 100% discount: 1 for fractions, 100 for percentages.
    """
    lines = read_raw(spark, source, "lineitem").withColumnsRenamed(
        {"l_orderkey": "order_id", "l_partkey": "part_id"}
    )
    orders = read_raw(spark, source, "orders").withColumnRenamed(
        "o_orderkey", "order_id"
    )
    products = read_raw(spark, source, "part").withColumnRenamed("p_partkey", "part_id")
    line_total = F.col("l_quantity") * F.col("p_retailprice")
    discount_factor = 1 - F.coalesce("l_discount", F.lit(0.0)) / full_discount
    priced_lines = salted_join(lines, products, "part_id", "order_id")
    fact = lookup_join(priced_lines, orders, "order_id", "inner").select(
        "order_id",
        F.col("l_linenumber").alias("line_number"),
        F.col("o_custkey").alias("customer_id"),
        F.col("o_orderdate").cast("date").alias("order_date"),
        F.col("p_name").alias("product_name"),
        F.col("p_type").alias("category"),
        F.col("l_quantity").alias("quantity"),
        F.col("p_retailprice").alias("unit_price"),
        F.col("l_discount").alias("discount"),
        line_total.alias("line_total"),
        (line_total * discount_factor).alias("net_revenue"),
    )
    return StoredTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/net_revenue_fact"
    ).replace(fact)
