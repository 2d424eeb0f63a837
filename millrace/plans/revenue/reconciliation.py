"""Period-close reconciliation of ERP order revenue against CRM won deals, per customer and month.

A period runs from ``start`` to ``end`` inclusive. ``threshold`` is the variance, as a percentage of ERP revenue,
above which a row is flagged.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.dates import month_start
from millrace.functions.numbers import (
    exact,
    coalesce_zero,
    ratio,
    rounded_ratio,
    sum_where,
)
from millrace.operators.joins import lookup_join, salted_join
from millrace.plans.revenue.models import (
    LINE_AMOUNT_TYPE,
    is_won,
    line_total,
    join_monthly_revenue,
)
from millrace.sources.raw import Source, read_raw
from millrace.sources.workspace import materialize

PERIOD_START = date(2026, 1, 1)
PERIOD_END = date(2026, 3, 31)
THRESHOLD_PCT = 10.0
CRM_CURRENCY = "USD"

_GRAIN = ("customer_number", "revenue_month", "currency", "company_code")


def revenue_reconciliation(
    spark: SparkSession,
    source: Source,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    threshold: float = THRESHOLD_PCT,
    customer: str | None = None,
) -> DataFrame:
    """Return ERP and CRM revenue per customer and month with a variance flag, largest absolute variance first."""
    orders, deals = _get_period_orders_and_deals(spark, source, start, end)
    lines = read_raw(spark, source, "order_lines")
    if customer is not None:
        orders = orders.filter(F.col("customer_number") == customer)
        deals = deals.filter(F.col("erp_link") == customer)
        # Materializing the order ids gives Spark accurate size statistics, so it can broadcast a small set
        # and avoid shuffling other customers' lines.
        lines = lines.join(
            materialize(orders.select("order_id"), "orders"), "order_id", "left_semi"
        )
    return (
        _compute_variances(orders, lines, deals, threshold)
        .select(
            *_GRAIN,
            "erp_revenue",
            "crm_revenue",
            "revenue_variance",
            "variance_pct",
            "flagged",
        )
        .orderBy(F.abs("revenue_variance").desc(), *_GRAIN)
    )


def reconciliation_summary(
    spark: SparkSession,
    source: Source,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    threshold: float = THRESHOLD_PCT,
) -> DataFrame:
    """Return one row with counts of matching, flagged and single-system customers, and the unreconciled amount.

    A customer is flagged if any of its months is flagged. Each month's CRM revenue is counted once, even when it
    joins to ERP rows in multiple currencies.
    """
    orders, deals = _get_period_orders_and_deals(spark, source, start, end)
    flag_aggs = [
        F.bool_or(name).alias(name) for name in ("flagged", "in_erp", "in_crm")
    ]
    customer_months = (
        _compute_variances(
            orders, read_raw(spark, source, "order_lines"), deals, threshold
        )
        .filter(F.isnotnull("customer_number"))
        .groupBy("customer_number", "revenue_month")
        .agg(
            *flag_aggs, F.abs(F.sum("erp_revenue") - F.max("crm_revenue")).alias("gap")
        )
    )
    customers = customer_months.groupBy("customer_number").agg(
        sum_where(F.col("flagged"), "gap").alias("gap"), *flag_aggs
    )
    matching_count = F.count_if(~F.col("flagged"))
    return customers.agg(
        F.count("*").alias("customers"),
        matching_count.alias("matching_customers"),
        F.count_if("flagged").alias("flagged_customers"),
        F.count_if(~F.col("in_crm")).alias("erp_only_customers"),
        F.count_if(~F.col("in_erp")).alias("crm_only_customers"),
        ratio(matching_count, F.count("*")).alias("match_rate"),
        coalesce_zero(F.sum("gap"), LINE_AMOUNT_TYPE).alias("unreconciled_amount"),
    )


def reconciliation_drilldown(
    spark: SparkSession,
    source: Source,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    threshold: float = THRESHOLD_PCT,
) -> DataFrame:
    """Return all order lines and won deals in the period for every customer with a flagged month."""
    orders, deals = _get_period_orders_and_deals(spark, source, start, end)
    lines = read_raw(spark, source, "order_lines")
    flagged = (
        _compute_variances(orders, lines, deals, threshold)
        .filter("flagged")
        .select("customer_number")
        .distinct()
    )
    erp_entries = salted_join(
        lines.drop("currency"), orders, "order_id", "line_item_id"
    ).select(
        F.lit("ERP").alias("side"),
        F.col("line_item_id").cast("string").alias("entry_id"),
        "customer_number",
        F.col("order_date").alias("entry_date"),
        F.col("product_name").alias("description"),
        line_total().alias("amount"),
        "currency",
    )
    crm_entries = deals.select(
        F.lit("CRM").alias("side"),
        F.col("opportunity_id").alias("entry_id"),
        F.col("erp_link").alias("customer_number"),
        F.col("close_date").alias("entry_date"),
        F.col("opportunity_name").alias("description"),
        "amount",
    )
    entries = erp_entries.unionByName(crm_entries, allowMissingColumns=True)
    return lookup_join(entries, flagged, "customer_number", "left_semi")


def variance_causes(
    spark: SparkSession,
    source: Source,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    threshold: float = THRESHOLD_PCT,
    crm_currency: str = CRM_CURRENCY,
) -> DataFrame:
    """Classify the likely cause of each flagged variance in the full calendar months from ``start`` through ``end``.

    The first matching rule applies: CURRENCY (the order is not in the CRM's currency), TIMING (an adjacent month has
    a variance of the opposite sign), MISSING_DATA (only one system has data for the month), otherwise UNEXPLAINED.
    """
    first_month = month_start(F.lit(start))
    last_month = month_start(F.lit(end))
    orders, deals = _get_period_orders_and_deals(
        spark,
        source,
        F.add_months(first_month, -1),
        F.last_day(F.add_months(last_month, 1)),
    )
    # Window partitions stay small: after aggregation, a customer has one row per month, currency and company.
    window = Window.partitionBy("customer_number").orderBy(
        F.year("revenue_month") * 12 + F.month("revenue_month")
    )

    def in_adjacent_month(condition: Column) -> Column:
        previous_month = window.rangeBetween(-1, -1)
        next_month = window.rangeBetween(1, 1)
        return F.bool_or(condition).over(previous_month) | F.bool_or(condition).over(
            next_month
        )

    is_positive = F.col("revenue_variance") > 0
    is_negative = F.col("revenue_variance") < 0
    has_adjacent_offset = (is_positive & in_adjacent_month(is_negative)) | (
        is_negative & in_adjacent_month(is_positive)
    )
    cause = (
        F.when(F.col("currency") != crm_currency, "CURRENCY")
        .when(F.isnotnull("customer_number") & has_adjacent_offset, "TIMING")
        .when(F.col("in_erp") != F.col("in_crm"), "MISSING_DATA")
        .otherwise("UNEXPLAINED")
    )
    return (
        _compute_variances(
            orders, read_raw(spark, source, "order_lines"), deals, threshold
        )
        .withColumn("cause", cause)
        .filter(
            F.col("flagged") & F.col("revenue_month").between(first_month, last_month)
        )
        .select(*_GRAIN, "revenue_variance", "cause")
    )


def _get_period_orders_and_deals(
    spark: SparkSession, source: Source, start: date | Column, end: date | Column
) -> tuple[DataFrame, DataFrame]:
    """Return the period's order headers, and its won deals with their account's ERP link."""
    orders = read_raw(spark, source, "sales_orders").filter(
        F.col("order_date").between(start, end)
    )
    deals = read_raw(spark, source, "crm_opportunities").filter(
        is_won() & F.col("close_date").between(start, end)
    )
    erp_links = read_raw(spark, source, "crm_accounts").select("account_id", "erp_link")
    return orders, salted_join(deals, erp_links, "account_id", "opportunity_id")


def _compute_variances(
    orders: DataFrame, lines: DataFrame, deals: DataFrame, threshold: float
) -> DataFrame:
    order_totals = lines.groupBy("order_id").agg(
        F.sum(line_total()).alias("line_total")
    )
    erp_revenue = F.col("erp_revenue")
    variance = F.col("revenue_variance")
    variance_pct = (
        F.when(erp_revenue != 0, rounded_ratio(F.abs(variance) * 100, erp_revenue, 1))
        .when(variance != 0, 100)
        .otherwise(0)
    )
    return (
        join_monthly_revenue(orders.join(order_totals, "order_id"), deals)
        .withColumn("variance_pct", variance_pct)
        .withColumn("flagged", F.col("variance_pct") > exact(threshold))
    )
