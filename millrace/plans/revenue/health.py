"""Cross-system health checks: CRM deal value without an ERP link, and variances between won and ERP totals.

Unlike the period close, these checks cover an account's lifetime, use the order header values, and treat
an empty link as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import (
    MONEY_TYPE,
    exact,
    coalesce_zero,
    rounded_ratio,
    sum_where,
)
from millrace.operators.joins import lookup_join
from millrace.operators.reshape import union_by_name
from millrace.plans.revenue.models import is_won
from millrace.sources.raw import Source, read_raw
from millrace.sources.stored import replace_tables
from millrace.sources.workspace import resolve_output_folder

THRESHOLD_PCT = 10.0
NO_ORDERS, IN_LINE = "NO ERP ORDERS", "OK"


def unlinked_accounts_at_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Return accounts with a null or empty ERP link and their deal totals, marking those with won deals as urgent."""
    deal_totals = (
        read_raw(spark, source, "crm_opportunities")
        .groupBy("account_id")
        .agg(
            F.count("*").alias("opportunities"),
            F.sum("amount").alias("amount_at_risk"),
            F.count_if(is_won()).alias("won_deals"),
            sum_where(is_won(), "amount").alias("won_amount"),
        )
    )
    return (
        read_raw(spark, source, "crm_accounts")
        .filter(_is_missing_erp_link())
        .join(deal_totals, "account_id", "left")
        .select(
            "account_id",
            "account_name",
            "industry",
            "owner_name",
            "annual_revenue",
            F.isnull("erp_link").alias("link_is_null"),
            coalesce_zero("opportunities").alias("opportunities"),
            coalesce_zero("amount_at_risk", MONEY_TYPE).alias("amount_at_risk"),
            coalesce_zero("won_deals").alias("won_deals"),
            coalesce_zero("won_amount", MONEY_TYPE).alias("won_amount"),
            (coalesce_zero("won_deals") > 0).alias("urgent"),
        )
    )


def unlinked_won_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return accounts with won deals and a null ERP link. These should be created in the ERP first."""
    urgent_accounts = unlinked_accounts_at_risk(spark, source).filter(
        F.col("link_is_null") & F.col("urgent")
    )
    return urgent_accounts.select(
        "account_id", "account_name", "owner_name", "won_deals", "won_amount"
    )


def account_variance(
    spark: SparkSession, source: Source, threshold: float = THRESHOLD_PCT
) -> DataFrame:
    """Compare each linked account's lifetime won total with its ERP order total, as a percentage of the larger."""
    won_totals = (
        read_raw(spark, source, "crm_opportunities")
        .filter(is_won())
        .groupBy("account_id")
        .agg(F.count("*").alias("won_deals"), F.sum("amount").alias("won_sum"))
    )
    order_totals = (
        read_raw(spark, source, "sales_orders")
        .groupBy(F.col("customer_number").alias("erp_link"))
        .agg(F.count("*").alias("erp_orders"), F.sum("net_value").alias("erp_sum"))
    )
    won_accounts = (
        read_raw(spark, source, "crm_accounts")
        .filter(~_is_missing_erp_link())
        .join(won_totals, "account_id")
    )

    won_total = coalesce_zero("won_sum", MONEY_TYPE)
    erp_total = coalesce_zero("erp_sum", MONEY_TYPE)
    scaled_diff = F.abs(won_total - erp_total) * 100
    max_total = F.greatest(won_total, erp_total)
    no_orders = (erp_total == 0) & (won_total > 0)
    variance_pct = (
        F.when(no_orders, 100)
        .when(won_total == 0, 0)
        .otherwise(rounded_ratio(scaled_diff, max_total, 1))
    )
    flag = (
        F.when(no_orders, NO_ORDERS)
        .when(
            (max_total > 0) & (scaled_diff > max_total * exact(threshold)),
            f"VARIANCE > {threshold:g}%",
        )
        .otherwise(IN_LINE)
    )
    return lookup_join(won_accounts, order_totals, "erp_link").select(
        "account_id",
        "account_name",
        "erp_link",
        "won_deals",
        won_total.alias("won_total"),
        coalesce_zero("erp_orders").alias("erp_orders"),
        erp_total.alias("erp_total"),
        (won_total - erp_total).cast(MONEY_TYPE).alias("revenue_delta"),
        variance_pct.alias("variance_pct"),
        flag.alias("flag"),
    )


def cross_system_health_check(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    threshold: float = THRESHOLD_PCT,
) -> DataFrame:
    """Write the unlinked and compared account tables, and return a one-row scorecard summarizing both.

    The verdict is FAIL if any won revenue has no ERP link or no orders, WARN on any other finding, and PASS otherwise.
    """
    tables = replace_tables(
        spark,
        resolve_output_folder(spark, out_dir),
        unlinked_accounts=unlinked_accounts_at_risk(spark, source),
        compared_accounts=account_variance(spark, source, threshold),
    )
    flag = F.col("flag")
    scorecard = union_by_name(tables.values()).agg(
        F.count("urgent").alias("unlinked_accounts"),
        coalesce_zero(F.sum("amount_at_risk"), MONEY_TYPE).alias("amount_at_risk"),
        coalesce_zero(F.sum("won_amount"), MONEY_TYPE).alias("won_at_risk"),
        F.count(flag).alias("accounts_compared"),
        F.count_if(flag == NO_ORDERS).alias("no_order_accounts"),
        F.count_if(~flag.isin(NO_ORDERS, IN_LINE)).alias("variance_accounts"),
        coalesce_zero(sum_where(flag != IN_LINE, "revenue_delta"), MONEY_TYPE).alias(
            "flagged_delta"
        ),
    )
    verdict = (
        F.when((F.col("won_at_risk") > 0) | (F.col("no_order_accounts") > 0), "FAIL")
        .when(
            (F.col("unlinked_accounts") > 0) | (F.col("variance_accounts") > 0), "WARN"
        )
        .otherwise("PASS")
    )
    return scorecard.withColumn("verdict", verdict)


def _is_missing_erp_link() -> Column:
    return F.isnull("erp_link") | (F.col("erp_link") == "")
