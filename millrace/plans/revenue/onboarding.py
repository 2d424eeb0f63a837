"""Completeness checks for the onboarding of CRM accounts into the ERP."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.defaults import AS_OF
from millrace.functions.numbers import MONEY_TYPE, exact, coalesce_zero
from millrace.functions.text import decode
from millrace.operators.joins import lookup_join
from millrace.plans.revenue.models import is_won
from millrace.sources import master_codes
from millrace.sources.raw import Source, read_raw
from millrace.sources.workspace import materialize

# An account without an ERP link needs investigation if its annual revenue or age exceeds these thresholds.
LARGE_REVENUE_THRESHOLD = 1_000_000
STALE_DAYS = 90

STATUS_URGENCY_ORDER = {
    "UNLINKED_INVESTIGATE": 1,
    "LINKED_INCOMPLETE": 2,
    "COMPLETE": 3,
    "UNLINKED_OK": 4,
}


def onboarding_check(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    large_revenue: float = LARGE_REVENUE_THRESHOLD,
    stale_days: int = STALE_DAYS,
) -> DataFrame:
    """Return each CRM account's onboarding status and that status's account count, sorted by urgency and won amount.

    COMPLETE requires a linked customer with a country name, a company and an order. Any other link, even an empty
    or dangling one, is LINKED_INCOMPLETE. An unlinked account is UNLINKED_INVESTIGATE if it has a won deal, large
    revenue or a stale record, and UNLINKED_OK otherwise.
    """
    accounts = materialize(
        _get_account_statuses(spark, source, as_of, large_revenue, stale_days),
        "onboarding",
    )
    # Safe to broadcast: at most four rows, one per status.
    status_counts = F.broadcast(
        accounts.groupBy("status").agg(F.count("*").alias("status_accounts"))
    )
    return lookup_join(accounts, status_counts, "status").orderBy(
        "urgency", F.desc("won_amount"), "account_id"
    )


def onboarding_summary(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    large_revenue: float = LARGE_REVENUE_THRESHOLD,
    stale_days: int = STALE_DAYS,
) -> DataFrame:
    """Return the account count, won deal count and won amount per onboarding status."""
    accounts = _get_account_statuses(spark, source, as_of, large_revenue, stale_days)
    return accounts.groupBy("status", "urgency").agg(
        F.count("*").alias("accounts"),
        F.sum("won_deals").alias("won_deals"),
        F.sum("won_amount").alias("won_amount"),
    )


def master_data_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return accounts whose linked ERP customer lacks a country name or a company."""

    def lookup_status(flag_column: str) -> Column:
        return F.when(F.col(flag_column), "OK").otherwise("MISSING")

    incomplete_customers = _get_customer_lookup_flags(spark, source).filter(
        ~(F.col("has_country") & F.col("has_company"))
    )
    accounts = read_raw(spark, source, "crm_accounts").withColumnRenamed(
        "erp_link", "customer_number"
    )
    return lookup_join(
        accounts, incomplete_customers, "customer_number", "inner"
    ).select(
        "account_id",
        "account_name",
        "customer_number",
        "customer_name",
        lookup_status("has_country").alias("country_lookup"),
        lookup_status("has_company").alias("company_lookup"),
    )


def _get_customer_lookup_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per ERP customer, flagging whether its country code resolves to a name and a named company."""
    codes = read_raw(spark, source, "master_codes")
    companies = (
        master_codes.companies(codes)
        .groupBy("country_code")
        .agg(F.count("company_name").alias("companies"))
    )
    return (
        read_raw(spark, source, "erp_customers")
        .join(master_codes.get_countries(codes), "country_code", "left")
        .join(companies, "country_code", "left")
        .select(
            "customer_number",
            "customer_name",
            F.isnotnull("country_name").alias("has_country"),
            (coalesce_zero("companies") > 0).alias("has_company"),
        )
    )


def _get_account_statuses(
    spark: SparkSession,
    source: Source,
    as_of: datetime,
    large_revenue: float,
    stale_days: int,
) -> DataFrame:
    won_totals = (
        read_raw(spark, source, "crm_opportunities")
        .filter(is_won())
        .groupBy("account_id")
        .agg(F.count("*").alias("won_deals"), F.sum("amount").alias("won_amount"))
    )
    order_counts = (
        read_raw(spark, source, "sales_orders")
        .join(
            read_raw(spark, source, "order_lines").select("order_id").distinct(),
            "order_id",
        )
        .groupBy(F.col("customer_number").alias("erp_link"))
        .agg(F.count("*").alias("erp_orders"))
    )
    customers = _get_customer_lookup_flags(spark, source).withColumnRenamed(
        "customer_number", "erp_link"
    )
    accounts = read_raw(spark, source, "crm_accounts").join(
        won_totals, "account_id", "left"
    )

    days_in_crm = F.datediff(F.lit(as_of.date()), "created_date")
    needs_review = (
        (F.col("won_deals") > 0)
        | (F.col("annual_revenue") > exact(large_revenue))
        | (days_in_crm > stale_days)
    )
    status = (
        F.when(
            (F.col("erp_orders") > 0) & F.col("has_country") & F.col("has_company"),
            "COMPLETE",
        )
        .when(F.isnotnull("erp_link"), "LINKED_INCOMPLETE")
        .when(needs_review, "UNLINKED_INVESTIGATE")
        .otherwise("UNLINKED_OK")
    )
    return (
        lookup_join(
            lookup_join(accounts, order_counts, "erp_link"), customers, "erp_link"
        )
        .select(
            "account_id",
            "account_name",
            "erp_link",
            coalesce_zero("won_deals").alias("won_deals"),
            coalesce_zero("won_amount", MONEY_TYPE).alias("won_amount"),
            coalesce_zero("erp_orders").alias("erp_orders"),
            days_in_crm.alias("days_in_crm"),
            status.alias("status"),
        )
        .withColumn("urgency", decode("status", STATUS_URGENCY_ORDER))
    )
