"""Common queries on customers, deals and contacts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.joins import salted_join, left_join_children
from millrace.operators.ranking import top_k_with_ties
from millrace.operators.reshape import explode_structs
from millrace.sources.raw import Source, read_raw


def customers_with_recent_orders(
    spark: SparkSession, source: Source, since: date = date(2026, 1, 1)
) -> DataFrame:
    """Left join customers to their orders on or after ``since``. A customer with no such orders keeps one row."""
    recent_orders = read_raw(spark, source, "sales_orders").filter(
        F.col("order_date") >= since
    )
    return left_join_children(
        read_raw(spark, source, "erp_customers").select(
            "customer_number", "customer_name"
        ),
        recent_orders.select("customer_number", "order_id", "order_date"),
        "customer_number",
        child_id="order_id",
    ).select("customer_number", "order_id", "customer_name", "order_date")


def top_deals_per_owner(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Return the top ``k`` deals by amount for each account owner. Ties share a rank and are all kept."""
    owners = read_raw(spark, source, "crm_accounts").select("account_id", "owner_name")
    deals = read_raw(spark, source, "crm_opportunities").filter(F.isnotnull("amount"))
    deals_with_owner = salted_join(deals, owners, "account_id", "opportunity_id")
    deals_with_owner = deals_with_owner.select(
        "opportunity_id", "owner_name", "account_id", "stage_name", "amount"
    )
    return top_k_with_ties(deals_with_owner, ["owner_name"], "amount", k, "deal_rank")


def register_contact_lookup(accounts: DataFrame) -> None:
    """Register a temporary SQL table function, used as ``SELECT * FROM contacts_by_email('someone@example.com')``."""
    contacts = explode_structs(
        accounts, "contacts", ["account_id", "account_name"], "contact_no"
    )
    contacts.createOrReplaceTempView("crm_contacts")
    accounts.sparkSession.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION contacts_by_email(address STRING) RETURNS TABLE
        RETURN SELECT account_id, contact_no, account_name, contact_id, first_name, last_name, title, phone
               FROM crm_contacts WHERE email = address""")


def contact_lookup(
    spark: SparkSession, source: Source, email: str = "buying@cooperative.example"
) -> DataFrame:
    """Return contacts that match ``email`` exactly. It is a bound parameter, so quotes and wildcards are literal."""
    register_contact_lookup(read_raw(spark, source, "crm_accounts"))
    return spark.sql("SELECT * FROM contacts_by_email(:email)", args={"email": email})
