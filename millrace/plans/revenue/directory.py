"""Name search over CRM contacts and ERP customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.operators.reshape import explode_structs
from millrace.operators.search import SearchIndex
from millrace.sources.raw import Source, read_raw
from millrace.sources.workspace import resolve_output_folder


def contact_directory_search(
    spark: SparkSession,
    source: Source,
    queries: DataFrame | None = None,
    out_dir: str | None = None,
    k: int = 5,
    where: Column | str = "email IS NOT NULL",
) -> DataFrame:
    """Return the top ``k`` contacts by name match for each ``query_text``, among those matching the ``where`` filter.

    By default, queries come from ``agent_runs`` and only contacts with an email address are returned.
    """
    if queries is None:
        queries = read_raw(spark, source, "agent_runs").select(
            F.col("input_query").alias("query_text")
        )
    keys = ["account_id", "contact_no"]
    attributes = ["display_name", "email", "title", "account_name"]
    accounts = read_raw(spark, source, "crm_accounts")
    contacts = explode_structs(
        accounts, "contacts", ["account_id", "account_name"], "contact_no"
    )
    contacts = contacts.withColumn(
        "display_name", F.concat_ws(" ", "first_name", "last_name")
    )

    index = SearchIndex(
        spark, f"{resolve_output_folder(spark, out_dir)}/contact_index", keys
    )
    index.rebuild(
        contacts.select(*keys, *attributes, F.col("display_name").alias("text"))
    )
    return index.search(queries, k, where).select(
        "query_text", "result_rank", *keys, *attributes, "score"
    )


def erp_link_suggestions(
    spark: SparkSession, source: Source, out_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Suggest the top ``k`` ERP customers by name match for each account with a null or orphaned ``erp_link``.

    An account whose name shares no token with any customer name gets no suggestions.
    """
    customers = read_raw(spark, source, "erp_customers")
    full_name = F.concat_ws(" ", "customer_name", "customer_name_2")
    index = SearchIndex(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/customer_index",
        ["customer_number"],
    )
    index.rebuild(
        customers.select("customer_number", "customer_name", full_name.alias("text"))
    )

    valid_links = customers.select(F.col("customer_number").alias("erp_link"))
    unmatched_accounts = lookup_join(
        read_raw(spark, source, "crm_accounts"), valid_links, "erp_link", "left_anti"
    )
    unmatched_accounts = unmatched_accounts.withColumn(
        "query_text", F.col("account_name")
    )
    return lookup_join(
        unmatched_accounts, index.search(unmatched_accounts, k), "query_text", "inner"
    ).select(
        "account_id",
        "account_name",
        "erp_link",
        "result_rank",
        "customer_number",
        "customer_name",
        "score",
    )
