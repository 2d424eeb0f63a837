"""Cleaned ERP and CRM models and the two reporting models built on them.

String comparisons are exact: case, whitespace and leading zeros matter. Currencies are never converted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import month_start
from millrace.functions.numbers import MONEY_TYPE, coalesce_zero, sum_where
from millrace.functions.text import decode
from millrace.operators.joins import lookup_join, salted_join, left_join_children
from millrace.sources import master_codes
from millrace.sources.raw import Source, read_raw

# Mappings from ERP codes to display names.
INDUSTRIES = {
    "MACH": "Machinery",
    "META": "Metals",
    "AUTO": "Automotive",
    "ELEC": "Electronics",
    "CHEM": "Chemicals",
    "TECH": "Technology",
}
CUSTOMER_TYPES = {"ZDOM": "Domestic", "ZINT": "International"}
MATERIAL_TYPES = {
    "FERT": "Finished Goods",
    "ROH": "Raw Material",
    "HALB": "Semi-Finished",
}

# Mapping from CRM stage to category; unlisted stages default to EARLY_STAGE.
WON, LOST = "Closed Won", "Closed Lost"
STAGE_CATEGORIES = {
    WON: "WON",
    LOST: "LOST",
    "Negotiation": "LATE_STAGE",
    "Proposal": "LATE_STAGE",
}

# Customer engagement status, keyed by (has orders, has won deals).
ENGAGEMENT_STATUSES = {
    (True, True): "Active - Both Systems",
    (True, False): "Active - ERP Only",
    (False, True): "Active - CRM Only",
    (False, False): "Inactive",
}

# Decimal type for sums of quantity (scale 3) times price (scale 2).
LINE_AMOUNT_TYPE = "decimal(38,5)"


def is_won() -> Column:
    """Return a condition that is true for won opportunities."""
    return F.col("stage_name") == WON


def line_total() -> Column:
    """Return an order line's value before discount."""
    return F.col("quantity") * F.col("unit_price")


def line_weight() -> Column:
    """Return an order line's weight. Requires ``gross_weight`` from the material lookup."""
    return F.col("quantity") * F.col("gross_weight")


def customer_master(spark: SparkSession, source: Source) -> DataFrame:
    """Return ERP customers enriched with country name, company, decoded codes and linked CRM account.

    Companies are joined on country code. Multiple companies in a country, or accounts that share an ERP link,
    produce duplicate customer rows, which the build's uniqueness test reports.
    """
    codes = read_raw(spark, source, "master_codes")
    account_columns = (
        "account_id",
        "account_name",
        "industry",
        "annual_revenue",
        "owner_name",
        "created_date",
    )
    accounts = read_raw(spark, source, "crm_accounts").select(
        F.col("erp_link").alias("customer_number"),
        *(F.col(name).alias(f"crm_{name}") for name in account_columns),
    )
    return (
        left_join_children(
            read_raw(spark, source, "erp_customers"),
            accounts,
            "customer_number",
            "crm_account_id",
        )
        .join(master_codes.get_countries(codes), "country_code", "left")
        .join(master_codes.companies(codes), "country_code", "left")
        .select(
            "customer_number",
            "customer_name",
            "customer_name_2",
            "street",
            "city",
            "postal_code",
            "country_code",
            "country_name",
            decode("industry_code", INDUSTRIES, F.col("industry_code")).alias(
                "industry_name"
            ),
            decode("account_group", CUSTOMER_TYPES, "Other").alias("customer_type"),
            "company_code",
            "company_name",
            "company_currency",
            *(f"crm_{name}" for name in account_columns),
            F.isnotnull("crm_account_id").alias("is_linked"),
        )
    )


def order_lines_enriched(spark: SparkSession, source: Source) -> DataFrame:
    """Return order lines with their header, material, value and weight. Lines without an order are dropped."""
    line_columns = (
        "line_item_id",
        "order_id",
        "item_number",
        "material_number",
        "quantity",
        "unit_price",
        "plant_id",
    )
    header_columns = (
        "order_date",
        "customer_number",
        "order_type",
        "company_code",
        "currency",
        "net_value",
    )
    lines = read_raw(spark, source, "order_lines").select(*line_columns)
    headers = read_raw(spark, source, "sales_orders").select(
        "order_id", *header_columns
    )
    return (
        salted_join(lines, headers, "order_id", "line_item_id")
        .join(
            master_codes.materials(read_raw(spark, source, "master_codes")),
            "material_number",
            "left",
        )
        .select(
            *line_columns,
            *header_columns,
            "material_description",
            "material_group",
            "unit_of_measure",
            "weight_unit",
            decode("material_type", MATERIAL_TYPES, F.col("material_type")).alias(
                "material_type_name"
            ),
            line_total().alias("line_total"),
            line_weight().alias("total_weight"),
        )
    )


def opportunity_enriched(spark: SparkSession, source: Source) -> DataFrame:
    """Return opportunities with stage category, days to close, account and primary contact. Orphans are dropped."""
    contact = F.col("contact")
    accounts = (
        read_raw(spark, source, "crm_accounts")
        .withColumn("contact", _primary_contact())
        .select(
            "account_id",
            "account_name",
            "erp_link",
            "industry",
            "billing_country",
            "owner_name",
            F.concat(contact.first_name, F.lit(" "), contact.last_name).alias(
                "contact_name"
            ),
            contact.email.alias("contact_email"),
            contact.title.alias("contact_title"),
        )
    )
    deals = read_raw(spark, source, "crm_opportunities").select(
        "opportunity_id",
        "opportunity_name",
        "account_id",
        "amount",
        "stage_name",
        "close_date",
        "created_date",
        decode("stage_name", STAGE_CATEGORIES, "EARLY_STAGE").alias("stage_category"),
        F.datediff("close_date", "created_date").alias("days_to_close"),
    )
    return salted_join(deals, accounts, "account_id", "opportunity_id")


def customer_360(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's ERP order metrics, CRM deal metrics and engagement status."""
    lines = order_lines_enriched(spark, source)
    deals = opportunity_enriched(spark, source)
    return summarize_customers(customer_master(spark, source), lines, deals)


def revenue_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly ERP order revenue, CRM won revenue and their variance per customer."""
    order_totals = (
        read_raw(spark, source, "order_lines")
        .join(
            master_codes.materials(read_raw(spark, source, "master_codes")),
            "material_number",
            "left",
        )
        .groupBy("order_id")
        .agg(
            F.sum(line_total()).alias("line_total"),
            F.sum(line_weight()).alias("total_weight"),
        )
    )
    sales = read_raw(spark, source, "sales_orders").join(order_totals, "order_id")
    return summarize_revenue(
        read_raw(spark, source, "erp_customers"),
        sales,
        opportunity_enriched(spark, source),
    )


def summarize_customers(
    customers: DataFrame, lines: DataFrame, deals: DataFrame
) -> DataFrame:
    """Build ``customer_360`` from the three cleaned models. Duplicate customer rows get identical metrics."""
    order_metrics = lines.groupBy("customer_number").agg(
        F.count("*").alias("order_lines"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("material_number").alias("unique_materials"),
        F.sum("line_total").alias("order_value"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    deal_metrics = deals.groupBy(F.col("erp_link").alias("customer_number")).agg(
        F.count("*").alias("opportunities"),
        F.count_if(is_won()).alias("won_deals"),
        sum_where(is_won(), "amount").alias("won_revenue"),
        F.avg(F.when(is_won(), F.col("days_to_close"))).alias("avg_days_to_close"),
        sum_where(~F.col("stage_category").isin("WON", "LOST"), "amount").alias(
            "open_amount"
        ),
    )
    # Use the line count so Spark can prune the distinct order count when only the status is selected.
    has_orders = coalesce_zero("order_lines") > 0
    has_won_deals = coalesce_zero("won_deals") > 0
    engagement_status = (
        F.when(has_orders & has_won_deals, ENGAGEMENT_STATUSES[True, True])
        .when(has_orders, ENGAGEMENT_STATUSES[True, False])
        .when(has_won_deals, ENGAGEMENT_STATUSES[False, True])
        .otherwise(ENGAGEMENT_STATUSES[False, False])
    )
    return lookup_join(
        lookup_join(customers, order_metrics, "customer_number"),
        deal_metrics,
        "customer_number",
    ).select(
        "customer_number",
        "company_code",
        "crm_account_id",
        "customer_name",
        coalesce_zero("total_orders").alias("total_orders"),
        coalesce_zero("unique_materials").alias("unique_materials"),
        coalesce_zero("order_value", LINE_AMOUNT_TYPE).alias("order_value"),
        "first_order",
        "last_order",
        coalesce_zero("opportunities").alias("opportunities"),
        coalesce_zero("won_deals").alias("won_deals"),
        coalesce_zero("won_revenue", MONEY_TYPE).alias("won_revenue"),
        "avg_days_to_close",
        coalesce_zero("open_amount", MONEY_TYPE).alias("open_amount"),
        engagement_status.alias("engagement_status"),
    )


def summarize_revenue(
    customers: DataFrame, lines: DataFrame, deals: DataFrame
) -> DataFrame:
    """Build ``revenue_summary`` from the three cleaned models. ``lines`` may be pre-aggregated per order."""
    measures = [
        F.count_distinct("order_id").alias("erp_orders"),
        F.sum("total_weight").alias("total_weight"),
    ]
    customer_names = customers.select("customer_number", "customer_name").distinct()
    has_erp_value = F.isnotnull("erp_sum")
    has_crm_value = F.isnotnull("crm_sum")
    data_source = (
        F.when(has_erp_value & has_crm_value, "Both Systems")
        .when(has_erp_value, "ERP Only")
        .otherwise("CRM Only")
    )
    return lookup_join(
        join_monthly_revenue(lines, deals, measures), customer_names, "customer_number"
    ).select(
        "customer_number",
        "customer_name",
        "revenue_month",
        "currency",
        "company_code",
        coalesce_zero("erp_orders").alias("erp_orders"),
        "erp_revenue",
        coalesce_zero("total_weight", "decimal(38,6)").alias("total_weight"),
        coalesce_zero("crm_deals").alias("crm_deals"),
        "crm_revenue",
        "revenue_variance",
        data_source.alias("data_source"),
    )


def join_monthly_revenue(
    sales: DataFrame, deals: DataFrame, erp_measures: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate ERP ``line_total`` and won CRM ``amount`` by customer and month, then full outer join them.

    The ERP side is also grouped by currency and company, so one month's CRM revenue can repeat across rows.
    ``in_erp`` and ``in_crm`` indicate which sides are present; ``erp_sum`` and ``crm_sum`` are null if there are
    no values to sum.
    """
    erp_monthly = sales.groupBy(
        "customer_number",
        month_start("order_date").alias("revenue_month"),
        "currency",
        "company_code",
    ).agg(
        F.lit(True).alias("in_erp"), F.sum("line_total").alias("erp_sum"), *erp_measures
    )
    crm_monthly = (
        deals.filter(is_won() & F.isnotnull("erp_link"))
        .groupBy(
            F.col("erp_link").alias("customer_number"),
            month_start("close_date").alias("revenue_month"),
        )
        .agg(F.count("*").alias("crm_deals"), F.sum("amount").alias("crm_sum"))
    )
    erp_revenue = coalesce_zero("erp_sum", LINE_AMOUNT_TYPE)
    crm_revenue = coalesce_zero("crm_sum", MONEY_TYPE)
    return erp_monthly.join(
        crm_monthly, ["customer_number", "revenue_month"], "full"
    ).withColumns(
        {
            "in_erp": F.isnotnull("in_erp"),
            "in_crm": F.isnotnull("crm_deals"),
            "erp_revenue": erp_revenue,
            "crm_revenue": crm_revenue,
            "revenue_variance": (erp_revenue - crm_revenue).cast(LINE_AMOUNT_TYPE),
        }
    )


def _primary_contact() -> Column:
    """Return the account's contact with the lowest id. Null ids sort last and ties are broken by array position."""
    sortable_contacts = F.transform(
        "contacts",
        lambda contact, index: F.struct(
            contact.contact_id.isNull(),
            contact.contact_id,
            index,
            contact.alias("contact"),
        ),
    )
    return F.array_min(sortable_contacts)["contact"]
