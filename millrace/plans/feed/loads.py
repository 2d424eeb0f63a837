"""Feed load jobs: quarantine, repair and replay, and atomic batch inserts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.defaults import AS_OF
from millrace.functions.numbers import MONEY_TYPE, coalesce_zero
from millrace.operators.guarded_table import ValidatedTable
from millrace.operators.joins import lookup_join
from millrace.operators.reshape import union_by_name
from millrace.operators.validation import TableRules
from millrace.plans.feed.rules import (
    CHECKED_ORDER_RULES,
    ORDER_RULES,
    SHIPMENT_PRIORITIES,
    SHIPMENT_RULES,
)
from millrace.sources.raw import Source, read_raw
from millrace.sources.workspace import resolve_output_folder

# Defaults used on replay for a missing customer name and an unknown priority.
UNKNOWN_CUSTOMER = "UNKNOWN"
FALLBACK_PRIORITY = "MEDIUM"


def open_feed_table(
    spark: SparkSession, folder: str, name: str, rules: TableRules, as_of: datetime
) -> ValidatedTable:
    """Return a validated table that identifies rows by ``feed_id`` and retains their ``batch_id``."""
    return ValidatedTable(
        spark, f"{folder}/{name}", rules, "feed_id", as_of, carry=["batch_id"]
    )


def order_quarantine_load(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load valid feed rows into the orders table and invalid rows into its error table, and return their union."""
    table = _load_orders(spark, source, out_dir, as_of)
    loaded_df = table.rows.read().withColumn("accepted", F.lit(True))
    rejected_df = table.errors.read().withColumn("accepted", F.lit(False))
    return union_by_name([loaded_df, rejected_df]).select(
        "feed_id", "accepted", "error_code", "error_column", *ORDER_RULES.names
    )


def order_error_inspect(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load the feed, then return each rejected row with its error, the failing column and the error's frequency."""
    errors_df = _load_orders(spark, source, out_dir, as_of).errors.read()
    error_keys = ["error_code", "error_column"]
    # Small enough to broadcast: at most one row per error code and validated column.
    error_counts_df = F.broadcast(
        errors_df.groupBy(*error_keys).agg(F.count("*").alias("same_errors"))
    )
    original_row = F.col("original_row")
    report_cols = ("order_id", "customer_name", "order_date", "total_amount")
    return lookup_join(errors_df, error_counts_df, error_keys, nulls_match=True).select(
        "feed_id",
        *error_keys,
        "error_message",
        original_row[F.col("error_column")].alias("bad_value"),
        *(original_row[name].alias(f"original_{name}") for name in report_cols),
        "same_errors",
    )


def order_error_replay(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load the feed, then recover the rejected rows that have an amount and are only missing a customer name.

    Returns every feed row as LOADED, RECOVERED or REJECTED.
    """
    table = _load_orders(spark, source, out_dir, as_of)
    table.replay(
        {"customer_name": _customer_name_or_default()},
        where=F.isnotnull("total_amount"),
    )
    return _get_load_outcomes(table).drop("first_error")


def shipment_load_and_recover(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load shipments with check constraints, then replay rejected rows with names, weight signs and priorities fixed."""
    table = open_feed_table(
        spark,
        resolve_output_folder(spark, out_dir),
        "reseller_shipments",
        SHIPMENT_RULES,
        as_of,
    )
    table.insert(read_raw(spark, source, "order_feed"))
    priority = F.col("priority")
    table.replay(
        {
            "customer_name": _customer_name_or_default(),
            "weight_kg": F.regexp_replace("weight_kg", r"\A-(?=[0-9])", ""),
            "priority": F.when(
                ~priority.isin(*SHIPMENT_PRIORITIES), FALLBACK_PRIORITY
            ).otherwise(priority),
        }
    )
    return _get_load_outcomes(table)


def strict_batch_insert(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Insert each batch atomically, and report validation results and committed totals per batch.

    Late-arriving rows of a committed batch form a separate insert. If that fails, it is reported in a separate row.
    """
    table = open_feed_table(
        spark,
        resolve_output_folder(spark, out_dir),
        "strict_orders",
        CHECKED_ORDER_RULES,
        as_of,
    )
    batch_results_df = table.insert_whole_batches(
        read_raw(spark, source, "order_feed"), "batch_id"
    )
    loaded_df = (
        table.rows.read()
        .groupBy("batch_id")
        .agg(F.count("*").alias("rows"), F.sum("total_amount").alias("sum"))
    )
    return union_by_name([loaded_df, batch_results_df.filter("NOT committed")]).select(
        "batch_id",
        F.coalesce("rows", "row_count").alias("row_count"),
        coalesce_zero("bad_rows").alias("bad_rows"),
        F.col("first_bad_row").alias("first_bad_feed_id"),
        F.isnotnull("rows").alias("committed"),
        coalesce_zero("rows").alias("landed_rows"),
        coalesce_zero("sum", MONEY_TYPE).alias("landed_amount"),
    )


def _load_orders(
    spark: SparkSession, source: Source, out_dir: str | None, as_of: datetime
) -> ValidatedTable:
    table = open_feed_table(
        spark,
        resolve_output_folder(spark, out_dir),
        "reseller_orders",
        ORDER_RULES,
        as_of,
    )
    table.insert(read_raw(spark, source, "order_feed"))
    return table


def _customer_name_or_default() -> Column:
    return F.coalesce("customer_name", F.lit(UNKNOWN_CUSTOMER))


def _get_load_outcomes(table: ValidatedTable) -> DataFrame:
    loaded_df = table.rows.read().select(
        "feed_id", "first_error", F.col("action").alias("outcome"), *table.rules.names
    )
    rejected_df = table.errors.read().select(
        "feed_id",
        F.col("error_code").alias("first_error"),
        F.lit("REJECTED").alias("outcome"),
    )
    return union_by_name([loaded_df, rejected_df])
