"""Upserts and validated updates of stored reseller orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.defaults import AS_OF
from millrace.functions.dates import timestamp_ntz_literal
from millrace.operators.changes import SafeDivision
from millrace.operators.ranking import latest_per_key
from millrace.operators.reshape import union_by_name
from millrace.operators.validation import accepted, validate_rows
from millrace.plans.feed.loads import open_feed_table
from millrace.plans.feed.rules import CHECKED_ORDER_RULES, ORDER_RULES, RESTATED_COLUMNS
from millrace.session import run_concurrently
from millrace.sources.raw import Source, read_raw
from millrace.sources.stored import StoredTable
from millrace.sources.workspace import cached, resolve_output_folder


def order_merge_upsert(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    changes_from: datetime = datetime(2026, 6, 1),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Upsert the feed rows received since ``changes_from`` into the orders table, and return that table.

    The latest parseable row per order is staged. It updates the amount and status of an existing order, even if
    other fields are missing, and is inserted otherwise. The first run initializes the table from the earlier feed.
    Later runs are incremental: they skip rows that were already processed or are superseded by a merged row.
    """
    folder = resolve_output_folder(spark, out_dir)
    feed_df = read_raw(spark, source, "order_feed")
    is_change = F.col("received_at") >= timestamp_ntz_literal(changes_from)
    table = open_feed_table(spark, folder, "merged_orders", ORDER_RULES, as_of)
    if not (table.rows.exists() and table.errors.exists()):
        table.insert(feed_df.filter(~is_change))

    processed = StoredTable(spark, f"{folder}/merged_feed_rows")
    new_df = processed.missing(feed_df.filter(is_change), ["feed_id"])
    with cached(
        validate_rows(
            new_df, ORDER_RULES.for_changes(["order_id"]), ["feed_id", "batch_id"]
        )
    ) as validated_df:
        candidates_df = accepted(validated_df).withColumn("fresh", F.lit(True))
        if processed.exists():
            candidates_df = union_by_name(
                [
                    candidates_df,
                    processed.read().join(candidates_df, "order_id", "left_semi"),
                ]
            )
        latest_df = (
            latest_per_key(candidates_df, ["order_id"], "feed_id")
            .filter("fresh")
            .drop("fresh")
        )
        staged_df, _ = run_concurrently(
            spark,
            lambda: StoredTable(spark, f"{folder}/staged_order_changes").replace(
                latest_df
            ),
            lambda: table.log(validated_df, "STAGE"),
        )
        table.merge(staged_df, ["order_id"], RESTATED_COLUMNS)
        # Mark rows as processed last: if the job fails earlier, a retry merges the same changes to the same values.
        processed.append(
            validated_df.select(
                "feed_id",
                F.when(F.isnull("error"), F.col("order_id")).alias("order_id"),
            )
        )
    return table.rows.read().select("feed_id", *ORDER_RULES.names, "action")


def order_checked_update(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    status: str = "PENDING",
    free_units: int = 8,
    strict: bool = False,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load the valid orders, then divide the amount of those in ``status`` by their quantity minus ``free_units``.

    An order whose update would divide by zero or violate the check constraint is logged and keeps its old amount.
    With ``strict``, any such order aborts the whole update instead.
    """
    table = open_feed_table(
        spark,
        resolve_output_folder(spark, out_dir),
        "repriced_orders",
        CHECKED_ORDER_RULES,
        as_of,
    )
    table.reload(read_raw(spark, source, "order_feed"))
    per_paid_unit = SafeDivision(F.col("total_amount"), F.col("quantity") - free_units)
    updated_df = table.update(
        F.col("status") == status, {"total_amount": per_paid_unit}, strict
    )
    outcome = F.coalesce(
        "error.error_code",
        F.when(F.col("action") == "UPDATED", "UPDATED"),
        F.lit("UNTOUCHED"),
    )
    return updated_df.select(
        "feed_id",
        "order_id",
        "quantity",
        F.col("previous.total_amount").alias("old_amount"),
        "total_amount",
        outcome.alias("outcome"),
    )
