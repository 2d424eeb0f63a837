"""Streaming upserts from the reseller order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.ranking import latest_per_key
from millrace.operators.validation import accepted, get_rejected_rows, validate_rows
from millrace.plans.feed.rules import ORDER_RULES, RESTATED_COLUMNS
from millrace.session import run_concurrently
from millrace.sources.raw import stream_raw
from millrace.sources.stored import StoredTable
from millrace.sources.workspace import resolve_output_folder
from millrace.streaming.runner import AVAILABLE_NOW, Pace, append_batches


def stream_order_merge(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Validate the feed as it arrives, write rejected rows to an error table, and upsert one row per order.

    Amount and status come from an order's latest valid row, and other columns from its earliest. Rows are ordered by
    ``feed_id``, not by arrival. Orders are held in Spark's state store, so a batch updates only the orders it contains.
    """
    folder = resolve_output_folder(spark, out_dir)
    lineage_columns = ["feed_id", "batch_id"]
    validated_df = validate_rows(
        stream_raw(spark, source, "order_feed", pace.files_per_batch),
        ORDER_RULES,
        lineage_columns,
    )
    rejected_df = get_rejected_rows(validated_df, lineage_columns).withColumn(
        "error_time", F.localtimestamp()
    )
    error_table = StoredTable(spark, f"{folder}/live_orders_errors")
    run_concurrently(
        spark,
        lambda: append_batches(
            _merge_order_changes(accepted(validated_df)),
            _order_state_table(spark, folder),
            folder,
            "order_merge",
            pace,
        ),
        lambda: append_batches(rejected_df, error_table, folder, "order_errors", pace),
    )
    return live_orders(spark, folder)


def live_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the latest stored state of each order maintained by ``stream_order_merge``."""
    return latest_per_key(
        _order_state_table(spark, out_dir).read(), ["order_id"], "versions"
    )


def _order_state_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/live_orders")


def _merge_order_changes(valid_df: DataFrame) -> DataFrame:
    agg_exprs = [
        (F.max_by if name in RESTATED_COLUMNS else F.min_by)(name, "feed_id").alias(
            name
        )
        for name in ORDER_RULES.names
        if name != "order_id"
    ]
    return valid_df.groupBy("order_id").agg(
        *agg_exprs,
        F.min("feed_id").alias("first_feed_id"),
        F.max("feed_id").alias("last_feed_id"),
        F.count("*").alias("versions"),
    )
