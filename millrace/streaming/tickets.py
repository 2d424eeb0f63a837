"""Streaming support ticket jobs: routing and search indexing.

Ticket versions are deduplicated using Spark's state store. Each batch appends the results for its new versions without
reading the output table. Readers select each ticket's latest version, so a late-arriving older one never overrides it.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.classify import Classifier
from millrace.operators.ranking import latest_per_key
from millrace.operators.search import SearchIndex
from millrace.plans.tickets import taxonomy
from millrace.plans.tickets.routing import TicketRoutingStore
from millrace.sources.raw import stream_raw
from millrace.sources.workspace import resolve_output_folder
from millrace.streaming.runner import AVAILABLE_NOW, Pace, append_batches


def stream_ticket_routing(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    classifier: Classifier = taxonomy.route_by_keywords,
    template: str = taxonomy.PROMPT_TEMPLATE,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Classify tickets as they arrive and update the routing table. Duplicate rows do not trigger model calls."""
    folder = resolve_output_folder(spark, out_dir)
    routing_store = TicketRoutingStore(spark, folder, classifier, template)

    def route_batch(batch_df: DataFrame) -> DataFrame:
        latest_df = latest_per_key(batch_df, ["ticket_id"], "received_at")
        return routing_store.classified(
            latest_df, datetime.now(UTC).replace(tzinfo=None), F.lit("ARRIVED")
        )

    tickets_df = _stream_deduplicated_versions(spark, source, pace)
    append_batches(
        tickets_df, routing_store.table, folder, "ticket_routing", pace, route_batch
    )
    return routing_store.read().select(
        "ticket_id", "received_at", "priority", "routing_queue", "sla_flag"
    )


def ticket_index(spark: SparkSession, out_dir: str) -> SearchIndex:
    """Return the search index maintained by ``stream_index_refresh``."""
    return SearchIndex(
        spark, f"{out_dir}/ticket_index", ["ticket_id"], version="received_at"
    )


def stream_index_refresh(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update a search index of each ticket's latest text, writing only new and edited tickets."""
    folder = resolve_output_folder(spark, out_dir)
    index = ticket_index(spark, folder)
    texts_df = _stream_deduplicated_versions(spark, source, pace).select(
        "ticket_id", "received_at", F.col("ticket_text").alias("text")
    )
    append_batches(
        texts_df, index.table, folder, "ticket_index", pace, index.entries_of
    )
    return index.postings()


def _stream_deduplicated_versions(
    spark: SparkSession, source: str, pace: Pace
) -> DataFrame:
    tickets_df = stream_raw(spark, source, "support_tickets", pace.files_per_batch)
    return tickets_df.drop("expected_output", "model_replies").dropDuplicates(
        ["ticket_id", "received_at"]
    )
