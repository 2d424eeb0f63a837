"""Ticket routing. Classification can be expensive, so each response is persisted once and read from the table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.defaults import AS_OF
from millrace.functions.dates import timestamp_ntz_literal
from millrace.operators.classify import Classifier, classify, parse_responses
from millrace.operators.joins import lookup_join
from millrace.operators.ranking import latest_per_key, top_per_group
from millrace.operators.reshape import (
    join_string_arrays,
    parse_json_objects,
    union_by_name,
)
from millrace.plans.tickets import taxonomy
from millrace.sources.raw import Source, read_raw
from millrace.sources.stored import StoredTable
from millrace.sources.workspace import resolve_output_folder


class TicketRoutingStore:
    """Classifies tickets and persists the results. Reads return the latest classification per ticket."""

    def __init__(
        self, spark: SparkSession, folder: str, classifier: Classifier, template: str
    ):
        self.table = StoredTable(spark, f"{folder}/routed_tickets")
        self.classifier = classifier
        self.template = template

    def route(
        self, ticket_versions: DataFrame, as_of: datetime, skip_same_text: bool = False
    ) -> None:
        """Classify and store each ticket's latest version, unless it is stale or already has a parseable response."""
        pending_df = latest_per_key(ticket_versions, ["ticket_id"], "received_at")
        action = F.lit("NEW")
        if self.table.exists():
            stored_struct = F.struct("received_at", "ticket_text", "readable").alias(
                "stored"
            )
            joined_df = lookup_join(
                pending_df,
                self._current().select("ticket_id", stored_struct),
                "ticket_id",
            )
            is_new = F.isnull("stored.received_at")
            is_changed = F.col("received_at") > F.col("stored.received_at")
            if skip_same_text:
                is_changed &= ~F.col("ticket_text").eqNullSafe(
                    F.col("stored.ticket_text")
                )
            needs_retry = (
                F.col("received_at") >= F.col("stored.received_at")
            ) & ~F.col("stored.readable")
            pending_df = joined_df.filter(is_new | is_changed | needs_retry)
            action = F.when(is_new, "NEW").otherwise("CHANGED")
        self.table.append(self.classified(pending_df, as_of, action))

    def classified(
        self, tickets: DataFrame, as_of: datetime, action: Column
    ) -> DataFrame:
        """Run the classifier on each row and return the records to persist."""
        responses_df = classify(
            tickets, self.classifier, self.template, "classification"
        )
        return parse_json_objects(responses_df, _reply="classification").select(
            "ticket_id",
            "received_at",
            "ticket_text",
            "classification",
            F.isnotnull("_reply").alias("readable"),
            timestamp_ntz_literal(as_of).alias("classified_at"),
            action.alias("action"),
        )

    def read(self, schema: StructType | str = taxonomy.ROUTING_SCHEMA) -> DataFrame:
        """Return one row per ticket, with the classification parsed into typed columns."""
        return parse_responses(self._current(), "classification", schema)

    def _current(self) -> DataFrame:
        newest_first = [
            F.desc("received_at"),
            F.desc("readable"),
            F.desc("classified_at"),
        ]
        return top_per_group(
            self.table.read(), ["ticket_id"], newest_first, 1, "_place"
        ).drop("_place")


def ticket_routing(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    classifier: Classifier = taxonomy.route_by_keywords,
    template: str = taxonomy.PROMPT_TEMPLATE,
    schema: str = taxonomy.ROUTING_SCHEMA,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Classify the latest version of every ticket once, and return the routed table with the fields in ``schema``."""
    store = TicketRoutingStore(
        spark, resolve_output_folder(spark, out_dir), classifier, template
    )
    store.route(read_raw(spark, source, "support_tickets"), as_of)
    response_schema = StructType.fromDDL(schema)
    return join_string_arrays(
        store.read(response_schema).select(
            "ticket_id", "received_at", *response_schema.names, "classified_at"
        )
    )


def ticket_routing_incremental(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    classifier: Classifier = taxonomy.route_by_keywords,
    template: str = taxonomy.PROMPT_TEMPLATE,
    as_of: datetime = AS_OF,
    hours: int = 24,
) -> DataFrame:
    """Nightly run: classify only the tickets that are new, or whose text changed, in the last ``hours`` hours.

    The first run backfills the table from earlier tickets. Returns every ticket marked as NEW, CHANGED or KEPT.
    """
    window_start = as_of - timedelta(hours=hours)
    tickets = read_raw(spark, source, "support_tickets")
    received_at = F.col("received_at")
    store = TicketRoutingStore(
        spark, resolve_output_folder(spark, out_dir), classifier, template
    )
    if not store.table.exists():
        store.route(
            tickets.filter(received_at < timestamp_ntz_literal(window_start)),
            window_start,
        )
    recent_df = tickets.filter(
        received_at.between(
            timestamp_ntz_literal(window_start), timestamp_ntz_literal(as_of)
        )
    )
    store.route(recent_df, as_of, skip_same_text=True)
    action = F.when(
        F.col("classified_at") == timestamp_ntz_literal(as_of), F.col("action")
    ).otherwise("KEPT")
    return store.read().select(
        "ticket_id", "priority", "classified_at", action.alias("action")
    )


def routing_distribution(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Count routed tickets per priority and queue. The routed table is built only if missing from ``out_dir``."""
    store = TicketRoutingStore(
        spark,
        resolve_output_folder(spark, out_dir),
        taxonomy.route_by_keywords,
        taxonomy.PROMPT_TEMPLATE,
    )
    if not store.table.exists():
        store.route(read_raw(spark, source, "support_tickets"), AS_OF)
    counts_df = (
        store.read()
        .groupBy("priority", "routing_queue")
        .agg(F.count("*").alias("tickets"))
    )
    return counts_df.withColumns(
        {
            "priority_tickets": F.sum("tickets").over(Window.partitionBy("priority")),
            "queue_tickets": F.sum("tickets").over(Window.partitionBy("routing_queue")),
        }
    )


def ticket_cascade(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    cheap: Classifier = taxonomy.triage_full_text,
    strong: Classifier = taxonomy.triage_unquoted,
    template: str = taxonomy.PROMPT_TEMPLATE,
) -> DataFrame:
    """Triage every ticket with ``cheap``, then reclassify urgent ones with ``strong``, whose result takes precedence."""
    folder = resolve_output_folder(spark, out_dir)
    tickets = read_raw(spark, source, "support_tickets").drop(
        "expected_output", "model_replies"
    )
    triaged_df = classify(
        latest_per_key(tickets, ["ticket_id"], "received_at"), cheap, template, "reply"
    )
    first_pass_df = (
        parse_responses(
            StoredTable(spark, f"{folder}/triaged_tickets").replace(triaged_df),
            "reply",
            "priority string",
        )
        .withColumn("first_priority", F.col("priority"))
        .withColumn(
            "rechecked",
            F.coalesce(
                F.col("priority").isin(*taxonomy.URGENT_PRIORITIES), F.lit(False)
            ),
        )
    )
    triage_cols = ["ticket_id", "first_priority", "rechecked"]
    rechecked_df = classify(
        first_pass_df.filter("rechecked"), strong, template, "reply"
    ).select(*triage_cols, "reply")
    rechecked_df = StoredTable(spark, f"{folder}/rechecked_tickets").replace(
        rechecked_df
    )
    final_df = union_by_name(
        [
            first_pass_df.filter(~F.col("rechecked")),
            parse_responses(rechecked_df, "reply", "priority string"),
        ]
    )
    return final_df.select(*triage_cols, F.col("priority").alias("final_priority"))
