"""Full ticket classification, with each reply validated against the allowed values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.json_values import json_boolean, json_elements, json_string
from millrace.functions.text import case_when
from millrace.operators.classify import Classifier, render_prompt
from millrace.operators.joins import lookup_join
from millrace.operators.ranking import latest_per_key
from millrace.operators.reshape import (
    compute_once,
    join_string_arrays,
    parse_json_objects,
)
from millrace.plans.tickets import taxonomy
from millrace.plans.tickets.replies import VERSION_KEYS
from millrace.sources.raw import Source, read_raw
from millrace.sources.stored import StoredTable
from millrace.sources.workspace import materialize, resolve_output_folder

# Maps each field to its allowed values, or to a regular expression that must match the entire value.
AllowedValues = Mapping[str, Sequence[str] | str]

REPLY_FIELDS = (
    "division",
    "issue_type",
    "priority",
    "priority_reasoning",
    "routing_queue",
    "product_family",
    "customer_segment",
    "sla_flag",
    "escalation_indicators",
    "suggested_response_template",
)


def ticket_full_classification(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    classifier: Classifier | None = None,
    template: str = taxonomy.PROMPT_TEMPLATE,
    allowed: AllowedValues = taxonomy.FULL_REPLY_ALLOWED_VALUES,
    runs: int = 3,
    max_attempts: int = 3,
) -> DataFrame:
    """Classify the latest version of each ticket on all ten fields, retrying until a reply passes validation.

    Each of the ``runs`` makes one attempt per version that has no accepted reply and fewer than ``max_attempts``
    attempts, including those from earlier calls. Without a ``classifier``, the n-th attempt replays the ticket's
    n-th recorded reply.
    """
    table = _attempts_table(spark, resolve_output_folder(spark, out_dir))
    latest_df = latest_per_key(
        read_raw(spark, source, "support_tickets"), ["ticket_id"], "received_at"
    )
    prompt_or_replies = (
        render_prompt(template) if classifier else F.col("model_replies.predicted")
    )
    reply = (
        classifier(F.col("given"))
        if classifier
        else F.try_element_at("given", "attempts")
    )
    tickets_df = materialize(
        latest_df.select(*VERSION_KEYS, prompt_or_replies.alias("given")), "tickets"
    )

    for _ in range(runs):
        pending_df = _get_pending_tickets(tickets_df, table).filter(
            F.col("attempts") <= max_attempts
        )
        table.append(
            validate_replies(
                pending_df.select(*VERSION_KEYS, "attempts", reply.alias("reply")),
                allowed,
            )
        )

    last_attempts_df = latest_per_key(table.read(), VERSION_KEYS, "attempts").join(
        tickets_df, list(VERSION_KEYS), "left_semi"
    )
    return join_string_arrays(
        last_attempts_df.select("ticket_id", "accepted", "attempts", *REPLY_FIELDS)
    )


def get_rejected_replies(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return every reply that ``ticket_full_classification`` rejected, with the rejection ``reason``."""
    return (
        _attempts_table(spark, out_dir)
        .read()
        .filter("NOT accepted")
        .select(*VERSION_KEYS, "attempts", "reply", "reason")
    )


def validate_replies(replies_df: DataFrame, allowed: AllowedValues) -> DataFrame:
    """Validate each ``reply``, adding an ``accepted`` flag and either its ten fields or the rejection ``reason``."""
    field_exprs = {field: json_string("_reply", field) for field in REPLY_FIELDS}
    field_exprs["sla_flag"] = json_boolean("_reply", "sla_flag")
    indicators = json_elements("_reply", "escalation_indicators")
    field_exprs["escalation_indicators"] = F.transform(
        indicators, lambda element: json_string(element)
    )
    fields_struct = F.struct(
        *(value.alias(field) for field, value in field_exprs.items())
    )

    def is_allowed(field: str, value: Column) -> Column:
        rule = allowed.get(field)
        if rule is None:
            return value.isNotNull()
        return (
            value.rlike(rf"(?s)\A(?:{rule})\z")
            if isinstance(rule, str)
            else value.isin(list(rule))
        )

    def is_invalid(field: str) -> Column:
        value = F.col("_fields")[field]
        elements = value if field == "escalation_indicators" else F.array(value)
        return ~F.forall(
            elements, lambda element: is_allowed(field, element)
        ).eqNullSafe(True)

    parse_checks = [
        (F.isnull("reply"), "no reply"),
        (F.isnull("_reply"), "not a JSON object"),
    ]
    reason = case_when(
        [
            *parse_checks,
            *(
                (is_invalid(field), f"{field} is missing or not allowed")
                for field in REPLY_FIELDS
            ),
        ]
    )
    validated_df = compute_once(
        parse_json_objects(replies_df, _reply="reply"), "_fields", fields_struct
    ).withColumn("reason", reason)
    is_accepted = F.isnull("reason")
    validated_df = validated_df.withColumns(
        {"accepted": is_accepted, "_fields": F.when(is_accepted, F.col("_fields"))}
    )
    return validated_df.select(*replies_df.columns, "accepted", "reason", "_fields.*")


def _get_pending_tickets(tickets_df: DataFrame, table: StoredTable) -> DataFrame:
    """Return the tickets without an accepted reply, with ``attempts`` set to the next attempt number."""
    if not table.exists():
        return tickets_df.withColumn("attempts", F.lit(1))
    history_df = (
        table.read()
        .groupBy(*VERSION_KEYS)
        .agg(F.max("attempts").alias("made"), F.bool_or("accepted").alias("done"))
    )
    pending_df = lookup_join(tickets_df, history_df, VERSION_KEYS).filter(
        "done IS NOT TRUE"
    )
    return pending_df.withColumn("attempts", F.coalesce("made", F.lit(0)) + 1)


def _attempts_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the attempts table. Accepted and rejected replies share it so that each run is written atomically."""
    return StoredTable(spark, f"{folder}/ticket_classifications")
