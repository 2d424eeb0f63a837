"""Parse recorded replies from external models and check them against the allowed values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.json_values import (
    json_elements,
    json_string,
    json_value,
    may_contain_any,
)
from millrace.functions.numbers import ratio
from millrace.operators.classify import parse_responses
from millrace.operators.reshape import (
    join_string_arrays,
    explode_structs,
    parse_json_objects,
)
from millrace.plans.tickets.taxonomy import (
    ALLOWED_VALUES,
    CRITICAL,
    ESCALATION_KEYWORDS,
    REPLY_SCHEMA,
)
from millrace.sources.raw import Source, read_raw

VERSION_KEYS = ("ticket_id", "received_at")
REPLY_KEYS = (*VERSION_KEYS, "reply_no", "model_name")


def get_recorded_replies(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per reply, with ``predicted`` and ``expected_output``. Ticket rows are deduplicated first."""
    versions_df = (
        read_raw(spark, source, "support_tickets")
        .filter(F.array_size("model_replies") > 0)
        .select(*VERSION_KEYS, "expected_output", "model_replies")
        .distinct()
    )
    return explode_structs(
        versions_df, "model_replies", [*VERSION_KEYS, "expected_output"], "reply_no"
    )


def get_labelled_replies(spark: SparkSession, source: Source) -> DataFrame:
    """Return the test cases: replies to tickets that have a ground-truth label."""
    return get_recorded_replies(spark, source).filter(F.isnotnull("expected_output"))


def parse_test_cases(test_cases_df: DataFrame) -> DataFrame:
    """Add the variant columns ``label`` and ``reply`` that the scoring expressions compare."""
    return parse_json_objects(test_cases_df, label="expected_output", reply="predicted")


def model_reply_parse(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each reply into the ten typed fields. Truncated JSON or JSON wrapped in prose is flagged as unparseable."""
    replies_df = get_recorded_replies(spark, source).select(*REPLY_KEYS, "predicted")
    return join_string_arrays(
        parse_responses(replies_df, "predicted", REPLY_SCHEMA).drop("predicted")
    )


def enum_adherence(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fraction of replies that exactly match an allowed value, per model and field."""

    def is_allowed(value: Column, allowed: tuple[str, ...]) -> Column:
        return F.coalesce(
            json_value(value, as_type="string").isin(*allowed), F.lit(False)
        )

    field_checks = {
        field: is_allowed(json_value("reply", field), allowed)
        for field, allowed in ALLOWED_VALUES.items()
    }
    field_checks["escalation_indicators"] = F.forall(
        json_elements("reply", "escalation_indicators"),
        lambda value: is_allowed(value, tuple(ESCALATION_KEYWORDS)),
    )
    return (
        parse_json_objects(get_recorded_replies(spark, source), reply="predicted")
        .groupBy("model_name")
        .agg(
            F.count("*").alias("replies"),
            *(F.count_if(check).alias(field) for field, check in field_checks.items()),
        )
        .unpivot(["model_name", "replies"], list(field_checks), "field", "adherent")
        .select(
            "model_name",
            "field",
            "replies",
            "adherent",
            ratio("adherent", "replies").alias("adherence"),
        )
    )


def critical_misses(
    spark: SparkSession, source: Source, include_unanswered: bool = False
) -> DataFrame:
    """Return the false negatives: replies that predict a different priority for a ticket labelled critical.

    Set ``include_unanswered`` to also return replies with no predicted priority.
    """
    test_cases_df = get_labelled_replies(spark, source).filter(
        may_contain_any("expected_output", CRITICAL)
    )
    test_cases_df = parse_test_cases(test_cases_df).filter(
        json_string("label", "priority") == CRITICAL
    )
    test_cases_df = test_cases_df.select(
        *REPLY_KEYS, json_string("reply", "priority").alias("predicted_priority")
    )
    return test_cases_df.filter(
        F.coalesce(F.col("predicted_priority") != CRITICAL, F.lit(include_unanswered))
    )
