"""Classifiers trained on the labelled tickets, for use in place of a hosted model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import timestamp_ntz_literal
from millrace.functions.json_values import json_boolean, json_string
from millrace.functions.numbers import ratio
from millrace.operators import naive_bayes
from millrace.operators.classify import Classifier, classify, parse_responses
from millrace.operators.keyword_cover import STEP_SCHEMA, select_keywords
from millrace.operators.ranking import latest_per_key
from millrace.operators.reshape import parse_json_objects
from millrace.plans.tickets.experiments import get_labelled_versions
from millrace.plans.tickets.taxonomy import CRITICAL, PROMPT_TEMPLATE
from millrace.sources.literals import create_dataframe
from millrace.sources.raw import Source, read_raw
from millrace.sources.stored import StoredTable
from millrace.sources.workspace import resolve_output_folder

# Ground-truth label fields and their data types.
LABEL_TYPES = {
    "priority": "string",
    "division": "string",
    "issue_type": "string",
    "customer_segment": "string",
    "sla_flag": "boolean",
}


def keyword_rule_tuning(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    max_keywords: int = 10,
) -> DataFrame:
    """Build a keyword rule for critical tickets by greedy selection, storing the rule and its score at each step."""
    examples_df = parse_json_objects(
        get_labelled_versions(spark, source), label="expected_output"
    )
    priority = json_string("label", "priority")
    steps = select_keywords(
        examples_df.filter(priority.isNotNull()),
        "ticket_text",
        priority == CRITICAL,
        max_keywords,
    )
    rules_table = StoredTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/keyword_rules"
    )
    return rules_table.replace(create_dataframe(spark, steps, STEP_SCHEMA)).drop("rule")


def load_classifier(spark: SparkSession, out_dir: str) -> Classifier:
    """Load the classifier saved by ``ticket_classifier_learned``, for use in any routing job."""
    return naive_bayes.load_classifier(_model_table(spark, out_dir).read())


def ticket_classifier_learned(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    test_from: datetime = datetime(2026, 6, 10),
    max_examples: int = naive_bayes.MAX_EXAMPLES,
) -> DataFrame:
    """Train a classifier for the five label fields on tickets received before ``test_from``, then classify all tickets.

    The model is fitted on a sample of at most ``max_examples`` labelled tickets. The job stores the model, the
    predictions and the per-field accuracy on the test split (labelled tickets received at or after ``test_from``).
    """
    folder = resolve_output_folder(spark, out_dir)
    label_exprs = {
        field: (json_string if data_type == "string" else json_boolean)("label", field)
        for field, data_type in LABEL_TYPES.items()
    }
    has_missing_label = F.greatest(
        *(F.isnull(f"expected.{field}") for field in LABEL_TYPES)
    )
    data_split = F.when(has_missing_label, "unlabelled").when(
        F.col("received_at") < timestamp_ntz_literal(test_from), "train"
    )
    latest_df = latest_per_key(
        read_raw(spark, source, "support_tickets"), ["ticket_id"], "received_at"
    )
    tickets_df = (
        parse_json_objects(latest_df, label="expected_output")
        .withColumn(
            "expected",
            F.struct(*(value.alias(field) for field, value in label_exprs.items())),
        )
        .withColumn("data_split", data_split.otherwise("test"))
    )

    expected_cols = {field: F.col("expected")[field] for field in LABEL_TYPES}
    train_df = tickets_df.filter(F.col("data_split") == "train").select(
        "ticket_id", "ticket_text", "expected"
    )
    model_df = naive_bayes.train(
        train_df, F.col("ticket_text"), expected_cols, max_examples
    )
    classifier = naive_bayes.load_classifier(
        _model_table(spark, folder).replace(model_df)
    )

    replies_df = classify(tickets_df, classifier, PROMPT_TEMPLATE, "reply").select(
        "ticket_id", "data_split", "expected", "reply"
    )
    schema = ", ".join(
        f"{field} {data_type}" for field, data_type in LABEL_TYPES.items()
    )
    predictions_df = parse_responses(
        StoredTable(spark, f"{folder}/learned_predictions").replace(replies_df),
        "reply",
        schema,
    )
    accuracy_exprs = (
        ratio(F.count_if(F.col(field) == expected_cols[field]), F.count("*")).alias(
            field
        )
        for field in LABEL_TYPES
    )
    accuracy_df = predictions_df.filter(F.col("data_split") == "test").agg(
        F.count("*").alias("test_tickets"), *accuracy_exprs
    )
    accuracy_df = accuracy_df.unpivot(
        "test_tickets", list(LABEL_TYPES), "field", "accuracy"
    )
    StoredTable(spark, f"{folder}/learned_accuracy").replace(accuracy_df)
    return predictions_df.select("ticket_id", "data_split", *LABEL_TYPES)


def _model_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/learned_classifier")
