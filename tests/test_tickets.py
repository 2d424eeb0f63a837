"""Tests for the ticket jobs. All ticket texts and model replies are synthetic."""

import json
from collections import Counter
from datetime import datetime, timedelta

import pytest
import regex
from pyspark.sql import functions as F

from millrace.defaults import AS_OF
from millrace.operators.classify import make_model_classifier
from millrace.plans.tickets import (
    classification,
    experiments,
    learning,
    replies,
    routing,
    scorecards,
    sql,
)
from millrace.sources.raw import read_raw
from millrace.sources.stored import StoredTable
from tests.support import create_duckdb_views, collect_sorted_rows, make_source


def tickets(spark, *versions):
    rows = [
        {
            "ticket_id": ticket_id,
            "received_at": AS_OF - timedelta(hours=hours_ago),
            "ticket_text": text,
            "customer_name": "Acme",
        }
        for ticket_id, hours_ago, text in versions
    ]
    return make_source(spark, support_tickets=rows)


@pytest.fixture
def echo(spark):
    """Return a stub classifier that echoes each prompt as the priority, and an accumulator counting its prompts."""
    prompt_count = spark.sparkContext.accumulator(0)

    def predict(prompts):
        prompt_count.add(len(prompts))
        return [
            json.dumps({"priority": prompt, "length": len(prompt)})
            for prompt in prompts
        ]

    return make_model_classifier(lambda: predict, batch_size=2), prompt_count


def test_custom_model_classifies_each_ticket_once(spark, out_dir, echo):
    classifier, prompt_count = echo
    source = tickets(
        spark, ("a", 9, "old"), ("a", 1, "new"), ("a", 1, "new"), ("b", 1, None)
    )
    for _ in range(2):
        routed_df = routing.ticket_routing(
            spark,
            source,
            out_dir,
            classifier,
            "{customer_name}: {ticket_text}",
            "priority string, length int",
        )
        assert collect_sorted_rows(routed_df, "ticket_id", "priority", "length") == [
            ("a", "Acme: new", 9),
            ("b", "Acme: ", 6),
        ]
    assert routing.routing_distribution(spark, source, out_dir).count() == 2
    assert prompt_count.value == 2


def test_routing_retries_unparseable_replies(spark, out_dir, echo):
    classifier, prompt_count = echo
    source = tickets(spark, ("a", 1, "{}"), ("b", 1, "cut off"))
    routing.ticket_routing(spark, source, out_dir, classifier=lambda prompt: prompt)
    routed_df = routing.ticket_routing(spark, source, out_dir, classifier)
    assert (
        collect_sorted_rows(routed_df, "ticket_id", "priority")
        == [("a", None), ("b", "cut off")]
        and prompt_count.value == 1
    )


FULL_REPLY = {
    "division": "Consumer",
    "issue_type": "Sample Request",
    "priority": "P4-Low",
    "priority_reasoning": "",
    "routing_queue": "CON-Sales-\n",
    "product_family": "tape",
    "customer_segment": "OEM",
    "sla_flag": False,
    "escalation_indicators": ["safety_incident", "contractual_risk"],
    "suggested_response_template": "ACK-RMA",
}


def test_accepts_only_replies_that_pass_validation(spark, out_dir):
    invalid_fields = [
        ("priority", "p4-low"),
        ("sla_flag", "false"),
        ("product_family", 7),
        ("routing_queue", "CON-Sales-"),
        ("suggested_response_template", "ACK-RMA\n"),
        ("escalation_indicators", ["safety_incident", None]),
        ("escalation_indicators", None),
    ]
    invalid_replies = [
        None,
        "Sure: {}",
        *(json.dumps({**FULL_REPLY, field: value}) for field, value in invalid_fields),
    ]
    valid_reply = {"predicted": json.dumps({**FULL_REPLY, "extra": 1})}
    rows = [
        {
            "ticket_id": str(ticket_id),
            "received_at": AS_OF,
            "model_replies": [{"predicted": reply}, valid_reply],
        }
        for ticket_id, reply in enumerate(invalid_replies)
    ]
    classified_df = classification.ticket_full_classification(
        spark, make_source(spark, support_tickets=rows), out_dir
    )
    expected_values = {
        **FULL_REPLY,
        "escalation_indicators": "safety_incident,contractual_risk",
    }.values()
    assert collect_sorted_rows(classified_df) == [
        (row["ticket_id"], True, 2, *expected_values) for row in rows
    ]
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            classification.get_rejected_replies(spark, out_dir), "ticket_id", "reason"
        )
    ]
    assert reasons == [
        "no reply",
        "not a JSON object",
        *(f"{field} is missing or not allowed" for field, _ in invalid_fields),
    ]


def test_failed_classification_is_retried_on_next_run(spark, out_dir):
    prompt_count = spark.sparkContext.accumulator(0)
    source = tickets(spark, ("a", 1, "easy"), ("b", 1, "hard"))
    reply = json.dumps(FULL_REPLY)

    def run_job(fails_on):
        def predict(prompts):
            prompt_count.add(len(prompts))
            return [None if prompt == fails_on else reply for prompt in prompts]

        classifier = make_model_classifier(lambda: predict)
        result = classification.ticket_full_classification(
            spark, source, out_dir, classifier, runs=1
        )
        return (
            collect_sorted_rows(
                result, "ticket_id", "accepted", "attempts", "priority"
            ),
            prompt_count.value,
        )

    assert run_job(fails_on="hard") == (
        [("a", True, 1, "P4-Low"), ("b", False, 1, None)],
        2,
    )
    assert (
        run_job(fails_on="easy")
        == run_job(fails_on="hard")
        == ([("a", True, 1, "P4-Low"), ("b", True, 2, "P4-Low")], 3)
    )


def test_sample_size_limits_predictions(spark, echo):
    classifier, prompt_count = echo
    labelled_ticket = {
        "received_at": AS_OF,
        "ticket_text": "P4-Low",
        "expected_output": '{"priority": "P4-Low"}',
    }
    source = make_source(
        spark,
        support_tickets=[
            {**labelled_ticket, "ticket_id": str(ticket_id)} for ticket_id in range(30)
        ],
    )
    first_run, second_run = (
        collect_sorted_rows(
            experiments.multi_model_evaluation(
                spark, source, classifiers={"echo": classifier}, sample_size=4
            )
        )
        for _ in range(2)
    )
    assert (
        first_run == second_run
        and [row[-2:] for row in first_run] == [(1, 1.0)] * 4
        and prompt_count.value == 8
    )


def test_accuracy_matrix_has_one_column_per_model(spark):
    priority_by_model = {
        "trial": "P4-Low",
        "Trial": "P1",
        "v2.1": "P4-Low",
        None: "P1",
        "field": "P4-Low",
    }
    model_replies = [
        {"model_name": model, "predicted": json.dumps({"priority": priority})}
        for model, priority in priority_by_model.items()
    ]
    ticket = {
        "ticket_id": "a",
        "received_at": AS_OF,
        "expected_output": '{"priority": "P4-Low"}',
    }
    ticket["model_replies"] = model_replies
    matrix_df = scorecards.field_accuracy_matrix(
        spark, make_source(spark, support_tickets=[ticket])
    )
    expected = {
        "field": "priority",
        "Trial": 0,
        "field_": 1,
        "trial_": 1,
        "v2.1": 1,
        "unnamed": 0,
    }
    assert matrix_df.filter("field = 'priority'").first().asDict() == expected


def test_accuracy_matrix_matches_reference_sql(spark, data_dir):
    matrix = [
        (field, accuracies)
        for field, *accuracies in collect_sorted_rows(
            scorecards.field_accuracy_matrix(spark, data_dir)
        )
    ]
    assert matrix == create_duckdb_views(data_dir).sql(sql.FIELD_ACCURACIES).fetchall()


def test_incremental_routing_classifies_only_new_or_changed_tickets(
    spark, out_dir, echo
):
    classifier, prompt_count = echo
    history = [("same", 30, "x"), ("edited", 30, "x"), ("quiet", 30, "x")]
    source = tickets(
        spark,
        *history,
        ("same", 2, "x"),
        ("edited", 2, "y"),
        ("fresh", 2, "z"),
        ("tomorrow", -2, "t"),
    )
    for _ in range(2):
        routed_df = routing.ticket_routing_incremental(
            spark, source, out_dir, classifier
        )
        assert dict(collect_sorted_rows(routed_df, "ticket_id", "action")) == {
            "same": "KEPT",
            "quiet": "KEPT",
            "edited": "CHANGED",
            "fresh": "NEW",
        }
    assert prompt_count.value == len(history) + 2

    next_run_df = routing.ticket_routing_incremental(
        spark, source, out_dir, classifier, as_of=AS_OF + timedelta(days=1)
    )
    assert collect_sorted_rows(next_run_df.filter("action != 'KEPT'"), "ticket_id") == [
        ("tomorrow",)
    ]
    assert prompt_count.value == len(history) + 3


def test_cascade_escalates_only_urgent_tickets_to_strong_model(spark, echo):
    classifier, prompt_count = echo
    cascade_df = routing.ticket_cascade(
        spark,
        tickets(spark, ("a", 1, "halted"), ("b", 1, "catalog")),
        strong=classifier,
    )
    assert collect_sorted_rows(cascade_df) == [
        ("a", "P1-Critical", True, "halted"),
        ("b", "P4-Low", False, "P4-Low"),
    ]
    assert prompt_count.value == 1


def test_experiment_is_idempotent_per_run_id(spark, out_dir, echo):
    classifier, prompt_count = echo
    labelled_ticket = {
        "ticket_id": "a",
        "received_at": AS_OF,
        "ticket_text": "P4-Low",
        "expected_output": "{}",
    }
    source = make_source(spark, support_tickets=[labelled_ticket, labelled_ticket])
    for run_id in ("first", "first", "second"):
        scores_df = experiments.multi_model_evaluation(
            spark,
            source,
            out_dir,
            {"echo": classifier},
            F.expr("reply:length::int / 4"),
            run_id=run_id,
        )
        assert collect_sorted_rows(
            scores_df, "model_name", "predicted_priority", "score", "run_mean"
        ) == [("echo", "P4-Low", 1.5, 1.5)]
    assert prompt_count.value == 2
    runs_df = StoredTable(spark, f"{out_dir}/experiment_runs").read()
    assert collect_sorted_rows(runs_df, "run_id", "run_mean") == [
        ("first", 1.5),
        ("second", 1.5),
    ]


def test_weighted_score_is_callable_from_sql(spark):
    scorecards.weighted_field_score(spark, make_source(spark))
    label = {
        "priority": "P1-Critical",
        "division": "Consumer",
        "issue_type": "Sample Request",
        "sla_flag": True,
    }
    reply = {**label, "priority": "P2-High", "sla_flag": False}
    result = spark.sql(
        "SELECT ticket_score(?, ?)", args=[json.dumps(label), json.dumps(reply)]
    ).first()[0]
    assert result == (
        0.5,
        "Priority: FAIL | Division: PASS | Issue Type: PASS | SLA Flag: FAIL",
    )


def test_weights_and_cost_tiers_are_configurable(spark, sample_dir):
    for row in scorecards.model_scorecard(
        spark, sample_dir, weights={"customer_segment": 2}, cost_tiers={"trial": 9}
    ).collect():
        assert (row.composite, row.cost_tier) == (
            row.segment_acc,
            9 if row.model_name == "trial" else 2,
        )


def test_critical_misses_optionally_include_unanswered_tickets(spark, messy_dir):
    all_misses_df = replies.critical_misses(spark, messy_dir, include_unanswered=True)
    assert collect_sorted_rows(
        all_misses_df.dropna(subset="predicted_priority")
    ) == collect_sorted_rows(replies.critical_misses(spark, messy_dir))
    assert not all_misses_df.filter(F.isnull("predicted_priority")).isEmpty()


def test_sampled_evaluation_approximates_full_score_deterministically(spark, data_dir):
    mean_scores_sql = f"SELECT model_name, count(*), avg(score) FROM ({sql.WEIGHTED_FIELD_SCORE}) GROUP BY 1"
    full_stats = {
        model: stats
        for model, *stats in create_duckdb_views(data_dir)
        .sql(mean_scores_sql)
        .fetchall()
    }
    estimates = collect_sorted_rows(experiments.sampled_evaluation(spark, data_dir))
    assert len(estimates) == len(full_stats)
    for model, total_count, sample_size, estimate in estimates:
        assert (total_count, sample_size) == (
            full_stats[model][0],
            min(total_count, 200),
        )
        assert estimate == pytest.approx(
            full_stats[model][1], abs=1e-12 if total_count <= 200 else 0.12
        )
    repartitioned_source = {
        "support_tickets": read_raw(spark, data_dir, "support_tickets").repartition(5)
    }
    assert (
        collect_sorted_rows(experiments.sampled_evaluation(spark, repartitioned_source))
        == estimates
    )


def parse_labels(text):
    try:
        labels = json.loads(text or "")
    except ValueError:
        return {}
    return labels if isinstance(labels, dict) else {}


def read_ticket_versions(data_dir):
    columns = "ticket_id, received_at, ticket_text, expected_output"
    rows = (
        create_duckdb_views(data_dir)
        .sql(f"SELECT DISTINCT {columns} FROM support_tickets ORDER BY 2")
        .fetchall()
    )
    return [
        (ticket_id, received_at, text or "", parse_labels(labels))
        for ticket_id, received_at, text, labels in rows
    ]


def test_keyword_tuning_matches_brute_force(spark, data_dir):
    examples = [
        (
            set(regex.findall(r"[\p{L}\p{N}]+", text.replace("İ", "i").lower())),
            labels["priority"] == "P1-Critical",
        )
        for _, _, text, labels in read_ticket_versions(data_dir)
        if isinstance(labels.get("priority"), str)
    ]
    expected, keywords = [], set()
    while len(keywords) < 10:
        gains = Counter()
        for words, is_critical in examples:
            gains.update(
                {}
                if words & keywords
                else dict.fromkeys(words, 1 if is_critical else -1)
            )
        best_word = min(+gains, key=lambda word: (-gains[word], word), default=None)
        if best_word is None:
            break
        keywords.add(best_word)
        correct = [
            bool(words & keywords) == is_critical for words, is_critical in examples
        ]
        recalled = [
            bool(words & keywords) for words, is_critical in examples if is_critical
        ]
        expected.append(
            (
                len(keywords),
                best_word,
                gains[best_word],
                sum(correct) / len(correct),
                sum(recalled) / len(recalled),
            )
        )
    assert (
        collect_sorted_rows(learning.keyword_rule_tuning(spark, data_dir)) == expected
    )


def test_learned_classifier_predicts_only_training_labels(spark, data_dir):
    def assign_split(received_at, labels):
        field_types = {
            field: {"string": str, "boolean": bool}[type_name]
            for field, type_name in learning.LABEL_TYPES.items()
        }
        if not all(
            isinstance(labels.get(field), field_type)
            for field, field_type in field_types.items()
        ):
            return "unlabelled"
        return "train" if received_at < datetime(2026, 6, 10) else "test"

    latest_tickets = {
        ticket_id: (assign_split(received_at, labels), text, labels)
        for ticket_id, received_at, text, labels in read_ticket_versions(data_dir)
    }
    predictions = learning.ticket_classifier_learned(spark, data_dir).collect()
    assert {row.ticket_id: row.data_split for row in predictions} == {
        ticket_id: entry[0] for ticket_id, entry in latest_tickets.items()
    }
    for field in learning.LABEL_TYPES:
        assert {row[field] for row in predictions} <= {
            labels[field]
            for split, _, labels in latest_tickets.values()
            if split == "train"
        }
    text_prediction_pairs = {
        (latest_tickets[row.ticket_id][1], row[2:]) for row in predictions
    }
    assert len(text_prediction_pairs) == len(dict(text_prediction_pairs))


def test_learned_classifier_beats_majority_baseline_and_routes_tickets(
    spark, sample_dir, out_dir
):
    labels_by_ticket = {
        ticket_id: labels
        for ticket_id, _, _, labels in read_ticket_versions(sample_dir)
    }
    predictions_df = learning.ticket_classifier_learned(spark, sample_dir, out_dir)
    train_rows, test_rows = (
        predictions_df.filter(F.col("data_split") == split).collect()
        for split in ("train", "test")
    )
    reported_accuracy = dict(
        collect_sorted_rows(
            StoredTable(spark, f"{out_dir}/learned_accuracy").read(),
            "field",
            "accuracy",
        )
    )
    accuracy_gains = []
    for field in learning.LABEL_TYPES:
        [(majority_label, _)] = Counter(
            labels_by_ticket[row.ticket_id][field] for row in train_rows
        ).most_common(1)
        assert reported_accuracy[field] == sum(
            labels_by_ticket[row.ticket_id][field] == row[field] for row in test_rows
        ) / len(test_rows)
        accuracy_gains.append(
            reported_accuracy[field]
            - sum(
                labels_by_ticket[row.ticket_id][field] == majority_label
                for row in test_rows
            )
            / len(test_rows)
        )
    assert sum(accuracy_gains) / len(accuracy_gains) > 0.3

    routed_df = routing.ticket_routing(
        spark, sample_dir, classifier=learning.load_classifier(spark, out_dir)
    )
    assert collect_sorted_rows(
        routed_df, "ticket_id", "priority", "sla_flag"
    ) == collect_sorted_rows(predictions_df, "ticket_id", "priority", "sla_flag")


def test_predictions_are_null_without_training_data(spark):
    predictions_df = learning.ticket_classifier_learned(
        spark, tickets(spark, ("a", 1, "halted"))
    )
    assert collect_sorted_rows(predictions_df) == [
        ("a", "unlabelled", None, None, None, None, None)
    ]


def test_learned_classifier_supports_high_cardinality_labels(spark):
    rows = [
        {
            "ticket_id": f"{label}-{copy_index}",
            "received_at": datetime(2026, 6, 1 if copy_index else 20),
            "ticket_text": f"about part{label}",
            "expected_output": json.dumps({**FULL_REPLY, "division": str(label)}),
        }
        for label in range(300)
        for copy_index in range(6)
    ]
    predictions_df = learning.ticket_classifier_learned(
        spark, make_source(spark, support_tickets=rows)
    )
    assert dict(collect_sorted_rows(predictions_df, "ticket_id", "division")) == {
        row["ticket_id"]: row["ticket_id"][:-2] for row in rows
    }
