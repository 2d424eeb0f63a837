"""Evaluation of external models on the labelled tickets.

A field matches if the label and the response are both JSON objects with the same text for it. Anything else, including
an unparseable response, is a mismatch. The reports aggregate once and then operate on one row per model.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.json_values import json_string
from millrace.functions.numbers import exact, ratio, rounded_ratio, sum_where
from millrace.functions.text import decode
from millrace.operators.scoring import (
    Weights,
    field_matches,
    register_score_function,
    score_type,
)
from millrace.plans.tickets.replies import (
    REPLY_KEYS,
    get_labelled_replies,
    parse_test_cases,
)
from millrace.plans.tickets.taxonomy import CRITICAL
from millrace.sources.raw import Source
from millrace.sources.stored import StoredTable
from millrace.sources.workspace import materialize, resolve_output_folder

# Weight of each labelled field, reflecting the business value of a correct prediction.
FIELD_WEIGHTS = {
    "priority": 0.4,
    "division": 0.3,
    "issue_type": 0.2,
    "sla_flag": 0.1,
    "customer_segment": 0.0,
}
FEEDBACK_TITLES = {
    "priority": "Priority",
    "division": "Division",
    "issue_type": "Issue Type",
    "sla_flag": "SLA Flag",
}
ACCURACY_COLUMNS = {
    "priority": "priority_acc",
    "division": "division_acc",
    "issue_type": "issue_type_acc",
    "customer_segment": "segment_acc",
    "sla_flag": "sla_flag_acc",
}

# Cost tier of each model; 1 is the cheapest.
COST_TIERS = {
    "budget_a": 1,
    "budget_b": 1,
    "midrange": 2,
    "premium_v1": 3,
    "premium_v2": 3,
    "flagship": 4,
}
UNKNOWN_COST_TIER = 2

MIN_QUALITY_SCORE = 0.85


def weighted_field_score(
    spark: SparkSession, source: Source, weights: Weights = FIELD_WEIGHTS
) -> DataFrame:
    """Return each test case's weighted score and feedback. Registers ``ticket_score(expected, predicted)`` for SQL."""
    register_score_function(spark, "ticket_score", weights, FEEDBACK_TITLES)
    scored_df = get_labelled_replies(spark, source).withColumn(
        "result", F.expr("ticket_score(expected_output, predicted)")
    )
    return scored_df.select(*REPLY_KEYS, "result.*")


def model_scorecard(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    weights: Weights = FIELD_WEIGHTS,
    cost_tiers: Mapping[str, int] = COST_TIERS,
) -> DataFrame:
    """Persist all test cases in one long-format table, then rank the models by weighted accuracy, best first."""
    table = StoredTable(spark, f"{resolve_output_folder(spark, out_dir)}/model_tests")
    rank_window = Window.orderBy(F.desc("composite"), F.asc_nulls_last("model_name"))
    return (
        _count_matches_per_model(table.replace(get_labelled_replies(spark, source)))
        .select(
            "model_name",
            "tests",
            *(
                _match_rate(F.col(field), F.col("tests")).alias(name)
                for field, name in ACCURACY_COLUMNS.items()
            ),
            _composite_score(weights),
            _cost_tier(cost_tiers),
        )
        .withColumn("model_rank", F.row_number().over(rank_window))
        .orderBy("model_rank")
    )


def model_selection(
    spark: SparkSession,
    source: Source,
    floor: float = MIN_QUALITY_SCORE,
    weights: Weights = FIELD_WEIGHTS,
    cost_tiers: Mapping[str, int] = COST_TIERS,
) -> DataFrame:
    """Select the cheapest model scoring above ``floor``, and flag models with 100% recall on critical tickets."""
    selection_window = Window.orderBy(
        F.desc("above_floor"),
        "cost_tier",
        F.desc("composite"),
        F.asc_nulls_last("model_name"),
    )
    return (
        _count_matches_per_model(get_labelled_replies(spark, source))
        .select(
            "model_name",
            _composite_score(weights),
            _cost_tier(cost_tiers),
            ratio("critical_found", "critical").alias("p1_recall"),
            (
                (F.col("critical") > 0) & (F.col("critical_found") == F.col("critical"))
            ).alias("full_p1_recall"),
        )
        .withColumn("above_floor", F.col("composite") > exact(floor))
        .withColumn(
            "cheapest_pick",
            F.col("above_floor") & (F.row_number().over(selection_window) == 1),
        )
    )


def version_comparison(
    spark: SparkSession,
    source: Source,
    old: str = "premium_v1",
    new: str = "premium_v2",
    weights: Weights = FIELD_WEIGHTS,
) -> DataFrame:
    """Compare two classifier versions per field: accuracies, weighted contributions and the total improvement."""

    def field_accuracy(model: str, field: str) -> Column:
        is_model = F.col("model_name") == model
        return _match_rate(sum_where(is_model, field), sum_where(is_model, "tests"))

    field_structs = [
        F.struct(
            F.lit(field).alias("field"),
            exact(weight).cast(score_type(weights)).alias("weight"),
            field_accuracy(old, field).alias("v1_accuracy"),
            field_accuracy(new, field).alias("v2_accuracy"),
        )
        for field, weight in weights.items()
    ]
    test_cases = get_labelled_replies(spark, source).filter(
        F.col("model_name").isin(old, new)
    )
    weight = F.col("weight")
    v1 = F.col("v1_accuracy")
    v2 = F.col("v2_accuracy")
    contribution_type = score_type(weights, more_places=3)
    return (
        _count_matches_per_model(test_cases)
        .agg(F.array(*field_structs).alias("fields"))
        .select(F.inline("fields"))
        .withColumns(
            {
                "delta": (v2 - v1).cast("decimal(4,3)"),
                "v1_contribution": (v1 * weight).cast(contribution_type),
                "v2_contribution": (v2 * weight).cast(contribution_type),
                "total_improvement": F.sum((v2 - v1) * weight)
                .over(Window.partitionBy())
                .cast(contribution_type),
            }
        )
    )


def field_accuracy_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot accuracy into one row per labelled field and one column per model, to show where each model is weak.

    Model columns are sorted by name, with a null name last as ``unnamed``. Column names must be unique ignoring
    case, so collisions are resolved by appending underscores.
    """
    match_counts_df = materialize(
        _count_matches_per_model(get_labelled_replies(spark, source)), "matches"
    )
    accuracy = _match_rate(F.col("matches"), F.col("tests"))
    model_cols = []
    used_names = {"field"}
    models = [
        model
        for (model,) in match_counts_df.select("model_name")
        .orderBy(F.asc_nulls_last("model_name"))
        .collect()
    ]
    for name in ("unnamed" if model is None else model for model in models):
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        model_cols.append(name)
    unpivoted_df = match_counts_df.unpivot(
        ["model_name", "tests"], list(ACCURACY_COLUMNS), "field", "matches"
    )
    return (
        unpivoted_df.groupBy("field")
        .pivot("model_name", models)
        .agg(F.max(accuracy))
        .toDF("field", *model_cols)
    )


def _count_matches_per_model(test_cases: DataFrame) -> DataFrame:
    """Count each model's test cases, matches per field (in a column named after the field) and critical tickets."""
    is_critical = json_string("label", "priority") == CRITICAL
    return (
        parse_test_cases(test_cases)
        .groupBy("model_name")
        .agg(
            F.count("*").alias("tests"),
            *(
                F.count_if(field_matches(field)).alias(field)
                for field in ACCURACY_COLUMNS
            ),
            F.count_if(is_critical).alias("critical"),
            F.count_if(is_critical & field_matches("priority")).alias("critical_found"),
        )
    )


def _match_rate(match_count: Column, test_count: Column) -> Column:
    return rounded_ratio(match_count, test_count, 3).cast("decimal(4,3)")


def _composite_score(weights: Weights) -> Column:
    """Return the weighted mean of the unrounded accuracies. The weights need not sum to 1."""
    weighted_matches = sum(
        F.col(field) * exact(weight) for field, weight in weights.items()
    )
    return _match_rate(
        weighted_matches, F.col("tests") * sum(map(exact, weights.values()))
    ).alias("composite")


def _cost_tier(cost_tiers: Mapping[str, int]) -> Column:
    return decode("model_name", cost_tiers, UNKNOWN_COST_TIER).alias("cost_tier")
