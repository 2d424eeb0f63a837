"""Idempotent evaluation runs, tracked by run ID. Rerunning an ID returns its stored results."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.json_values import json_string
from millrace.functions.numbers import ratio
from millrace.operators.classify import Classifier, render_prompt
from millrace.operators.joins import lookup_join
from millrace.operators.ranking import top_per_group
from millrace.operators.scoring import field_matches, weighted_score
from millrace.plans.tickets import taxonomy
from millrace.plans.tickets.replies import (
    REPLY_KEYS,
    VERSION_KEYS,
    get_labelled_replies,
    parse_test_cases,
)
from millrace.plans.tickets.scorecards import FIELD_WEIGHTS
from millrace.sources.raw import Source, read_raw
from millrace.sources.stored import StoredTable
from millrace.sources.workspace import resolve_output_folder

TRIAGE_RULES = {
    "subject_only": taxonomy.triage_subject,
    "full_text": taxonomy.triage_full_text,
    "unquoted": taxonomy.triage_unquoted,
}


def get_labelled_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct ticket versions that have a ground-truth label."""
    tickets_df = read_raw(spark, source, "support_tickets")
    return (
        tickets_df.filter(F.isnotnull("expected_output"))
        .drop("model_replies")
        .distinct()
    )


def multi_model_evaluation(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    classifiers: Mapping[str, Classifier] = TRIAGE_RULES,
    metric: Column | None = None,
    template: str = taxonomy.PROMPT_TEMPLATE,
    run_id: str | None = None,
    sample_size: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Run several classifiers over the labelled tickets in one scan, score every prediction, and log the run.

    ``metric`` is an expression over the variant columns ``label`` and ``reply``, or the string columns
    ``expected_output`` and ``predicted``. It defaults to 1 if the priority matches and 0 otherwise. If ``sample_size``
    is set, the classifiers run on a sample of that many tickets, which is deterministic for a given ``seed``.
    """
    folder, run_id = resolve_output_folder(spark, out_dir), run_id or uuid.uuid4().hex

    def save_results(table_name: str, df: DataFrame) -> DataFrame:
        return StoredTable(spark, f"{folder}/{table_name}").append(
            df.withColumn("run_id", F.lit(run_id)), run_id
        )

    reply_structs = [
        F.struct(
            F.lit(name).alias("model_name"),
            classifier(F.col("prompt")).alias("predicted"),
        )
        for name, classifier in classifiers.items()
    ]
    tickets_df = get_labelled_versions(spark, source)
    if sample_size is not None:
        tickets_df = top_per_group(
            tickets_df,
            [],
            [F.xxhash64(F.lit(seed), *VERSION_KEYS), *VERSION_KEYS],
            sample_size,
            "draw",
        )
        tickets_df = tickets_df.repartition(spark.sparkContext.defaultParallelism)
    classified_df = tickets_df.withColumn("prompt", render_prompt(template)).withColumn(
        "replies", F.array(*reply_structs)
    )
    predictions_df = classified_df.select(
        *VERSION_KEYS, "expected_output", F.inline("replies")
    )
    scores_df = parse_test_cases(
        save_results("experiment_predictions", predictions_df)
    ).withColumns(
        {
            "expected_priority": json_string("label", "priority"),
            "predicted_priority": json_string("reply", "priority"),
        }
    )
    score = field_matches("priority").cast("int") if metric is None else metric
    scores_df = scores_df.select(
        *VERSION_KEYS,
        "model_name",
        "expected_priority",
        "predicted_priority",
        score.alias("score"),
    )
    scores_df = save_results("experiment_scores", scores_df).drop("run_id")
    mean_scores_df = save_results(
        "experiment_runs",
        scores_df.groupBy("model_name").agg(_mean_score().alias("run_mean")),
    )
    return lookup_join(scores_df, mean_scores_df.drop("run_id"), "model_name")


def sampled_evaluation(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    sample_size: int = 200,
    seed: int = 0,
    metric: Column | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Estimate each model's score from a sample of its test cases. Only the sampled cases are scored and stored.

    Sampling takes the test cases with the lowest key hashes, so it is uniform and deterministic.
    ``metric`` works as in ``multi_model_evaluation`` and defaults to the weighted score.
    """
    run_id = run_id or uuid.uuid4().hex
    test_cases_df = get_labelled_replies(spark, source)
    sample_order = [
        F.xxhash64(F.lit(seed), *VERSION_KEYS, "reply_no"),
        *VERSION_KEYS,
        "reply_no",
    ]
    score = weighted_score(FIELD_WEIGHTS) if metric is None else metric
    sample_df = parse_test_cases(
        top_per_group(test_cases_df, ["model_name"], sample_order, sample_size, "draw")
    ).select(
        F.lit(run_id).alias("run_id"),
        *REPLY_KEYS,
        "expected_output",
        "predicted",
        score.alias("score"),
    )
    sample_df = StoredTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/sampled_scores"
    ).append(sample_df, run_id)
    estimates = sample_df.groupBy("model_name")
    estimates = estimates.agg(
        F.count("*").alias("sample_size"), _mean_score().alias("estimated_score")
    )
    test_counts_df = test_cases_df.groupBy("model_name").agg(
        F.count("*").alias("tests")
    )
    return lookup_join(test_counts_df, estimates, "model_name", nulls_match=True)


def _mean_score() -> Column:
    return ratio(F.sum("score"), F.count("score"))
