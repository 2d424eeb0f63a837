"""Scoring of recorded runs, and comparison of each run with a baseline.

Duplicate traces get identical scores, so the jobs score first and then deduplicate the narrow results. This
avoids shuffling the traces' large text columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import ratio
from millrace.operators.joins import lookup_join
from millrace.plans.assistants.rubrics import (
    score_efficiency,
    score_groundedness,
    score_tool_selection,
)
from millrace.plans.assistants.traces import (
    read_runs_with_tool_calls,
    with_ground_truth,
)
from millrace.sources.raw import Source, read_raw
from millrace.sources.stored import StoredTable
from millrace.sources.workspace import materialize, resolve_output_folder

METRICS = ("tool_selection", "execution_efficiency", "groundedness")

# Inclusive upper bounds of the low and medium score buckets. Anything above the second is high.
LOW_UP_TO, MEDIUM_UP_TO = 0.33, 0.66


def tool_selection_score(spark: SparkSession, source: Source) -> DataFrame:
    """Score whether each trace called the expected tools in order, and list any missing or extra tools."""
    traces = _filter_with_ground_truth(
        read_runs_with_tool_calls(spark, source, "tool_name")
    )
    scored = score_tool_selection(traces).withColumnRenamed("tool_selection", "score")
    return scored.select(
        "trace_id", "run_name", "score", "missing_tools", "extra_tools", "misordered"
    ).distinct()


def execution_efficiency_score(spark: SparkSession, source: Source) -> DataFrame:
    """Score each trace on its excess and failed tool calls, and report the total tool call duration."""
    traces = _filter_with_ground_truth(
        read_runs_with_tool_calls(spark, source, "error_text", "duration_ms")
    )
    scored = score_efficiency(traces).withColumnRenamed("execution_efficiency", "score")
    count_columns = ("expected_calls", "calls", "failed_calls", "waste")
    return scored.select(
        "trace_id", "run_name", *count_columns, "score", "duration_ms"
    ).distinct()


def groundedness_score(spark: SparkSession, source: Source) -> DataFrame:
    """Score whether the numbers in each trace's answer appear in its tool outputs."""
    traces = read_runs_with_tool_calls(spark, source, "tool_output")
    scored = score_groundedness(traces).withColumnRenamed("groundedness", "score")
    return scored.select(
        "trace_id", "run_name", "answer_numbers", "grounded_numbers", "score"
    ).distinct()


def agent_evaluation(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    runs: Sequence[str] | None = None,
    baseline: str = "baseline",
) -> DataFrame:
    """Score the given runs (all by default), overwrite their stored scores, and compare all stored runs.

    Traces without usable ground truth are stored with ``usable`` set to false and excluded from the comparison.
    """
    traces = with_ground_truth(read_raw(spark, source, "agent_runs"))
    if runs is not None:
        traces = traces.filter(F.col("run_name").isin(list(runs)))
    has_ground_truth = F.isnotnull("ground_truth")
    scores = score_groundedness(score_efficiency(score_tool_selection(traces))).select(
        "run_name",
        "trace_id",
        "input_query",
        has_ground_truth.alias("usable"),
        *(F.when(has_ground_truth, F.col(metric)).alias(metric) for metric in METRICS),
    )
    table = StoredTable(spark, f"{resolve_output_folder(spark, out_dir)}/trace_scores")
    usable_scores = replace_runs(table, scores.distinct(), traces).filter("usable")
    return compare_runs(
        usable_scores.unpivot(
            ["run_name", "input_query"], list(METRICS), "metric", "score"
        ),
        baseline,
    )


def replace_runs(table: StoredTable, scores: DataFrame, traces: DataFrame) -> DataFrame:
    """Replace all stored rows for the runs in ``traces`` with ``scores``, and return the full table."""
    if table.exists():
        # Materializing the run names gives Spark the size statistics to broadcast them, which avoids a skewed
        # shuffle that sends all of a run's scores to one task.
        rescored_runs = materialize(traces.select("run_name").distinct(), "runs")
        scores = scores.unionByName(
            table.read().join(rescored_runs, "run_name", "left_anti")
        )
    return table.replace(scores)


def compare_runs(scores: DataFrame, baseline: str) -> DataFrame:
    """Aggregate rows of ``run_name``, ``input_query``, ``metric`` and ``score`` by run and metric.

    ``delta`` is the mean paired difference from the baseline, over the questions scored in both runs.
    """
    score = F.col("score")
    buckets = {
        "low_count": score <= LOW_UP_TO,
        "medium_count": (score > LOW_UP_TO) & (score <= MEDIUM_UP_TO),
        "high_count": score > MEDIUM_UP_TO,
    }
    question_stats = (
        scores.filter(score.isNotNull())
        .groupBy("run_name", "metric", "input_query")
        .agg(
            F.count("*").alias("traces"),
            F.sum(score).alias("total"),
            *(
                F.count_if(condition).alias(bucket)
                for bucket, condition in buckets.items()
            ),
        )
    )
    baseline_scores = question_stats.filter(F.col("run_name") == baseline)
    baseline_scores = baseline_scores.select(
        "metric", "input_query", ratio("total", "traces").alias("baseline")
    )
    return (
        lookup_join(question_stats, baseline_scores, ["metric", "input_query"])
        .groupBy("run_name", "metric")
        .agg(
            F.sum("traces").alias("traces"),
            ratio(F.sum("total"), F.sum("traces")).alias("mean_score"),
            *(F.sum(bucket).alias(bucket) for bucket in buckets),
            F.avg(ratio("total", "traces") - F.col("baseline")).alias("delta"),
        )
    )


def _filter_with_ground_truth(traces: DataFrame) -> DataFrame:
    return with_ground_truth(traces).filter(F.isnotnull("ground_truth"))
