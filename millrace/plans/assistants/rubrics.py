"""Rule-based scores computed from a single trace: tool selection, efficiency and groundedness. Each is 0, 0.5 or 1."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.lists import count_elements, coalesce_empty_array


def grade(full_credit: Column, half_credit: Column) -> Column:
    """Return 1 if ``full_credit`` is true, else 0.5 if ``half_credit`` is true, else 0."""
    return (
        F.when(full_credit, 1.0)
        .when(half_credit, 0.5)
        .otherwise(0.0)
        .cast("decimal(2,1)")
    )


def extract_numbers(text: Column) -> Column:
    """Extract the distinct unsigned numbers in a text as strings, after removing commas between digits."""
    normalized = F.regexp_replace(
        F.coalesce(text, F.lit("")), "(?<=[0-9]),(?=[0-9])", ""
    )
    return F.array_distinct(
        F.regexp_extract_all(normalized, F.lit("[0-9]+(?:[.][0-9]+)?"), 0)
    )


def tool_outputs() -> Column:
    """Concatenate a trace's tool outputs, separated by newlines."""
    return F.array_join(coalesce_empty_array("tool_calls.tool_output"), "\n")


def score_tool_selection(traces: DataFrame) -> DataFrame:
    """Add ``tool_selection``: 1 if the tools, ordered by first call, match the expected list; 0.5 if any overlap."""
    called = F.col("_called")
    expected = F.col("ground_truth.tools")
    missing = F.array_except(expected, called)
    extra = F.array_except(called, expected)
    return (
        traces.withColumn(
            "_called",
            F.array_distinct(
                F.array_compact(coalesce_empty_array("tool_calls.tool_name"))
            ),
        )
        .withColumns(
            {
                "tool_selection": grade(
                    called == expected, F.arrays_overlap(called, expected)
                ),
                "missing_tools": F.array_join(F.sort_array(missing), ","),
                "extra_tools": F.array_join(F.sort_array(extra), ","),
                "misordered": (called != expected)
                & (F.size(missing) + F.size(extra) == 0),
            }
        )
        .drop("_called")
    )


def score_efficiency(traces: DataFrame) -> DataFrame:
    """Add ``execution_efficiency``: 1 if ``waste`` (excess calls plus failed calls) is 0; 0.5 if it is 1."""
    durations = F.array_compact(coalesce_empty_array("tool_calls.duration_ms"))
    excess_calls = F.greatest(F.col("calls") - F.col("expected_calls"), F.lit(0))
    return (
        traces.withColumns(
            {
                "expected_calls": count_elements("ground_truth.tools"),
                "calls": count_elements("tool_calls.error_text"),
                "failed_calls": count_elements(
                    "tool_calls.error_text", lambda error: error.isNotNull()
                ),
                "duration_ms": F.aggregate(
                    durations,
                    F.lit(0).cast("bigint"),
                    lambda acc, duration: acc + duration,
                ),
            }
        )
        .withColumn("waste", excess_calls + F.col("failed_calls"))
        .withColumn(
            "execution_efficiency", grade(F.col("waste") == 0, F.col("waste") == 1)
        )
    )


def score_groundedness(traces: DataFrame) -> DataFrame:
    """Add ``groundedness``: 1 if every number in the answer appears in a tool output; 0.5 if at least one does."""
    answer_count = F.col("answer_numbers")
    grounded_count = F.col("grounded_numbers")
    return (
        traces.withColumn("_numbers", extract_numbers(F.col("agent_output")))
        .withColumns(
            {
                "answer_numbers": F.size("_numbers"),
                "grounded_numbers": F.size(
                    F.array_intersect("_numbers", extract_numbers(tool_outputs()))
                ),
            }
        )
        .withColumn(
            "groundedness", grade(grounded_count == answer_count, grounded_count > 0)
        )
        .drop("_numbers")
    )
