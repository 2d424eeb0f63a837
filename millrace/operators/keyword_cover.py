"""Greedy keyword selection for a rule that classifies a text as positive if it contains any of the keywords."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import tokens
from millrace.sources.workspace import materialize


class SelectionStep(NamedTuple):
    """A selected keyword, the resulting rule, and that rule's accuracy and recall on the examples."""

    round_no: int
    keyword: str
    gain: int
    accuracy: float
    recall: float
    rule: list[str]


STEP_SCHEMA = "round_no int, keyword string, gain bigint, accuracy double, recall double, rule array<string>"


def select_keywords(
    examples_df: DataFrame, text_column: str, is_positive: Column, max_keywords: int
) -> list[SelectionStep]:
    """Greedily add the token with the highest gain (new true positives minus new false positives) while it is positive.

    Each iteration runs one aggregation over the unmatched examples and collects only the best token to the driver.
    Ties are broken by ascending token.
    """
    examples_df = examples_df.select(
        is_positive.alias("positive"),
        F.array_distinct(tokens(text_column)).alias("tokens"),
    )
    examples_df = materialize(examples_df, "examples")
    num_examples, num_positives = examples_df.agg(
        F.count("*"), F.count_if("positive")
    ).first()

    steps = []
    rule = []
    num_correct = num_examples - num_positives
    true_positives = 0
    while len(rule) < max_keywords and true_positives < num_positives:
        best = (
            examples_df.filter(
                ~F.arrays_overlap("tokens", F.lit(rule).cast("array<string>"))
            )
            .select("positive", F.explode("tokens").alias("token"))
            .groupBy("token")
            .agg(
                F.count_if("positive").alias("caught"),
                (2 * F.count_if("positive") - F.count("*")).alias("gain"),
            )
            .filter(F.col("gain") > 0)
            .orderBy(F.desc("gain"), "token")
            .first()
        )
        if best is None:
            break
        rule = [*rule, best.token]
        num_correct = num_correct + best.gain
        true_positives = true_positives + best.caught
        steps.append(
            SelectionStep(
                len(rule),
                best.token,
                best.gain,
                num_correct / num_examples,
                true_positives / num_positives,
                rule,
            )
        )
    return steps
