"""Classification of delay reasons and resolutions from order notes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.text import case_when, mentions
from millrace.plans.supply_chain.orders import PROBLEM_NOTE_TYPES
from millrace.sources.raw import Source, read_raw

KeywordMap = Mapping[str, Sequence[str]]

# Keyword rules are evaluated in order; the first match wins.
REASON_KEYWORDS = {
    "weather": ("weather",),
    "supplier": ("supplier",),
    "carrier": ("carrier", "driver"),
    "congestion": ("congestion", "hub"),
}
RESOLUTION_KEYWORDS = {
    "refund": ("refund",),
    "replacement": ("replacement", "fresh"),
    "credit": ("credit",),
    "recount": ("recount",),
}


def delay_reasons_and_resolutions(
    spark: SparkSession,
    source: Source,
    reasons: KeywordMap = REASON_KEYWORDS,
    resolutions: KeywordMap = RESOLUTION_KEYWORDS,
) -> DataFrame:
    """Count delay notes and orders by reason and resolution, with each group's first delay note as an example.

    A delay note is an issue or escalation that mentions "delay". It is matched to its order's next resolution note.
    """

    def is_delay(note: Column) -> Column:
        return note.note_type.isin(*PROBLEM_NOTE_TYPES) & mentions(
            note.note_content, ["delay"]
        )

    def classify(text: Column, rules: KeywordMap) -> Column:
        return case_when(
            ((mentions(text, keywords), label) for label, keywords in rules.items()),
            "other",
        )

    delay_indices = F.array_compact(
        F.transform("notes", lambda note, index: F.when(is_delay(note), index))
    )
    later_resolutions = F.filter(
        "notes",
        lambda note, index: (index > F.col("place")) & (note.note_type == "resolution"),
    )
    delays_df = (
        read_raw(spark, source, "sales_orders")
        .withColumn("place", F.explode(delay_indices))
        .withColumns(
            {
                "delay": F.get("notes", "place").note_content,
                "answer": F.get(later_resolutions, 0),
            }
        )
    )
    resolution = F.when(F.isnull("answer"), "unresolved").otherwise(
        classify(F.col("answer.note_content"), resolutions)
    )
    first_delay = F.min(F.struct("order_id", "place", "delay", "answer"))
    summary_df = delays_df.groupBy(
        classify(F.col("delay"), reasons).alias("reason"),
        resolution.alias("resolution"),
    ).agg(
        F.count("*").alias("delay_notes"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(
            F.when(F.col("status") == "backordered", F.col("order_id"))
        ).alias("backordered_orders"),
        first_delay.alias("first"),
    )
    return summary_df.withColumns(
        {
            "share_of_reason": F.col("delay_notes")
            / F.sum("delay_notes").over(Window.partitionBy("reason")),
            "example_delay": F.col("first.delay"),
            "example_resolution": F.col("first.answer.note_content"),
        }
    ).drop("first")
