"""Keyword search over order notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import fill_template
from millrace.operators.reshape import explode_structs
from millrace.operators.search import SearchIndex
from millrace.sources.raw import Source, read_raw
from millrace.sources.workspace import resolve_output_folder

NOTE_KEYS = ("order_id", "note_no")

# Templates for the labelled fields that make up a note's searchable text.
TEXT_PARTS = (
    "Order: {order_id}",
    "Customer: {customer_name}",
    "Region: {sales_region}",
    "Status: {status}",
    "Priority: {priority}",
    "Note Type: {note_type}",
    "Content: {note_content}",
)


def get_order_notes(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per note, with descriptive columns from the parent order."""
    order_columns = ["order_id", "customer_name", "sales_region", "status", "priority"]
    return explode_structs(
        read_raw(spark, source, "sales_orders"), "notes", order_columns, "note_no"
    )


def note_search_corpus(spark: SparkSession, source: Source) -> DataFrame:
    """Return each note's searchable text and filter attributes. The text is null if any of its fields is null."""
    text = fill_template(" | ".join(TEXT_PARTS))
    notes = get_order_notes(spark, source)
    return notes.select(
        *NOTE_KEYS,
        "note_type",
        "customer_name",
        "sales_region",
        text.alias("combined_text"),
    )


def note_index(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    rebuild: bool = True,
) -> SearchIndex:
    """Return the persisted index of notes with non-null text, building it if it is missing or ``rebuild`` is set."""
    index = SearchIndex(
        spark, f"{resolve_output_folder(spark, out_dir)}/note_index", NOTE_KEYS
    )
    if rebuild or not index.exists():
        corpus = note_search_corpus(spark, source).withColumnRenamed(
            "combined_text", "text"
        )
        index.rebuild(corpus.filter(F.isnotnull("text")))
    return index


def note_search_index(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the note index and return its per-term statistics."""
    return note_index(spark, source, out_dir).term_statistics()


def note_search(
    spark: SparkSession,
    source: Source,
    queries: DataFrame,
    out_dir: str | None = None,
    k: int = 3,
    rebuild: bool = True,
) -> DataFrame:
    """Return the top ``k`` notes for each ``query_text`` in ``queries``."""
    results = note_index(spark, source, out_dir, rebuild).search(queries, k)
    return results.select("query_text", "result_rank", *NOTE_KEYS, "note_type", "score")


def note_search_filtered(
    spark: SparkSession,
    source: Source,
    queries: DataFrame,
    out_dir: str | None = None,
    k: int = 5,
    where: Column | str = "note_type = 'escalation'",
    rebuild: bool = True,
) -> DataFrame:
    """Return the top ``k`` notes per query and sales region among those matching the ``where`` filter."""
    results = note_index(spark, source, out_dir, rebuild).search(
        queries, k, where, per=["sales_region"]
    )
    return results.select(
        "query_text", "sales_region", "result_rank", *NOTE_KEYS, "score"
    )
