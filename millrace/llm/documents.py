"""Shared helpers for document tables: loading, text normalization, word splitting and id handling."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.steps import broadcast_if_small, store
from millrace.operators.ranking import top_per_group

# ASCII whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read all columns of the ``documents``, ``pages``, ``benchmark`` or ``labels`` Parquet table."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, without normalizing them."""
    return F.array_remove(F.split(text, f"[{WHITESPACE_CHARS}]"), "")


def nest_in_doc_struct(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``doc`` struct so that temporary columns cannot collide with the caller's."""
    return docs.select(F.struct("*").alias("doc"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. All rows with a null id are kept.

    Only the id column is scanned unless there are duplicates.
    """
    docs_with_id = docs.filter(F.isnotnull("doc_id"))
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    order_by = [F.desc("doc.text"), F.col("doc").cast("string")]
    deduplicated = top_per_group(
        nest_in_doc_struct(docs_with_id), ["doc.doc_id"], order_by, 1, "place"
    ).select("doc.*")
    return deduplicated.union(docs.filter(F.isnull("doc_id")))


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``, using a null-safe anti join."""
    excluded_ids = broadcast_if_small(store(ids.select("doc_id"), "unwanted"))
    return (
        nest_in_doc_struct(docs)
        .join(
            excluded_ids, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")), "left_anti"
        )
        .select("doc.*")
    )
