"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. All but the last preserve their input columns, whatever their names. Empty input
produces empty output at every stage, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.decontamination import drop_contaminated
from millrace.llm.documents import read_table
from millrace.llm.packing import tokenize_and_chunk, pack_pieces
from millrace.llm.quality_rules import drop_low_quality
from millrace.llm.simhash import drop_near_duplicates
from millrace.llm.steps import store
from millrace.llm.substrings import deduplicate_substrings


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including null and empty texts. Rows are evaluated independently."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (SimHash over four-word shingles, Hamming distance <= 4).

    Texts with no words form one cluster. Rows that share an id count as one document; rows with a null id are kept.
    """
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of every 20-word span, and drop documents that become empty as a result.

    Rows that share an id count as one document. Null texts, short texts and rows with a null id are left unchanged.
    """
    return deduplicate_substrings(docs, window=20)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null texts are kept. Rows that share an id, including a null id, are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their token ids and sequence positions. A null text yields only the end token."""
    return pack_pieces(tokenize_and_chunk(docs)).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
