"""Corpus operators with production settings, run as jobs that read a directory of tables and return flat reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.decontamination import contamination_report
from millrace.llm.documents import WHITESPACE_CHARS, read_table, text_or_empty
from millrace.llm.importance import fit_log_ratios, resample
from millrace.llm.licenses import scan_licenses
from millrace.llm.packing import tokenize_and_chunk, pack_pieces
from millrace.llm.quality_rules import quality_report
from millrace.llm.sharding import assign_shards
from millrace.llm.simhash import find_near_duplicates
from millrace.llm.substrings import remove_duplicate_substrings
from millrace.llm.token_counts import count_tokens


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, found by exact phrase match (the base columns) or fuzzy template match.

    ``score`` is 1 for an exact match, otherwise the highest containment among the template matches, or 0 if none.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    exact_match_score = (F.size("mentions") > 0).cast("double")
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "matches.label")).alias("labels"),
        F.greatest(exact_match_score, F.array_max("matches.containment")).alias(
            "score"
        ),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str = "piece_bpe_32k.model",
    limit: int = 4096,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a context length of ``limit`` tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or with different numbers, names or units."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal fingerprint and the smallest id in its near-duplicate cluster."""
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def shard_manifest(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Report each document's shard and slot, balancing shards by bytes and co-locating identical texts.

    ``law`` names the sharding strategy. Balancing by bytes does not guarantee stable assignments when a shard is
    added, so ``grown_shard`` is null.
    """
    return assign_shards(
        read_table(spark, data_dir, "documents"), num_shards
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of duplicate words removed from each document, and a digest of the remaining words."""
    # Skip single spaces: they are by far the most common separator and are already normalized.
    normalized_text = F.trim(
        F.regexp_replace(
            text_or_empty(),
            rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<! ))",
            " ",
        )
    )
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality rules."""
    return quality_report(read_table(spark, data_dir, "documents"))


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use importance resampling to select documents similar to those labelled high quality and non-toxic.

    The sampling fraction is the fraction of labelled documents that are high quality. Without labels, all
    documents are selected.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    fraction = labels.agg(
        F.coalesce(F.avg((F.col("quality") == 1).cast("int")), F.lit(1.0))
    ).first()[0]
    return resample(
        docs,
        fit_log_ratios(docs, labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")),
        fraction,
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    return pack_pieces(
        tokenize_and_chunk(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
