"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.literals import create_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "  spaces  at both ends \n",
    "no\u00a0break\u2003em\u3000wide\u0085next \u2581 mark\u2581 \u00a0 é è à ß \x1c \x00 end",
    "ÄÖÜ äöü İstanbul \u212aelvin 漢字 かな 🙂🙂 e\u0301",
    "it's  we'll\n\n\nthey'd <|endoftext|>  <|endoftext|> <s> </s> <unk> <0x0A>\r\n;\r\n",
    "x" * 5000,
]

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMN_NAMES = "doc row count uses words spans remainder size group fingerprint n_words n_removed place _salt a.b".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random lowercase pseudo-words. Texts from different seeds share no long word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdgkprvxz", k=2)) + rng.choice(["ana", "ori", "ulu"])
        for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (id, text) tuples, with extra columns to test for name collisions."""
    docs_df = create_dataframe(spark, rows, "doc_id long, text string")
    return docs_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def create_corpus_duckdb(docs_df: DataFrame) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with ``docs_df`` registered as ``documents``."""
    connection = duckdb.connect()
    connection.register("documents", docs_df.select("doc_id", "text").toArrow())
    return connection


def write_corpus(docs_df: DataFrame, folder: object) -> str:
    """Write the documents to the jobs' expected input path under ``folder`` and return the folder."""
    docs_df.write.parquet(f"{folder}/documents.parquet")
    return str(folder)
