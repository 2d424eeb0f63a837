"""Batch and streaming readers for the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.files import path_exists
from millrace.sources.schemas import RAW_SCHEMAS

# A folder with one `<table>.parquet` file or directory per raw table, or a mapping from table name to DataFrame.
Source = str | Mapping[str, DataFrame]


def read_raw(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Return a raw table with its declared schema."""
    if isinstance(source, Mapping):
        return source[table]
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(f"{source}/{table}.parquet")


def stream_raw(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a streaming DataFrame that reads a raw table's files as they arrive."""
    if not path_exists(spark, f"{folder}/{table}.parquet"):
        raise FileNotFoundError(f"There is no table {table} in {folder}")
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory, so use a glob to also support a single file.
    return reader.parquet(f"{folder}/{{{table}.parquet}}")
