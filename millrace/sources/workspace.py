"""Scratch space on storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.files import get_file_system


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    folder = (
        f"{_get_scratch_root(spark).rstrip('/')}/millrace-{purpose}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = get_file_system(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output folder: ``out_dir`` if given, otherwise a scratch folder for a trial run."""
    return create_scratch_folder(spark, "output") if out_dir is None else str(out_dir)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates the lineage, so the result is computed once and stays the same even if an executor is lost.
    """
    path = f"{create_scratch_folder(rows.sparkSession, purpose)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse in a ``with`` block. It must be deterministic, as lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")
