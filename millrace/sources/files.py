"""Folder and file listings on any file system that Spark is configured for."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def get_file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    hadoop_fs, hadoop_path = get_file_system(spark, folder)
    if not hadoop_fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in hadoop_fs.listStatus(hadoop_path)]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    hadoop_fs, hadoop_path = get_file_system(spark, path)
    return hadoop_fs.exists(hadoop_path)


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return ``file_name`` and ``file_bytes`` for the files in a folder, without reading their contents."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("length").alias("file_bytes"),
    )
