"""Export each row as its own text file, such as one HTML page per order."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.sources.files import get_file_system


def write_documents(df: DataFrame, name_col: str, text_col: str, folder: str) -> None:
    """Write each row's ``text_col`` value as the raw UTF-8 file ``folder/<name_col value>``.

    Spark's writers choose their own file names, so executors write through Arrow's file system API instead. File
    names must be unique; a task retry or a rerun overwrites the same files.
    """
    hadoop_fs, hadoop_path = get_file_system(df.sparkSession, folder)
    hadoop_fs.mkdirs(hadoop_path)
    uri = re.sub(
        "^s3a:", "s3:", hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for file_name, content in zip(batch["name"].to_pylist(), batch["text"]):
                with arrow_fs.open_output_stream(
                    f"{root}/{file_name}", compression=None
                ) as file:
                    file.write(content.as_buffer())
            yield batch.select(["name"])

    valid_name = F.when(F.col(name_col).rlike(r"\A\w[\w.-]*\z"), F.col(name_col))
    documents = df.select(
        valid_name.otherwise(
            F.raise_error(f"Column {name_col} must hold plain file names")
        ).alias("name"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    documents.mapInArrow(write_batches, "name string").write.format("noop").mode(
        "append"
    ).save()
