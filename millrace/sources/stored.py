"""Parquet tables with atomic writes that jobs can safely retry after a failure.

Every write goes to a new numbered folder inside the table and is committed once Spark writes its ``_SUCCESS``
marker. Readers therefore see the old or the new snapshot, never a partial write, and a job may compute a
table's next state from its current one. Nothing is deleted, and concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.operators.joins import lookup_join
from millrace.session import run_concurrently
from millrace.sources.files import list_child_names, path_exists

_COMMIT_FOLDER_PATTERN = re.compile(r"(\d+)-(replace|append)(?:-([\w.-]+))?", re.ASCII)


class _Commit(NamedTuple):
    number: int
    kind: str
    label: str | None
    folder: str


class StoredTable:
    """A Parquet table at ``path``. Writes with a ``label``, such as a micro-batch or run ID, are idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._file_schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return any(map(self._finished, reversed(self._writes())))

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes do not change the returned DataFrame."""
        folders = self.live_folders()
        if not folders:
            raise FileNotFoundError(f"No table is stored at {self.path}")
        return self._scan(folders)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, read back from storage."""
        return self._write(df, "replace")

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` and return the written rows, read back from storage."""
        return self._write(df, "append", label)

    def missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose keys are not yet in the table."""
        if not self.exists():
            return df
        return lookup_join(
            df,
            self.read().select(*keys).distinct(),
            keys,
            "left_anti",
            nulls_match=True,
        )

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append the rows whose keys are not yet in the table and return them, read back from storage."""
        return self.append(self.missing(df, keys))

    def live_folders(self) -> list[str]:
        """Return the folders in the current snapshot. A retention policy may delete the table's other folders."""
        folders = []
        for commit in filter(self._finished, reversed(self._writes())):
            folders.append(commit.folder)
            if commit.kind == "replace":
                break
        return folders[::-1]

    def folder_of(self, label: str) -> str | None:
        """Return the folder of the committed write with this label, or None if there is none."""
        return next(
            (
                commit.folder
                for commit in self._writes()
                if commit.label == label and self._finished(commit)
            ),
            None,
        )

    def _write(self, df: DataFrame, kind: str, label: str | None = None) -> DataFrame:
        next_number = max((commit.number for commit in self._writes()), default=0) + 1
        folder_name = f"{next_number:08d}-{kind}" + (
            "" if label is None else f"-{label}"
        )
        if not _COMMIT_FOLDER_PATTERN.fullmatch(folder_name):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-', not {label!r}"
            )
        folder = label and self.folder_of(label)
        if not folder:
            folder = f"{self.path}/{folder_name}"
            df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(folder)
        self._file_schema = df.schema
        return self._scan([folder])

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if self._file_schema is None:
            self._file_schema = self.spark.read.parquet(folders[-1]).schema
        return self.spark.read.schema(self._file_schema).parquet(*folders)

    def _writes(self) -> list[_Commit]:
        matches = filter(
            None,
            map(
                _COMMIT_FOLDER_PATTERN.fullmatch,
                list_child_names(self.spark, self.path),
            ),
        )
        return sorted(
            _Commit(int(match[1]), match[2], match[3], f"{self.path}/{match[0]}")
            for match in matches
        )

    def _finished(self, commit: _Commit) -> bool:
        return path_exists(self.spark, f"{commit.folder}/_SUCCESS")


def replace_tables(
    spark: SparkSession, folder: str, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Overwrite independent tables under ``folder`` concurrently and return them, read back from storage."""
    write_tasks = [
        partial(StoredTable(spark, f"{folder}/{name}").replace, df)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))
