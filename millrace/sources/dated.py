"""Date-partitioned Parquet tables. Reads list files only in the requested partitions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.files import list_child_names


class DatePartitionedTable:
    """An append-only table at ``path``, partitioned by the last column of its ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self._empty = spark.read.schema(schema).parquet()
        self._date_column = self._empty.columns[-1]

    def append(self, df: DataFrame) -> None:
        """Append rows. Not idempotent: retrying an interrupted write may create duplicates."""
        rebalanced_df = df.select(self._empty.columns).hint(
            "rebalance", self._date_column
        )
        rebalanced_df.write.mode("append").partitionBy(self._date_column).parquet(
            self.path
        )

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the partitions for ``dates``, or all partitions if ``dates`` is None."""
        partitions = {
            name
            for name in list_child_names(self.spark, self.path)
            if name.startswith(f"{self._date_column}=")
        }
        if dates is not None:
            partitions &= {f"{self._date_column}={day}" for day in dates}
        if not partitions:
            return self._empty
        reader = self.spark.read.schema(self._empty.schema).option(
            "basePath", self.path
        )
        return reader.parquet(*(f"{self.path}/{name}" for name in sorted(partitions)))
