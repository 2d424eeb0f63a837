r"""Lossless round-trip reading and writing of quoted CSV files.

Every field is quoted and embedded quotes are doubled. Null is written as ``\N`` to distinguish it from an empty
string. Strings that look like the null marker are escaped with an extra leading backslash, which is removed on read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable, so cap the file size to keep reads parallel.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which the reader would then drop from any field that also contains a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_csv(rows: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write a DataFrame with a flat schema to a new folder as CSV, with a header in every file."""
    escaped_df = _rewrite_null_markers(rows, r"\A(\\+N)\z", r"\\$1")
    escaped_df.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=rows_per_file
    ).csv(folder)


def read_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files, mapping their columns to ``schema`` by position.

    The read fails if a value cannot be parsed as its column's type or a ``required`` column contains a null.
    """
    df = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(folder)
    )
    return _rewrite_null_markers(df, r"\A\\(\\+N)\z", "$1").withColumns(
        {
            name: F.coalesce(name, F.raise_error(f"{name} is required in {folder}"))
            for name in required
        }
    )


def _rewrite_null_markers(rows: DataFrame, pattern: str, replacement: str) -> DataFrame:
    string_cols = {
        name: F.col(name) for name, data_type in rows.dtypes if data_type == "string"
    }
    return rows.withColumns(
        {
            name: F.when(
                column.startswith("\\"), F.regexp_replace(column, pattern, replacement)
            ).otherwise(column)
            for name, column in string_cols.items()
        }
    )
