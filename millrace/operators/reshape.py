"""Reshaping operators for exploding arrays, parsing JSON and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.json_values import (
    allow_duplicate_json_keys,
    parse_wrapped_json_sql,
    unwrap_json_sql,
)


def explode_structs(
    df: DataFrame,
    column: str,
    keep_columns: Sequence[str],
    position_column: str | None = None,
    outer: bool = False,
) -> DataFrame:
    """Explode an array of structs into one row per element, with ``keep_columns`` followed by the struct fields.

    ``position_column`` optionally names a column for the 1-based array position. With ``outer``, a null or empty
    array yields one row with null fields instead of being dropped.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    exploded_df = df.select(*keep_columns, explode(column).alias("_index", "_element"))
    position_exprs = (
        [(F.col("_index") + 1).alias(position_column)] if position_column else []
    )
    return exploded_df.select(*keep_columns, *position_exprs, "_element.*")


def prune_array_fields(df: DataFrame, column: str, *fields: str) -> DataFrame:
    """Project an array of structs to the given fields, so that the others are not read from Parquet.

    Spark's nested schema pruning does not apply once the array passes through an ``explode`` or a ``distinct``.
    """
    return df.withColumn(
        column,
        F.arrays_zip(*(F.col(f"{column}.{field}").alias(field) for field in fields)),
    )


def join_string_arrays(df: DataFrame, separator: str = ",") -> DataFrame:
    """Convert every ``array<string>`` column to a delimited string, for flat reports."""
    array_columns = [
        name for name, data_type in df.dtypes if data_type == "array<string>"
    ]
    return df.withColumns(
        {name: F.array_join(name, separator) for name in array_columns}
    )


def compute_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once, however often later steps reference it.

    Catalyst inlines an ordinary column's expression into every filter that references it. It does not push those
    filters below a generator, so the value is produced as a one-element lateral view.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def parse_json_objects(df: DataFrame, **text_columns: str) -> DataFrame:
    """Add one variant column per ``name=text_column``; null where the text is not exactly one JSON object."""
    allow_duplicate_json_keys(df.sparkSession)
    for name, column in text_columns.items():
        df = compute_once(df, name, F.expr(parse_wrapped_json_sql(f"`{column}`")))
        df = compute_once(df, name, F.expr(unwrap_json_sql(f"`{name}`", f"`{column}`")))
    return df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label: str, /, **dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, prepending a column named by ``label`` that holds each DataFrame's name."""
    return union_by_name(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()
    )
