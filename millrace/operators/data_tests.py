"""Declarative data quality tests: nulls, uniqueness, accepted values, orphan keys and join fan-out."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import coalesce_zero, sum_where
from millrace.operators.reshape import union_by_name


@dataclass(frozen=True)
class ColumnTest:
    """A data quality test on a table. Create one with ``not_null``, ``unique`` or ``accepted_values``."""

    kind: str
    table: str
    columns: tuple[str, ...]
    accepted: tuple[object, ...] = ()
    name: str | None = None


def not_null(table: str, column: str, name: str | None = None) -> ColumnTest:
    """Create a test that counts one failure per row where the column is null."""
    return ColumnTest("not_null", table, (column,), name=name)


def unique(table: str, *columns: str, name: str | None = None) -> ColumnTest:
    """Create a test that counts one failure per duplicated value or combination of values. Nulls are ignored."""
    return ColumnTest("unique", table, columns, name=name)


def accepted_values(
    table: str, column: str, values: Sequence[object], name: str | None = None
) -> ColumnTest:
    """Create a test that counts one failure per distinct non-null value not in ``values``."""
    return ColumnTest("accepted_values", table, (column,), tuple(values), name)


def run_column_tests(
    tables: Mapping[str, DataFrame], tests: Sequence[ColumnTest]
) -> DataFrame:
    """Return one row per test with its failure count and number of failing rows.

    Tests on the same table and columns share a single scan that reads only those columns.
    """
    test_groups: dict[tuple[str, tuple[str, ...]], list[ColumnTest]] = {}
    for test in tests:
        test_groups.setdefault((test.table, test.columns), []).append(test)
    results_df = union_by_name(
        _run_test_group(tables[table], columns, group)
        for (table, columns), group in test_groups.items()
    )
    return results_df.withColumn("passed", F.col("failures") == 0)


def find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null foreign key with no matching parent (``missing_key``) and its ``child_rows`` count."""
    child_counts_df = _count_rows_per_key(child_df, foreign_key, "child_rows")
    orphans_df = child_counts_df.join(
        parent_df.select(F.col(parent_key).alias("key")).distinct(), "key", "left_anti"
    )
    return orphans_df.select(
        F.col("key").cast("string").alias("missing_key"), "child_rows"
    )


def find_fanout_keys(
    left_df: DataFrame, left_key: str, right_df: DataFrame, right_key: str
) -> DataFrame:
    """Return the join keys that would duplicate left rows. Joins per-key counts rather than the rows themselves."""
    duplicate_keys_df = _count_rows_per_key(right_df, right_key, "right_rows").filter(
        F.col("right_rows") > 1
    )
    joined_rows = F.col("left_rows") * F.col("right_rows")
    return (
        _count_rows_per_key(left_df, left_key, "left_rows")
        .join(duplicate_keys_df, "key")
        .select(
            F.col("key").cast("string").alias("join_key"),
            "left_rows",
            "right_rows",
            joined_rows.alias("joined_rows"),
            (joined_rows - F.col("left_rows")).alias("extra_rows"),
        )
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty tables."""
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def _count_rows_per_key(df: DataFrame, key: str, name: str) -> DataFrame:
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg(F.count("*").alias(name))
    )


def _run_test_group(
    df: DataFrame, columns: Sequence[str], tests: Sequence[ColumnTest]
) -> DataFrame:
    if all(test.kind == "not_null" for test in tests):
        value_counts_df = df.select(*columns, F.lit(1).alias("_rows"))
    else:
        value_counts_df = df.groupBy(*columns).agg(F.count("*").alias("_rows"))
    return value_counts_df.agg(
        F.array(*map(_build_test_result, tests)).alias("results")
    ).select(F.inline("results"))


def _build_test_result(test: ColumnTest) -> Column:
    all_not_null = reduce(and_, (F.col(column).isNotNull() for column in test.columns))
    is_failure = {
        "not_null": ~all_not_null,
        "unique": all_not_null & (F.col("_rows") > 1),
        "accepted_values": all_not_null & ~F.col(test.columns[0]).isin(*test.accepted),
    }[test.kind]
    failing_rows = coalesce_zero(sum_where(is_failure, "_rows"))
    return F.struct(
        F.lit(test.name or test.kind).alias("test_name"),
        F.lit(test.table).alias("table_name"),
        F.lit(", ".join(test.columns)).alias("column_name"),
        coalesce_zero(F.sum("_rows")).alias("table_rows"),
        (failing_rows if test.kind == "not_null" else F.count_if(is_failure)).alias(
            "failures"
        ),
        failing_rows.alias("failing_rows"),
    )
