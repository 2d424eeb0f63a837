"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.session import run_concurrently
from millrace.sources.schemas import RAW_SCHEMAS

Rows = Sequence[Mapping[str, object]]


def make_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the raw table's schema. Columns omitted from a row are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(RAW_SCHEMAS[table_name]))
    )


def make_source(spark: SparkSession, **tables: Rows) -> dict[str, DataFrame]:
    """Build an in-memory source with the given rows for the named tables. All other raw tables are empty."""
    return {
        name: spark.createDataFrame(
            make_arrow_table(name, tables.get(name, [])), StructType.fromDDL(schema)
        )
        for name, schema in RAW_SCHEMAS.items()
    }


def write_tables(base_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Append one Parquet file to each table's directory and return the base path."""
    for name, rows in tables.items():
        table_dir = base_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(base_dir)


def create_duckdb_views(base_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(base_dir).glob("*.parquet"):
        if files := [
            str(file) for file in (path.glob("*.parquet") if path.is_dir() else [path])
        ]:
            connection.read_parquet(files).create_view(path.stem)
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame matches the query result on the query's columns, with a tolerance for doubles only."""
    relation = connection.sql(sql)
    expected = sorted(relation.fetchall(), key=_sort_key)
    actual = collect_sorted_rows(df, *relation.columns)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{relation.columns}\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def run_cases_concurrently(
    spark: SparkSession,
    check: Callable[[SparkSession, object], None],
    cases: Iterable[object],
) -> None:
    """Run ``check(session, case)`` concurrently for all cases, using new sessions to isolate temp views and UDFs."""

    def run_case(case: object) -> None:
        try:
            check(spark.newSession(), case)
        except Exception as exc:
            exc.add_note(f"in the case {case}")
            raise

    run_concurrently(spark, *(partial(run_case, case) for case in cases))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the DataFrame's largest partition."""
    partition_counts = Counter(
        collect_sorted_rows(df.selectExpr("spark_partition_id()"))
    )
    return max(partition_counts.values()) / partition_counts.total()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
