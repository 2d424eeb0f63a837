"""CSV export and load of the supply-chain tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.numbers import MONEY_TYPE, coalesce_zero
from millrace.operators.reshape import explode_structs, union_by_name, union_with_label
from millrace.session import run_concurrently
from millrace.sources.csv_files import read_csv, write_csv
from millrace.sources.files import list_files
from millrace.sources.raw import Source, read_raw
from millrace.sources.stored import replace_tables
from millrace.sources.workspace import resolve_output_folder

REQUIRED_COLUMNS = {"orders": ("customer_name",)}

# The column summed to get each table's control total.
CONTROL_TOTAL_COLUMNS = {
    "orders": "net_value",
    "lines": "total_amount",
    "shipments": "shipping_cost",
}


def supply_chain_csv_load(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Export four flat tables to a new landing folder, load the files into typed tables, and audit the load.

    The audit reports each table's row, null and character counts, control total, file count and size in bytes.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    landing_dir = f"{output_dir}/landing/{uuid.uuid4().hex}"
    tables = get_flat_tables(spark, source)
    run_concurrently(
        spark,
        *(
            partial(write_csv, df, f"{landing_dir}/{name}")
            for name, df in tables.items()
        ),
    )
    return load_landed_files(
        spark, landing_dir, {name: df.schema for name, df in tables.items()}, output_dir
    )


def get_flat_tables(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Return orders, lines, shipments and notes without nested columns."""
    orders_df = read_raw(spark, source, "sales_orders")
    return {
        "orders": orders_df.drop("shipments", "notes"),
        "lines": read_raw(spark, source, "order_lines"),
        "shipments": explode_structs(orders_df, "shipments", ["order_id"]),
        "notes": explode_structs(orders_df, "notes", ["order_id"]),
    }


def load_landed_files(
    spark: SparkSession,
    landing_dir: str,
    schemas: Mapping[str, StructType],
    output_dir: str,
) -> DataFrame:
    """Overwrite the tables in ``output_dir`` with the CSV files in ``landing_dir/<table>`` and return the load audit.

    The name and size of each file are stored in the ``landed_files`` table.
    """
    files_df = union_with_label(
        "table_name",
        **{
            name: list_files(spark, f"{landing_dir}/{name}", "*.csv")
            for name in schemas
        },
    )
    csv_tables = {
        name: read_csv(
            spark, f"{landing_dir}/{name}", schema, REQUIRED_COLUMNS.get(name, ())
        )
        for name, schema in schemas.items()
    }
    stored_tables = replace_tables(
        spark, output_dir, landed_files=files_df, **csv_tables
    )
    file_stats = stored_tables["landed_files"].groupBy("table_name")
    file_stats = file_stats.agg(
        F.count("*").alias("file_count"), F.sum("file_bytes").alias("file_bytes")
    )
    audit_df = union_by_name(
        _audit_table(name, stored_tables[name]) for name in schemas
    )
    return audit_df.join(file_stats, "table_name", "left").fillna(
        0, ["file_count", "file_bytes"]
    )


def _audit_table(table_name: str, df: DataFrame) -> DataFrame:
    string_columns = [
        column for column, data_type in df.dtypes if data_type == "string"
    ]
    control_total = (
        F.sum(CONTROL_TOTAL_COLUMNS[table_name])
        if table_name in CONTROL_TOTAL_COLUMNS
        else F.lit(None)
    )
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        sum(F.count_if(F.isnull(column)) for column in df.columns).alias("null_cells"),
        sum(
            (coalesce_zero(F.sum(F.length(column))) for column in string_columns),
            coalesce_zero(F.lit(0)),
        ).alias("text_chars"),
        control_total.cast(MONEY_TYPE).alias("amount_total"),
    )
