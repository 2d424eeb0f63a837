"""Test that jobs with row-level joins split a hot key holding a third of the rows and return correct results."""

import pytest
from pyspark.sql import functions as F

from millrace.catalog import JOBS
from millrace.sources.raw import read_raw
from millrace.sources.schemas import RAW_SCHEMAS
from tests.expected import get_reference_sql
from tests.support import (
    assert_matches_sql,
    create_duckdb_views,
    get_executed_plan,
    max_partition_share,
    settings,
)

# Spark's thresholds, scaled down to the sample tables.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": 24,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


def make_skewed_tables(spark, data_dir, table, key):
    """Return Spark tables and a DuckDB connection in which a third of the rows of ``table`` share one ``key`` value."""
    source = {name: read_raw(spark, data_dir, name) for name in RAW_SCHEMAS}
    df = source[table]
    hot_value = (
        df.filter(F.col(key).cast("string") != "")
        .agg(F.mode(key, deterministic=True))
        .first()[0]
    )
    is_hot_row = F.pmod(F.xxhash64(df.columns[0]), 3) == 0
    source[table] = df.withColumn(
        key, F.when(is_hot_row, hot_value).otherwise(F.col(key))
    ).repartition(8)
    return source, create_duckdb_views(data_dir).register(
        table, source[table].toArrow()
    )


@pytest.mark.parametrize(
    ("name", "table", "key"),
    [
        ("order_lines_enriched", "order_lines", "order_id"),
        ("opportunity_enriched", "crm_opportunities", "account_id"),
        ("customers_with_recent_orders", "sales_orders", "customer_number"),
    ],
)
def test_raw_table_hot_key_is_distributed_without_aqe(
    spark, sample_dir, name, table, key
):
    source, connection = make_skewed_tables(spark, sample_dir, table, key)
    with settings(spark, {**LARGE_SCALE_SETTINGS, "spark.sql.adaptive.enabled": False}):
        result = JOBS[name](spark, source)
        assert max_partition_share(result) < 0.15
        assert_matches_sql(result, connection, get_reference_sql(name))


def test_downstream_join_hot_key_is_split_by_aqe(spark, sample_dir):
    source, connection = make_skewed_tables(
        spark, sample_dir, "crm_accounts", "erp_link"
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        result = JOBS["account_variance"](spark, source)
        assert "skew=true" in get_executed_plan(result)
        assert_matches_sql(result, connection, get_reference_sql("account_variance"))
