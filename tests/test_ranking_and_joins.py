import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators import ranking
from millrace.operators.joins import lookup_join, salted_join, left_join_children
from millrace.sources.literals import create_dataframe
from tests.support import (
    get_executed_plan,
    max_partition_share,
    collect_sorted_rows,
    settings,
)

SMALL_PARTITION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}


@pytest.fixture
def skewed(spark):
    rng = random.Random(0)
    rows = [
        (row_id, rng.choice(["hot"] * 5 + ["a", "b", None]), rng.randrange(6))
        for row_id in range(900)
    ]
    with settings(spark, SMALL_PARTITION_SETTINGS):
        yield create_dataframe(spark, rows, "id int, key string, value int")


def rank_with_window(df, rank_expr, *order_by):
    return df.withColumn(
        "position", rank_expr.over(Window.partitionBy("key").orderBy(*order_by))
    )


def test_add_row_numbers_matches_window_row_number(skewed):
    numbered = ranking.add_row_numbers(
        skewed, ["key"], [F.desc("value"), "id"], "position"
    )
    assert collect_sorted_rows(numbered) == collect_sorted_rows(
        rank_with_window(skewed, F.row_number(), F.desc("value"), "id")
    )


def test_add_row_numbers_splits_hot_key_across_partitions(spark, skewed):
    materialized_df = spark.read.parquet(
        *ranking.add_row_numbers(skewed, ["key"], ["id"], "position").inputFiles()
    )
    assert (
        materialized_df.groupBy(F.input_file_name())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 250
    )


@pytest.mark.parametrize("threshold", [1000, 2])
def test_top_per_group_below_and_above_window_group_limit_threshold(
    spark, skewed, threshold
):
    expected = rank_with_window(skewed, F.row_number(), "value", "id").filter(
        "position <= 3"
    )
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        top = ranking.top_per_group(skewed, ["key"], ["value", "id"], 3, "position")
        assert (top.dtypes, collect_sorted_rows(top)) == (
            expected.dtypes,
            collect_sorted_rows(expected),
        )


def test_latest_per_key_applies_group_limit_before_shuffle(skewed):
    after_shuffle, before_shuffle = get_executed_plan(
        ranking.latest_per_key(skewed, ["key"], "id")
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "WindowGroupLimit" in after_shuffle


@pytest.mark.parametrize("k", [1, 30])
def test_top_k_with_ties_matches_window_rank(skewed, k):
    expected = rank_with_window(skewed, F.rank(), F.desc("value")).filter(
        F.col("position") <= k
    )
    assert collect_sorted_rows(
        ranking.top_k_with_ties(skewed, ["key"], "value", k, "position")
    ) == collect_sorted_rows(expected)


def test_lookup_join_splits_hot_key_when_joining_own_aggregate(spark):
    df = spark.range(60_000, numPartitions=8).select(
        F.expr("if(id % 3 = 0, 0, id % 500)").alias("key"), F.md5(F.bin("id"))
    )
    with settings(spark, SMALL_PARTITION_SETTINGS):
        assert "skew=true" in get_executed_plan(
            lookup_join(df, df.groupBy("key").count(), "key")
        )


@pytest.mark.parametrize(("nulls_match", "for_null"), [(False, None), (True, 2)])
def test_lookup_join_matches_null_keys_only_when_enabled(spark, nulls_match, for_null):
    lookup = create_dataframe(spark, [("", 1), (None, 2)], "key string, value int")
    joined = lookup_join(lookup.select("key"), lookup, "key", nulls_match=nulls_match)
    assert collect_sorted_rows(joined) == [(None, for_null), ("", 1)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_with_balanced_partitions(spark, skewed, how):
    lookup = create_dataframe(
        spark, [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, found int"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined = salted_join(skewed, lookup, "key", "id", how)
        assert collect_sorted_rows(joined) == collect_sorted_rows(
            skewed.join(lookup, "key", how), *joined.columns
        )
        assert max_partition_share(joined) < 0.3


@pytest.mark.parametrize("kept", ["false", "key IS NULL"])
def test_salted_join_handles_empty_input_and_all_null_keys(skewed, kept):
    df = skewed.filter(kept)
    assert (
        salted_join(df, skewed.select("key").distinct(), "key", "id", "left").count()
        == df.count()
    )


def test_left_join_children_matches_plain_left_join(spark, skewed):
    parents = create_dataframe(
        spark, [("hot", 1), ("childless", 2), (None, 3)], "key string, parent int"
    )
    assert collect_sorted_rows(
        left_join_children(parents, skewed, "key", "id")
    ) == collect_sorted_rows(parents.join(skewed, "key", "left"))
