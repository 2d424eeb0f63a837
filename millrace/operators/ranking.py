"""Ranking and ordering within groups. The rankings are skew-resistant: none shuffles a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.sources.workspace import materialize

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank_column: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_column``.

    For a small ``k``, Spark's window group limit keeps only ``k`` rows per group in each input partition, which
    reduces skewed groups before the shuffle. Above that optimization's threshold, fall back to ``add_row_numbers``.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = add_row_numbers(df, keys, order_by, rank_column).filter(
            F.col(rank_column) <= k
        )
        return ranked_df.withColumn(rank_column, F.col(rank_column).cast("int"))
    if not keys:
        df = df.orderBy(*order_by).limit(k)
    ranked_df = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_column) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Deduplicate by key, keeping one row with the highest ``version_column`` value."""
    return top_per_group(df, keys, [F.desc(version_column)], 1, "_position").drop(
        "_position"
    )


def top_k_with_ties(
    df: DataFrame, keys: Sequence[str], value_column: str, k: int, rank_column: str
) -> DataFrame:
    """Return the top ``k`` rows of each group by descending value, including ties; equal values share a rank.

    The number of ties is unbounded, so ranks are computed on ``k`` rows per group and joined back by value.
    """
    top_k_df = top_per_group(
        df.select(*keys, value_column), keys, [F.desc(value_column)], k, rank_column
    )
    ranks_df = top_k_df.groupBy(*keys, value_column).agg(
        F.min(rank_column).alias(rank_column)
    )
    return lookup_join(df, ranks_df, [*keys, value_column], "inner", nulls_match=True)


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Order, row_number_column: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group as ``row_number_column``.

    Range partitioning distributes the rows evenly regardless of group size. A row's number is its position within its
    group in that partition plus the group's row count in earlier partitions. Partition boundaries come from sampling,
    so the sorted data is materialized to keep them stable.
    """
    sorted_df = df.orderBy(*keys, *order_by)
    indexed_df = sorted_df.withColumns(
        {"_slice": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )
    indexed_df = materialize(indexed_df, "ordered")

    partition_stats_df = indexed_df.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets_df = partition_stats_df.select(
        *keys, "_slice", (running_count - F.col("_last")).alias("_shift")
    )
    joined_df = lookup_join(
        indexed_df, offsets_df, [*keys, "_slice"], "inner", nulls_match=True
    )
    return joined_df.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(row_number_column)
    )


def concat_in_order(
    text_column: str, order_by: Sequence[str], separator: str = ""
) -> Column:
    """Return an aggregate expression that concatenates a group's strings, sorted by ``order_by`` and then by text.

    Spark limits a single value to 2 GB.
    """
    entries = F.sort_array(
        F.collect_list(F.struct(*order_by, F.col(text_column).alias("text")))
    )
    return F.array_join(entries["text"], separator)
