"""Helpers for materializing intermediate results, bounded sampling, and broadcast and skew joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.sources.workspace import materialize

# Maximum number of narrow rows or array elements to broadcast, which amounts to tens of megabytes.
BROADCAST_ENTRIES = 500_000

# Keys with fewer rows than this are not worth salting, however small the partitions are.
MIN_ROWS_PER_SALT = 256

# Per-step overrides: clean up shuffle files when the step ends, and send long texts to Python in small Arrow batches.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def store(df: DataFrame, step_name: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage as a separate step and return the materialized DataFrame."""
    conf = df.sparkSession.conf
    original_settings = {name: conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            conf.set(name, value)
        return materialize(df, step_name)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)


def sample_rows(df: DataFrame, sample_size: int) -> DataFrame:
    """Return a uniform sample of about ``sample_size`` rows, or all rows if there are at most that many."""
    return df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)


def broadcast_if_small(
    materialized_df: DataFrame, entries_per_row: Column | None = None
) -> DataFrame:
    """Add a broadcast hint to a small materialized DataFrame of narrow rows; larger ones use a shuffle join.

    For rows that contain an array, ``entries_per_row`` is the number of entries each counts towards the threshold.
    """
    total_entries = (
        materialized_df.count()
        if entries_per_row is None
        else materialized_df.agg(F.sum(entries_per_row)).first()[0] or 0
    )
    return (
        F.broadcast(materialized_df)
        if total_entries <= BROADCAST_ENTRIES
        else materialized_df
    )


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with few rows per key, salting the hot keys.

    A key with more rows than an average partition is split into salt buckets of that size by hashing ``salt_cols``,
    and its lookup rows are replicated for each salt. There are fewer hot keys than partitions, so they are safe to
    broadcast. Rows are first counted per key, unless a materialized lookup provides the counts in a ``uses`` column.
    """
    key_counts = (
        lookup
        if "uses" in lookup.columns
        else df.groupBy(join_key).agg(F.count("*").alias("uses"))
    )
    total_rows, max_key_rows = key_counts.agg(F.sum("uses"), F.max("uses")).first()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt, lookup = max(
        (total_rows or 0) // num_partitions + 1, MIN_ROWS_PER_SALT
    ), lookup.drop("uses")
    if (max_key_rows or 0) <= rows_per_salt:
        return df.join(lookup, join_key, how)

    hot_keys = key_counts.filter(F.col("uses") > rows_per_salt).select(
        join_key, F.ceil(F.col("uses") / rows_per_salt).cast("int").alias("_shares")
    )
    df, lookup = (
        side.join(F.broadcast(hot_keys), join_key, "left").fillna({"_shares": 1})
        for side in (df, lookup)
    )
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*salt_cols), "_shares"))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))
    )
    return salted_df.join(replicated_lookup, [join_key, "_salt"], how).drop(
        "_salt", "_shares"
    )
