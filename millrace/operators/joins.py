"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it accounts for at least 1/N of the rows, so there are at most N hot keys.
HOT_KEY_INVERSE_SUPPORT = 50


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed partitions across
    tasks. AQE can only split a join when both sides read directly from a shuffle, which is not the case for a
    plain join to an aggregate on the same keys. Null-safe equality hashes differently from a group-by, so using
    it forces a separate shuffle on each side.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if not nulls_match:
        keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
        lookup_df = lookup_df.filter(keys_not_null)
        if how in ("inner", "left_semi"):
            df = df.filter(keys_not_null)
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_source_col: str,
    how: str = "inner",
) -> DataFrame:
    """Run ``lookup_join`` with hot keys salted, independently of Spark's skew join thresholds.

    A hot key's rows are salted with a hash of ``salt_source_col``, which should vary among them, and its lookup
    rows are replicated for each salt value. Unless the lookup table will be broadcast, hot key detection eagerly
    scans the key column, so this works best when ``df`` is read directly from a table.
    """
    hot_keys = [] if _fits_broadcast(lookup_df) else _estimate_hot_keys(df, key)
    if not hot_keys:
        return lookup_join(df, lookup_df, key, how)
    num_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(F.isnull(key) | F.col(key).isin(hot_keys), num_salts).otherwise(
        1
    )
    salted_df = df.withColumn("_salt", F.pmod(F.hash(salt_source_col), num_salts))
    replicated_lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup_join(salted_df, replicated_lookup_df, [key, "_salt"], how).drop(
        "_salt"
    )


def left_join_children(
    parent_df: DataFrame, child_df: DataFrame, key: str, child_id: str
) -> DataFrame:
    """Left join parents to children when the number of children per parent is skewed.

    Spark cannot split skewed partitions on the right side of a left join, so this unions an inner join with the
    unmatched parents.
    """
    unmatched_parents_df = parent_df.join(
        child_df.select(key).distinct(), key, "left_anti"
    )
    return unmatched_parents_df.unionByName(
        salted_join(child_df, parent_df, key, child_id), allowMissingColumns=True
    )


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def _estimate_hot_keys(df: DataFrame, key: str) -> list:
    """Estimate the hot keys with a fixed-size sketch. Estimation errors affect performance but not correctness."""
    top_keys, total_rows = df.selectExpr(
        f"approx_top_k(`{key}`, {HOT_KEY_INVERSE_SUPPORT})", "count(*)"
    ).first()
    return [
        value
        for value, count in top_keys
        if count * HOT_KEY_INVERSE_SUPPORT >= total_rows
    ]
