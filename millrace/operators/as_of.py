"""Date-based as-of join, which Spark does not provide natively."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.operators.reshape import union_by_name


def asof_join_forward(
    df: DataFrame,
    events_df: DataFrame,
    key: str,
    date_col: str,
    event_date_col: str,
    event_id_col: str,
) -> DataFrame:
    """Join each row to the first event with the same key on or after its date, breaking ties by lowest event ID.

    Rows with a null key or date, or with no matching event, get null event columns. Both sides are first aggregated
    to one row per key and day, which bounds each window partition by the number of days and avoids a many-to-many join.
    """
    event_struct = F.struct(
        event_id_col, *events_df.drop(key, event_id_col).columns
    ).alias("_event")
    timeline_dfs = [
        events_df.select(key, F.col(event_date_col).alias(date_col), event_struct),
        df.select(key, date_col),
    ]
    daily_df = (
        union_by_name(timeline_dfs)
        .dropna(subset=[key, date_col])
        .groupBy(key, date_col)
        .agg(F.min("_event").alias("_event"))
    )
    backfill_window = (
        Window.partitionBy(key)
        .orderBy(F.desc(date_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    next_event_df = daily_df.withColumn(
        "_event", F.last("_event", ignorenulls=True).over(backfill_window)
    )
    return lookup_join(df, next_event_df, [key, date_col]).select(
        *df.columns, "_event.*"
    )
