"""Distributed assignment of items to a bin-packing plan computed from a size histogram.

Items of the same size are interchangeable, so a plan only needs to specify how many go to each target. It therefore
scales with the number of sizes and bins rather than items, and the items are never collected to the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.steps import BROADCAST_ENTRIES
from millrace.operators.ranking import add_row_numbers
from millrace.sources.literals import create_dataframe


def compute_size_histogram(items: DataFrame, size_col: str) -> dict[int, int]:
    """Return the item count for each value of ``size_col``, which must have bounded cardinality."""
    return dict(items.groupBy(size_col).count().collect())


def assign_items_to_runs(
    items: DataFrame,
    size_col: str,
    order_by: Sequence[str],
    runs: Sequence[tuple],
    target_schema: str,
) -> DataFrame:
    """Assign the items of each size, sorted by ``order_by``, to the runs for that size.

    A run is a tuple of a size, an item count and the values for the columns in ``target_schema``. Each item gets those
    columns plus ``turn``, its zero-based position in the run. The range join on rank is binned by the average run
    length, so each item is compared with only a few runs even if its size has very many.
    """
    bin_width = sum(run[1] for run in runs) // max(len(runs), 1) + 1
    assigned_counts, plan_rows = Counter(), []
    for run_size, count, *target_values in runs:
        first_rank, last_rank = (
            assigned_counts[run_size] + 1,
            assigned_counts[run_size] + count,
        )
        plan_rows += [
            (run_size, rank_bin, first_rank, last_rank, *target_values)
            for rank_bin in range(first_rank // bin_width, last_rank // bin_width + 1)
        ]
        assigned_counts[run_size] = last_rank
    plan_df = create_dataframe(
        items.sparkSession,
        plan_rows,
        f"{size_col} long, stretch long, first long, last long, {target_schema}",
    )
    plan_df = F.broadcast(plan_df) if len(plan_rows) <= BROADCAST_ENTRIES else plan_df

    ranked = add_row_numbers(items, [size_col], order_by, "rank").withColumn(
        "stretch", F.expr(f"rank div {bin_width}")
    )
    assigned = ranked.join(plan_df, [size_col, "stretch"]).filter(
        F.col("rank").between(F.col("first"), F.col("last"))
    )
    return assigned.withColumn("turn", F.col("rank") - F.col("first")).drop(
        "stretch", "first", "last", "rank"
    )
