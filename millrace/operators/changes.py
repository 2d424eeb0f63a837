"""Updates and merges under a table's rules, as functions from its current rows to its next ones.

Both return rows with an ``error`` and an ``original_row``, as ``validation.screen`` does. A row whose
change fails keeps its old values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.operators.validation import (
    RejectionRule,
    TableRules,
    first_error,
    row_to_string_map,
)


class SafeDivision(NamedTuple):
    """A new value that is a division, so that a zero divisor is logged instead of failing the job."""

    dividend: Column
    divisor: Column


def update_rows(
    rows: DataFrame,
    rules: TableRules,
    where: Column,
    assignments: Mapping[str, Column | SafeDivision],
) -> DataFrame:
    """Assign new values in the rows that meet ``where``.

    ``action`` is UPDATED or KEPT, and the struct ``previous`` has the old values of the assigned columns.
    """
    chosen = F.coalesce(where, F.lit(False))
    faults, values = [], {}
    for name, value in assignments.items():
        if isinstance(value, SafeDivision):
            by_zero = value.dividend.isNotNull() & (value.divisor == 0)
            faults.append(
                RejectionRule(
                    by_zero, "DIVISION_BY_ZERO", name, f"The new {name} divides by zero"
                )
            )
            value = F.try_divide(*value)
        values[name] = value.try_cast(rows.schema[name].dataType)
        overflows = value.isNotNull() & values[name].isNull()
        faults.append(
            RejectionRule(
                overflows, "CAST", name, f"The new {name} does not fit its type"
            )
        )

    proposed = rows.withColumns(
        {
            **values,
            "_chosen": chosen,
            "previous": F.struct(*assignments),
            "original_row": row_to_string_map(rules.names),
            "error": first_error(faults),
        }
    )
    vetted = proposed.withColumn(
        "error", F.when(F.col("_chosen"), F.coalesce("error", rules.first_violation()))
    )
    applies = F.col("_chosen") & F.isnull("error")
    settled = {
        name: F.when(applies, F.col(name)).otherwise(F.col("previous")[name])
        for name in assignments
    }
    return vetted.withColumns(
        {**settled, "action": F.when(applies, "UPDATED").otherwise("KEPT")}
    ).drop("_chosen")


def merge_rows(
    target: DataFrame,
    changes: DataFrame,
    rules: TableRules,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Merge changes, at most one per key, into a target whose keys may repeat.

    Matching target rows take the change's ``columns``; other changes are inserted whole. Only those rows are
    returned. ``action`` is UPDATED or INSERTED; it is KEPT for an update that failed, and null for such an insert.
    A full outer join could not split a hot key, so updates and inserts are found by a join each.
    """
    matched = lookup_join(
        target,
        changes.select(*keys, F.struct(*columns).alias("_change")),
        keys,
        "inner",
    )
    updated = update_rows(
        matched, rules, F.lit(True), {name: F.col("_change")[name] for name in columns}
    )
    inserted = changes.join(
        target.select(*keys).distinct(), list(keys), "left_anti"
    ).withColumns(
        {
            "original_row": row_to_string_map(changes.columns),
            "error": rules.first_violation(),
        }
    )
    inserted = inserted.withColumn("action", F.when(F.isnull("error"), "INSERTED"))
    return updated.drop("_change", "previous").unionByName(
        inserted, allowMissingColumns=True
    )
