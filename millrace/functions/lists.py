"""Expressions for array columns. Null arrays are treated as empty."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_empty_array(values: Column | str) -> Column:
    """Replace a null array with an empty one."""
    return F.coalesce(values, F.array())


def count_elements(
    values: Column | str, predicate: Callable[[Column], Column] | None = None
) -> Column:
    """Count the elements of an array, or only those matching ``predicate`` if given."""
    return F.coalesce(
        F.array_size(values if predicate is None else F.filter(values, predicate)),
        F.lit(0),
    )
