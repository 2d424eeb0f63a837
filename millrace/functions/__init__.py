"""Column expressions composed of built-in Spark functions, so they run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Return a Column given either a column or its name, as Spark's built-in functions accept."""
    return F.col(value) if isinstance(value, str) else value


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` or a nested lambda references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]
