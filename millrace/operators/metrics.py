"""A metrics layer: declare tables, dimensions and metrics once, then ask for them by name.

Every metric is a formula over sums. Each table is summed at its own grain before it meets another, so a metric
never changes because of the metrics requested beside it, and a hot key is one row by the time it is joined.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import case_when
from millrace.operators.reshape import union_by_name

# Per dimension, the values to keep or a function from its column to a condition.
Filters = Mapping[str, Sequence[object] | Callable[[Column], Column]]


class MetricsError(ValueError):
    """A request that the model cannot answer."""


@dataclass(frozen=True)
class Metric:
    """``sums`` are SQL expressions on a table's rows; ``formula`` is SQL on their totals ``{0}``, ``{1}``..."""

    sums: tuple[str, ...]
    formula: str


def total(value: str, data_type: str = "bigint") -> Metric:
    """The sum of a value; null without values."""
    return Metric((value,), f"cast({{0}} AS {data_type})")


def count(where: str = "true") -> Metric:
    """The number of rows that meet a condition; 0 without any."""
    return Metric((f"if({where}, 1, 0)",), "coalesce({0}, 0)")


def mean(value: str) -> Metric:
    """The mean of a value over the rows that have it."""
    return Metric(
        (value, f"if(({value}) IS NULL, 0, 1)"), "try_divide(double({0}), {1})"
    )


def percentage(part: str, whole: str) -> Metric:
    """100 times the sum of ``part`` over the sum of ``whole``; null if that is 0."""
    return Metric((part, whole), "try_divide(100 * double({0}), double({1}))")


@dataclass(frozen=True)
class ParentRelationship:
    """A many-to-one relationship to the table in which ``key`` is unique.

    Without a key, the child's rows were unnested from the parent's and still carry its columns.
    """

    table: str
    key: str | None = None


@dataclass(frozen=True)
class Table:
    """Rows with their dimensions (name to SQL expression), metrics and parent."""

    rows: DataFrame
    dimensions: Mapping[str, str] = field(default_factory=dict)
    metrics: Mapping[str, Metric] = field(default_factory=dict)
    parent: ParentRelationship | None = None


def column_dimensions(*columns: str) -> dict[str, str]:
    """Dimensions that are plain columns."""
    return {column: column for column in columns}


class MetricsModel:
    """Answers requests over named tables.

    A metric can be grouped by the dimensions of its own table and of that table's ancestors. Unrelated tables
    that declare the same dimension, such as a plant, are lined up on it.
    """

    def __init__(self, **tables: Table):
        self.tables = tables
        self._owners: dict[str, str] = {}
        for name, table in tables.items():
            if table.parent and table.parent.table not in tables:
                raise MetricsError(
                    f"Table {name} has the unknown parent {table.parent.table}"
                )
            for metric in table.metrics:
                if self._owners.setdefault(metric, name) != name:
                    raise MetricsError(f"Metric {metric} is declared twice")

    def query(
        self,
        dimensions: Sequence[str],
        metrics: Sequence[str],
        where: Filters | None = None,
        having: Column | str | None = None,
        orphans: bool = True,
    ) -> DataFrame:
        """Return the metrics for each combination of the dimensions.

        ``where`` filters rows by any dimension before grouping and ``having`` filters the answer. Rows without
        a parent row count under null parent dimensions, or not at all if ``orphans`` is false.
        """
        grouped = self._summands(dimensions, metrics, where, orphans).groupBy(
            *dimensions
        )
        answer = grouped.agg(*map(self.over_subtotals, metrics))
        return answer if having is None else answer.filter(having)

    def breakdowns(
        self,
        groupings: Mapping[str, Sequence[str]],
        metrics: Sequence[str],
        where: Filters | None = None,
        having: Column | str | None = None,
    ) -> DataFrame:
        """Answer several groupings in one pass. ``breakdown`` names each row's; other dimensions are null."""
        if len({frozenset(grouping) for grouping in groupings.values()}) < len(
            groupings
        ):
            raise MetricsError("Two breakdowns have the same dimensions")
        dimensions = list(
            dict.fromkeys(name for grouping in groupings.values() for name in grouping)
        )
        label = case_when(
            (F.grouping_id() == _grouping_id(grouping, dimensions), name)
            for name, grouping in groupings.items()
        )
        grouped = self._summands(dimensions, metrics, where, orphans=True).groupingSets(
            [list(grouping) for grouping in groupings.values()], *dimensions
        )
        answer = grouped.agg(
            label.alias("breakdown"), *map(self.over_subtotals, metrics)
        )
        answer = answer.select("breakdown", *dimensions, *metrics)
        return answer if having is None else answer.filter(having)

    def by_each(
        self,
        dimensions: Mapping[str, str],
        metrics: Sequence[str],
        within: Sequence[str] = (),
        where: Filters | None = None,
        having: Column | str | None = None,
    ) -> DataFrame:
        """Group by one dimension at a time, as rows of ``dimension`` (its label) and ``dimension_value``."""
        groupings = {label: [*within, name] for label, name in dimensions.items()}
        value = F.coalesce(
            *(F.col(name).cast("string") for name in dimensions.values())
        )
        return self.breakdowns(groupings, metrics, where, having).select(
            *within,
            F.col("breakdown").alias("dimension"),
            value.alias("dimension_value"),
            *metrics,
        )

    def dimension_values(
        self, table: str, dimensions: Sequence[str], where: Filters | None = None
    ) -> DataFrame:
        """Return the combinations of the dimensions that occur in a table."""
        return self._table_summands(
            table, dimensions, {}, where, orphans=True
        ).distinct()

    def subtotals(self, dimensions: Sequence[str], metrics: Sequence[str]) -> DataFrame:
        """Return the sums behind the metrics per combination of the dimensions, for the caller to regroup."""
        sums = [
            F.sum(name).alias(name) for metric in metrics for name in self._sums(metric)
        ]
        return (
            self._summands(dimensions, metrics, None, orphans=True)
            .groupBy(*dimensions)
            .agg(*sums)
        )

    def of_subtotal(self, metric: str) -> Column:
        """The metric's value in one row of subtotals."""
        return F.expr(self._metric(metric).formula.format(*self._sums(metric))).alias(
            metric
        )

    def over_subtotals(self, metric: str) -> Column:
        """Aggregate: the metric's value over a group of subtotals."""
        totals = [f"sum({name})" for name in self._sums(metric)]
        return F.expr(self._metric(metric).formula.format(*totals)).alias(metric)

    def _metric(self, name: str) -> Metric:
        if name not in self._owners:
            raise MetricsError(
                f"Unknown metric {name}; the model has {', '.join(self._owners)}"
            )
        return self.tables[self._owners[name]].metrics[name]

    def _sums(self, metric: str) -> dict[str, str]:
        return {
            f"_{metric}_{index}": value
            for index, value in enumerate(self._metric(metric).sums)
        }

    def _summands(
        self,
        dimensions: Sequence[str],
        metrics: Sequence[str],
        where: Filters | None,
        orphans: bool,
    ) -> DataFrame:
        if not metrics:
            raise MetricsError("Ask for at least one metric, or use dimension_values")
        sums_by_table: dict[str, dict[str, str]] = {}
        for metric in metrics:
            sums = self._sums(metric)
            sums_by_table.setdefault(self._owners[metric], {}).update(sums)
        return union_by_name(
            self._table_summands(name, dimensions, sums, where, orphans)
            for name, sums in sums_by_table.items()
        )

    def _table_summands(
        self,
        name: str,
        dimensions: Sequence[str],
        sums: Mapping[str, str],
        where: Filters | None,
        orphans: bool,
    ) -> DataFrame:
        needed = list(dict.fromkeys([*dimensions, *(where or {})]))
        self._require_reachable(name, needed)
        rows = self._with_dimensions(name, needed, sums, {}, orphans)
        for dimension, keep in (where or {}).items():
            rows = rows.filter(
                keep(F.col(dimension))
                if callable(keep)
                else F.col(dimension).isin(keep)
            )
        return rows.select(*dimensions, *sums)

    def _with_dimensions(
        self,
        name: str,
        needed: Sequence[str],
        sums: Mapping[str, str],
        keys: Mapping[str, str],
        orphans: bool,
    ) -> DataFrame:
        """Return a table's keys, summands and needed dimensions, joining only as far up as those require."""
        own, parent = self._dimensions_without_join(name)
        inherited = [dimension for dimension in needed if dimension not in own]
        joins_parent = parent is not None and (bool(inherited) or not orphans)
        link = f"_{name}_parent"
        groups = {
            **keys,
            **{dimension: own[dimension] for dimension in needed if dimension in own},
        }
        if joins_parent:
            groups[link] = parent.key
        rows = self.tables[name].rows.selectExpr(
            *(f"{sql} AS {alias}" for alias, sql in (groups | sums).items())
        )
        if not joins_parent:
            return rows
        if sums:
            rows = rows.groupBy(*groups).agg(
                *(F.sum(alias).alias(alias) for alias in sums)
            )
        parents = self._with_dimensions(
            parent.table, inherited, {}, {link: parent.key}, orphans
        )
        return rows.join(parents, link, "left" if orphans else "inner").drop(link)

    def _dimensions_without_join(
        self, name: str
    ) -> tuple[dict[str, str], ParentRelationship | None]:
        table = self.tables[name]
        if table.parent is None or table.parent.key is not None:
            return dict(table.dimensions), table.parent
        carried, parent = self._dimensions_without_join(table.parent.table)
        return {**carried, **table.dimensions}, parent

    def _require_reachable(self, name: str, dimensions: Sequence[str]) -> None:
        if name not in self.tables:
            raise MetricsError(f"Unknown table {name}")
        lineage = [self.tables[name]]
        while lineage[-1].parent:
            lineage.append(self.tables[lineage[-1].parent.table])
        for dimension in dimensions:
            if not any(dimension in table.dimensions for table in self.tables.values()):
                raise MetricsError(f"Unknown dimension {dimension}")
            if not any(dimension in table.dimensions for table in lineage):
                raise MetricsError(
                    f"Dimension {dimension} cannot be reached from {name} without repeating rows"
                )


def _grouping_id(grouping: Sequence[str], dimensions: Sequence[str]) -> int:
    """What ``grouping_id()`` returns for a grouping: one bit per dimension, set if it is left out."""
    return sum(
        1 << bit
        for bit, name in enumerate(reversed(dimensions))
        if name not in grouping
    )
