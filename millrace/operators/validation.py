"""Table schemas and constraints, and validation of raw string data against them.

An invalid value never fails the job. Instead, the row's ``error`` records the first violation, ordered by error code
(``CAST``, ``LENGTH``, ``NOT_NULL``, ``CHECK``) and then by field order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, LongType, StringType

from millrace.functions.text import case_when
from millrace.operators.reshape import compute_once

_ERROR_TYPE = "struct<error_code: string, error_column: string, error_message: string>"


class RuleViolation(ValueError):
    """Raised when rows violate a rule that must hold for every row."""


@dataclass(frozen=True)
class Field:
    """A typed column. ``default`` is used only when the column is missing from the input."""

    name: str
    data_type: DataType = StringType()
    required: bool = False
    max_length: int | None = None
    default: str | None = None

    def parse(self, text: Column) -> Column:
        """Cast a string to the field's type, or return null unless it fully matches the format. No trimming is done."""
        pattern = _get_type_pattern(self.data_type)
        value = text.try_cast(self.data_type)
        return (
            value if pattern is None else F.when(text.rlike(rf"\A{pattern}\z"), value)
        )


@dataclass(frozen=True)
class Check:
    """A named SQL check constraint on typed rows. Only false is a violation; null passes."""

    name: str
    clause: str
    column: str | None = None


@dataclass(frozen=True)
class TableRules:
    """The fields and check constraints of a table."""

    fields: tuple[Field, ...] = ()
    checks: tuple[Check, ...] = ()

    @property
    def names(self) -> list[str]:
        """The field names."""
        return [field.name for field in self.fields]

    def add_check(self, check: Check, existing_df: DataFrame) -> TableRules:
        """Return the rules with the check added. Raise ``RuleViolation`` if any existing row violates it."""
        if any(existing_check.name == check.name for existing_check in self.checks):
            raise ValueError(f"There already is a check named {check.name}")
        if (
            violations := count_check_violations(existing_df, [check])
            .first()
            .violations
        ):
            raise RuleViolation(
                f"{violations} existing rows break {check.name}: {check.clause}"
            )
        return replace(self, checks=(*self.checks, check))

    def drop_check(self, name: str) -> TableRules:
        """Return the rules without the named check."""
        if all(check.name != name for check in self.checks):
            raise ValueError(f"There is no check named {name}")
        return replace(
            self, checks=tuple(check for check in self.checks if check.name != name)
        )

    def for_changes(self, keys: Sequence[str]) -> TableRules:
        """Return the rules for staged changes, which must parse and have non-null keys but may be partial."""
        return TableRules(
            tuple(replace(field, required=field.name in keys) for field in self.fields)
        )

    def first_violation(self) -> Column:
        """Return the error for a typed row's first length, not-null or check constraint violation."""
        length_rules = [
            RejectionRule(
                F.length(f.name) > f.max_length,
                "LENGTH",
                f.name,
                f"{f.name} is over {f.max_length} characters",
            )
            for f in self.fields
            if f.max_length is not None
        ]
        not_null_rules = [
            RejectionRule(F.isnull(f.name), "NOT_NULL", f.name, f"{f.name} is required")
            for f in self.fields
            if f.required
        ]
        check_rules = [
            RejectionRule(
                ~F.expr(c.clause), "CHECK", c.column, f"{c.name} needs {c.clause}"
            )
            for c in self.checks
        ]
        return first_error([*length_rules, *not_null_rules, *check_rules])


class RejectionRule(NamedTuple):
    """A condition that rejects a row, and the error details to report."""

    condition: Column
    code: str
    column: str | None
    message: str


def first_error(rules: Iterable[RejectionRule]) -> Column:
    """Return the code, column and message of the first matching rejection rule, or null if none matches."""
    cases = (
        (rule.condition, F.struct(*map(F.lit, rule[1:])).cast(_ERROR_TYPE))
        for rule in rules
    )
    return case_when(cases).cast(_ERROR_TYPE)


def row_to_string_map(columns: Sequence[str]) -> Column:
    """Convert a row to a map of column name to string value. Unlike JSON serialization, this keeps null columns."""
    entries = ", ".join(f"{name!r}, string(`{name}`)" for name in columns)
    return F.expr(f"map({entries})")


def validate_rows(
    raw_df: DataFrame, rules: TableRules, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return the passthrough columns, the typed fields, ``error`` and ``original_row`` for every raw row."""
    raw_values = {
        f.name: (F.col(f.name) if f.name in raw_df.columns else F.lit(f.default))
        for f in rules.fields
    }
    parsed_values = F.struct(
        *(
            f.parse(raw_values[f.name].cast("string")).alias(f.name)
            for f in rules.fields
        )
    )
    cast_error = first_error(
        RejectionRule(
            raw_values[f.name].isNotNull() & F.col("_values")[f.name].isNull(),
            "CAST",
            f.name,
            f"{f.name} cannot be read as {f.data_type.simpleString()}",
        )
        for f in rules.fields
        if f.data_type != StringType()
    )
    typed_df = compute_once(raw_df, "_values", parsed_values).select(
        *passthrough_columns,
        "_values.*",
        cast_error.alias("error"),
        row_to_string_map(raw_df.columns).alias("original_row"),
    )
    return typed_df.withColumn("error", F.coalesce("error", rules.first_violation()))


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.filter(F.isnull("error")).drop("error", "original_row")


def get_rejected_rows(
    validated_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return the rows that failed validation, with the error code, column, message and original row."""
    return validated_df.filter(F.isnotnull("error")).select(
        *passthrough_columns, "error.*", "original_row"
    )


def require_no_errors(validated_df: DataFrame) -> None:
    """Raise ``RuleViolation`` if any row failed validation."""
    if rejected_row := get_rejected_rows(validated_df, []).first():
        raise RuleViolation(
            f"{rejected_row.error_message}, in the row {rejected_row.original_row}"
        )


def count_check_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Count, in one pass, the rows for which each check evaluates to false and those for which it is null."""
    check_stats = [
        F.struct(
            F.lit(check.name).alias("constraint_name"),
            F.lit(check.clause).alias("check_clause"),
            F.count("*").alias("rows_checked"),
            F.count_if(~F.expr(check.clause)).alias("violations"),
            F.count_if(F.expr(check.clause).isNull()).alias("unknown_rows"),
        )
        for check in checks
    ]
    report = df.agg(F.array(*check_stats).alias("verdicts")).select(
        F.inline("verdicts")
    )
    return report.withColumn("can_add", F.col("violations") == 0)


def _get_type_pattern(data_type: DataType) -> str | None:
    """Return the regex that strings of this type must match. Casting alone would accept ' 7', '1.239' and '2026'."""
    if isinstance(data_type, LongType):
        return "-?[0-9]{1,18}"
    if isinstance(data_type, DateType):
        return "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    if isinstance(data_type, DecimalType):
        fraction_pattern = (
            f"([.][0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
        return f"-?[0-9]{{1,{max(data_type.precision - data_type.scale, 1)}}}{fraction_pattern}"
    return None
