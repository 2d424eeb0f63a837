"""A stored table that validates rows on write and routes rejected rows to an error table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import timestamp_ntz_literal
from millrace.operators.changes import SafeDivision, merge_rows, update_rows
from millrace.operators.joins import lookup_join
from millrace.operators.validation import (
    RuleViolation,
    TableRules,
    accepted,
    get_rejected_rows,
    require_no_errors,
    validate_rows,
)
from millrace.session import run_concurrently
from millrace.sources.stored import StoredTable
from millrace.sources.workspace import cached, materialize


class ValidatedTable:
    """A data table at ``<path>`` (``rows``) and its error table at ``<path>_errors`` (``errors``).

    ``row_id`` is a column that uniquely identifies each input row, so an interrupted statement can be retried without
    inserting duplicates. It is stored alongside the typed fields, the ``carry`` passthrough columns, ``action`` (the
    last operation on the row) and ``first_error`` (set if the row was repaired). Errors are timestamped with ``as_of``.

    With ``strict``, any validation error raises ``RuleViolation`` and nothing is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: TableRules,
        row_id: str,
        as_of: datetime,
        carry: Sequence[str] = (),
    ):
        self.spark = spark
        self.rules = rules
        self.row_id = row_id
        self.as_of = as_of
        self.rows = StoredTable(spark, path)
        self.errors = StoredTable(spark, f"{path}_errors")
        self._origin = [row_id, *carry]

    def insert(self, raw_df: DataFrame, strict: bool = False) -> None:
        """Append the valid rows and log the rejected ones."""
        self._load(self.rows.missing(raw_df, [self.row_id]), self.rows.append, strict)

    def reload(self, raw_df: DataFrame, strict: bool = False) -> None:
        """Overwrite the table with the valid rows and log the rejected ones."""
        self._load(raw_df, self.rows.replace, strict)

    def insert_whole_batches(self, raw_df: DataFrame, batch_col: str) -> DataFrame:
        """Insert each batch only if all of its rows are valid. ``batch_col`` must be one of the ``carry`` columns.

        Rows already loaded are skipped, so late-arriving rows of a batch are treated as a separate insert. Returns
        the status of each insert with its first invalid row and error message, also written to ``<path>_batches``.
        """
        row_error = F.when(
            F.isnotnull("error"), F.struct(self.row_id, "error.error_message")
        )
        pending_df = validate_rows(
            self.rows.missing(raw_df, [self.row_id]), self.rules, self._origin
        )
        with cached(pending_df.drop("original_row")) as validated_df:
            batch_status_df = validated_df.groupBy(batch_col).agg(
                F.count("*").alias("row_count"),
                F.count("error").alias("bad_rows"),
                F.min(row_error)[self.row_id].alias("first_bad_row"),
                F.min(row_error)["error_message"].alias("reason"),
                (F.count("error") == 0).alias("committed"),
            )
            batch_status_df = StoredTable(
                self.spark, f"{self.rows.path}_batches"
            ).replace(batch_status_df)
            valid_batches_df = batch_status_df.filter("committed").select(batch_col)
            self.rows.append(
                self._newly_loaded(
                    lookup_join(
                        validated_df,
                        valid_batches_df,
                        batch_col,
                        "left_semi",
                        nulls_match=True,
                    )
                )
            )
        return batch_status_df

    def replay(
        self, repairs: Mapping[str, Column], where: Column | None = None
    ) -> None:
        """Apply ``repairs`` to rejected inserts matching ``where`` and move the rows that now pass into the table.

        Both arguments are evaluated on the original string columns. Rows that still fail remain in the error
        table unchanged.
        """
        errors_df = self.errors.read()
        rejected_df = errors_df.filter(F.col("statement") == "INSERT").select(
            *self._origin,
            F.col("error_code").alias("first_error"),
            *(F.col("original_row")[name].alias(name) for name in self.rules.names),
        )
        if where is not None:
            rejected_df = rejected_df.filter(where)
        recovered_df = accepted(
            validate_rows(
                rejected_df.withColumns(dict(repairs)),
                self.rules,
                [*self._origin, "first_error"],
            )
        )
        # Append first: if the job fails between the two writes, the next replay only needs to clear the errors.
        self.rows.append_missing(
            self._as_stored(recovered_df.withColumn("action", F.lit("RECOVERED"))),
            [self.row_id],
        )
        resolved_keys_df = recovered_df.select(
            self.row_id, F.lit("INSERT").alias("statement")
        )
        self.errors.replace(
            lookup_join(
                errors_df, resolved_keys_df, [self.row_id, "statement"], "left_anti"
            )
        )

    def update(
        self,
        where: Column,
        assignments: Mapping[str, Column | SafeDivision],
        strict: bool = False,
    ) -> DataFrame:
        """Update matching rows and return the ``update_rows`` result. Rows that fail are logged and left unchanged."""
        updated_df = update_rows(self.rows.read(), self.rules, where, assignments)
        self._commit(updated_df, updated_df, "UPDATE", strict)
        return updated_df

    def merge(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        update_cols: Sequence[str],
        strict: bool = False,
    ) -> None:
        """Upsert typed changes: update ``update_cols`` in rows that match on ``keys`` and insert unmatched changes."""
        non_null_keys_df = changes_df.dropna(subset=list(keys))
        if (
            duplicate_key := non_null_keys_df.groupBy(*keys)
            .count()
            .filter(F.col("count") > 1)
            .first()
        ):
            raise RuleViolation(
                f"Several changes have the same key: {duplicate_key.asDict()}"
            )
        target_df = self.rows.read()
        affected_df = materialize(
            _clear_original_row_if_valid(
                merge_rows(target_df, changes_df, self.rules, keys, update_cols)
            ),
            "merge",
        )
        unchanged_df = target_df.join(affected_df, self.row_id, "left_anti").withColumn(
            "action", F.lit("KEPT")
        )
        self._commit(
            affected_df,
            self._as_stored(unchanged_df).union(self._as_stored(affected_df)),
            "MERGE",
            strict,
        )

    def log(self, validated_df: DataFrame, statement: str) -> None:
        """Append validation errors to the error table, skipping any already logged by this run."""
        dedup_keys = [self.row_id, "statement", "error_time", "error_message"]
        self.errors.append_missing(
            self._error_rows(validated_df, statement), dedup_keys
        )

    def _load(
        self, raw_df: DataFrame, write: Callable[[DataFrame], DataFrame], strict: bool
    ) -> None:
        with cached(
            _clear_original_row_if_valid(
                validate_rows(raw_df, self.rules, self._origin)
            )
        ) as validated_df:
            if strict:
                require_no_errors(validated_df)
            run_concurrently(
                self.spark,
                lambda: write(self._newly_loaded(validated_df)),
                lambda: self.errors.append_missing(
                    self._error_rows(validated_df, "INSERT"), [self.row_id, "statement"]
                ),
            )

    def _commit(
        self,
        affected_df: DataFrame,
        new_state_df: DataFrame,
        statement: str,
        strict: bool,
    ) -> None:
        if strict:
            require_no_errors(affected_df)
        # Log errors first, because they cannot be recomputed once the table has been overwritten.
        self.log(affected_df, statement)
        self.rows.replace(self._as_stored(new_state_df.filter(F.isnotnull("action"))))

    def _error_rows(self, validated_df: DataFrame, statement: str) -> DataFrame:
        audit_cols = {
            "statement": F.lit(statement),
            "error_time": timestamp_ntz_literal(self.as_of),
        }
        return get_rejected_rows(validated_df, self._origin).withColumns(audit_cols)

    def _newly_loaded(self, validated_df: DataFrame) -> DataFrame:
        status_cols = {
            "action": F.lit("LOADED"),
            "first_error": F.lit(None).cast("string"),
        }
        return self._as_stored(accepted(validated_df).withColumns(status_cols))

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.select(*self._origin, *self.rules.names, "action", "first_error")


def _clear_original_row_if_valid(validated_df: DataFrame) -> DataFrame:
    """Set ``original_row`` to null for valid rows, since only the error table needs it."""
    return validated_df.withColumn(
        "original_row", F.when(F.isnotnull("error"), F.col("original_row"))
    )
