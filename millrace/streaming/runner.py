"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from millrace.sources.files import list_child_names
from millrace.sources.stored import StoredTable


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    With a processing-time interval in ``every``, such as "6 hours", the query runs until it is stopped. Without one,
    it processes all available data and terminates.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def run_stream(writer: DataStreamWriter, folder: str, name: str, trigger: Pace) -> None:
    """Run a streaming query until it terminates, resuming from its checkpoint in ``folder``."""
    writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", _checkpoint_path(folder, name)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    folder: str,
    name: str,
    trigger: Pace,
) -> None:
    """Call ``process_batch(batch_df, label)`` for each micro-batch.

    After a restart, an interrupted batch is replayed with the same label, so writes that use the label are idempotent.
    The query runs in update mode, so an aggregation emits only the keys that the batch changed. If no file has arrived
    yet, an empty batch is processed so that the output tables exist.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"{name}-{batch_id}")
    )
    run_stream(writer.outputMode("update"), folder, name, trigger)
    if not list_child_names(
        stream_df.sparkSession, f"{_checkpoint_path(folder, name)}/commits"
    ):
        process_batch(
            stream_df.sparkSession.createDataFrame([], stream_df.schema),
            f"{name}-start",
        )


def append_batches(
    stream_df: DataFrame,
    table: StoredTable,
    folder: str,
    name: str,
    trigger: Pace,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Transform each micro-batch and append it to a table exactly once, without reading the table."""

    def append_batch(batch_df: DataFrame, label: str) -> None:
        if table.folder_of(label):
            # The batch is already committed, but Spark updates its state store only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(transform(batch_df), label)

    run_batches(stream_df, append_batch, folder, name, trigger)


def _checkpoint_path(folder: str, name: str) -> str:
    return f"{folder}/checkpoints/{name}"
