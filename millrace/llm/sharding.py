"""Sharding by best-fit-decreasing bin packing, keeping each group of documents in a single shard.

Group sizes are rounded up to twelve significant bits, an error of under 0.05%. The packing plan is computed from the
histogram of rounded sizes, which has fewer than 110,000 entries regardless of corpus size.
"""

from __future__ import annotations

import random
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.documents import nest_in_doc_struct, text_or_empty
from millrace.llm.placement import assign_items_to_runs, compute_size_histogram
from millrace.llm.steps import skew_join, store
from millrace.operators.ranking import add_row_numbers

SIGNIFICANT_BITS = 12


class ShardAllocation(NamedTuple):
    """The number of groups of a given size that are assigned to a shard."""

    size: int
    groups: int
    shard: int


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    capacity: int | None = None,
    group_by: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (consecutive from 0 per shard).

    ``size`` is the text's length in UTF-8 bytes plus one. Rows with the same ``group_by`` value share a shard. Pass
    either ``capacity`` in bytes, to minimize the number of shards, or ``shards``, to balance across that many. A group
    that exceeds the capacity gets its own shard. With fewer groups than shards, the trailing shards are empty.

    Nulls in the text and in ``group_by`` are treated as empty strings. Groups of equal size are assigned in hash
    order. Duplicate rows and rows with null ids each get a slot. Other columns are ignored, and empty input returns
    no rows.
    """
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    doc_sizes = store(
        docs.select("doc_id", _document_size(), checksum, _group_key(group_by)), "sizes"
    )
    assigned = skew_join(
        doc_sizes,
        _assign_groups_to_shards(doc_sizes, shards, capacity),
        "group",
        ["doc_id"],
    )
    numbered = add_row_numbers(
        assigned, ["shard"], ["group", "doc_id", "text_crc32"], "slot"
    )
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot")
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int | None = None,
    capacity: int | None = None,
    group_by: str = "text",
) -> None:
    """Write the documents to a new Parquet directory partitioned by shard, as assigned by ``assign_shards``.

    Several tasks may write to one shard; reading its files in name order yields its rows in slot order. The
    ``shard`` partition column replaces any input column of that name.
    """
    group_shards = _assign_groups_to_shards(
        docs.select(_document_size(), _group_key(group_by)), shards, capacity
    )
    keyed_docs = nest_in_doc_struct(docs).select(
        F.col("doc").dropFields("shard").alias("doc"),
        "doc.doc_id",
        _group_key(f"doc.{group_by}"),
    )
    assigned = skew_join(keyed_docs, group_shards, "group", ["doc_id"]).orderBy(
        "shard", "group", "doc_id"
    )
    assigned.select("doc.*", "shard").write.partitionBy("shard").parquet(path)


def best_fit_decreasing(
    size_histogram: Mapping[int, int], capacity: int
) -> list[ShardAllocation]:
    """Assign groups, largest first, to the shard with the least free space that can still fit them.

    That shard remains the best fit for further groups of the same size, so they are allocated in a single step.
    """
    allocations = []
    open_shards = _ShardCapacityTreap()
    shard_count = 0
    for size, remaining_groups in sorted(size_histogram.items(), reverse=True):
        while remaining_groups:
            best_fit = open_shards.take_tightest(size)
            if best_fit is None:
                best_fit = (max(capacity, size), shard_count)
                shard_count = shard_count + 1
            free_bytes, shard = best_fit
            group_count = min(remaining_groups, free_bytes // size)
            allocations.append(ShardAllocation(size, group_count, shard))
            open_shards.add(free_bytes - group_count * size, shard)
            remaining_groups -= group_count
    return allocations


def pack_balanced_shards(
    size_histogram: Mapping[int, int], shards: int
) -> list[ShardAllocation]:
    """Pack into at most ``shards`` shards, increasing the capacity from an even split until all groups fit."""
    remaining_bytes = sum(size * count for size, count in size_histogram.items())
    free_shards = shards
    for size, count in sorted(size_histogram.items(), reverse=True):
        if size * free_shards <= remaining_bytes:
            break
        remaining_bytes = remaining_bytes - size * count
        free_shards = free_shards - count
    capacity = -(-remaining_bytes // free_shards)
    step = capacity // 10_000 + 1
    while True:
        allocations = best_fit_decreasing(size_histogram, capacity)
        if all(allocation.shard < shards for allocation in allocations):
            return allocations
        capacity = capacity + step
        step = step + step // 4 + 1


def _document_size() -> Column:
    return (F.octet_length(text_or_empty()).cast("long") + 1).alias("size")


def _group_key(column: str) -> Column:
    """Hash the grouping column. A collision is harmless: it only puts both groups in the same shard."""
    return F.xxhash64(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "group"
    )


def _assign_groups_to_shards(
    doc_sizes: DataFrame, shards: int | None, capacity: int | None
) -> DataFrame:
    """Return each ``group`` with its ``shard`` and row count (``uses``)."""
    if (shards is None) == (capacity is None) or (shards or capacity or 0) < 1:
        raise ValueError(
            "Give either a positive number of shards or a positive capacity"
        )
    groups = doc_sizes.groupBy("group").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("uses")
    )
    shift_expr = f"greatest(length(bin(bytes)) - {SIGNIFICANT_BITS}, 0)"
    round_up_expr = f"shiftleft(shiftright(bytes - 1, {shift_expr}) + 1, {shift_expr})"
    groups = store(groups.withColumn("bytes", F.expr(round_up_expr)), "groups")

    size_histogram = compute_size_histogram(groups, "bytes")
    allocations = (
        pack_balanced_shards(size_histogram, shards)
        if shards
        else best_fit_decreasing(size_histogram, capacity)
    )
    return store(
        assign_items_to_runs(
            groups, "bytes", ["group"], allocations, "shard int"
        ).select("group", "shard", "uses"),
        "homes",
    )


@dataclass
class _TreapNode:
    key: tuple[int, int]
    priority: float
    left: _TreapNode | None = None
    right: _TreapNode | None = None


class _ShardCapacityTreap:
    """A treap (a binary search tree balanced by random priorities) keyed by ``(free_bytes, shard)``."""

    def __init__(self):
        self.root: _TreapNode | None = None
        self.priorities = random.Random(0)

    def add(self, free_bytes: int, shard: int) -> None:
        left, right = self._split(self.root, (free_bytes, shard))
        self.root = self._join(
            self._join(left, _TreapNode((free_bytes, shard), self.priorities.random())),
            right,
        )

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the smallest entry with at least ``size`` free bytes, or None if there is none."""
        node, best_fit = self.root, None
        while node:
            node, best_fit = (
                (node.left, node.key) if node.key[0] >= size else (node.right, best_fit)
            )
        if best_fit:
            left, right = self._split(self.root, best_fit)
            self.root = self._join(
                left, self._split(right, (best_fit[0], best_fit[1] + 1))[1]
            )
        return best_fit

    def _split(
        self, node: _TreapNode | None, key: tuple[int, int]
    ) -> tuple[_TreapNode | None, _TreapNode | None]:
        if node is None:
            return None, None
        if node.key < key:
            node.right, right = self._split(node.right, key)
            return node, right
        left, node.left = self._split(node.left, key)
        return left, node

    def _join(
        self, left: _TreapNode | None, right: _TreapNode | None
    ) -> _TreapNode | None:
        if left is None or right is None:
            return left or right
        if left.priority > right.priority:
            left.right = self._join(left.right, right)
            return left
        right.left = self._join(left, right.left)
        return right
