"""Sequence packing of tokenized documents using the minimum bin slack heuristic.

Documents are first chunked only where they exceed the sequence capacity. The packing plan is computed from the
histogram of chunk lengths, which has at most ``capacity`` entries, so planning stays cheap for a corpus of any size.
Chunks whose best packing pattern still leaves too much slack are instead concatenated and split at sequence boundaries.
"""

from __future__ import annotations

import struct
from array import array
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    ArrayCache,
    build_binary_array,
    flatten_binary_array,
    map_text_batches,
    broadcast_worker_singleton,
    select_utf8_texts,
)
from millrace.llm.placement import assign_items_to_runs, compute_size_histogram
from millrace.llm.steps import broadcast_if_small, store
from millrace.llm.tokenizer import load_encoder, read_model, split_pretokens

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1

# Maximum fraction of a sequence that may be left unused to avoid splitting its chunks.
MAX_SLACK = 0.01


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str = TOKENIZER_FILE,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split the result into chunks of at most ``capacity`` tokens.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and ``ids`` as
    little-endian unsigned 32-bit integers. A null or empty text yields one chunk containing only ``eos_id``. Duplicate
    rows and null ids each yield their own chunks, other columns are ignored, and empty input returns no rows.
    """
    get_encoder = broadcast_worker_singleton(
        docs.sparkSession, _CachingEncoder, read_model(tokenizer_file)
    )

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        ids, bounds = get_encoder().encode(batch["text"])
        ids = np.insert(ids, bounds[1:], eos_id)
        doc_tokens = np.diff(bounds) + 1
        doc_idx = np.repeat(np.arange(len(batch)), -(-doc_tokens // capacity))
        start = (np.arange(len(doc_idx)) - np.searchsorted(doc_idx, doc_idx)) * capacity
        length = np.minimum(doc_tokens[doc_idx] - start, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": build_binary_array(ids, 4 * np.pad(np.cumsum(length), (1, 0))),
        }

    return map_text_batches(
        select_utf8_texts(docs),
        chunk_batch,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, most_slack: float = MAX_SLACK
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both zero-based and contiguous, to the chunks from ``tokenize_and_chunk``.

    In every sequence but the last, the unused fraction is at most ``most_slack``. A chunk that cannot be placed whole
    within that limit may be split in two; ``most_slack=1`` disables splitting.

    Every token is placed exactly once, including those of duplicate rows and null ids. Chunks of equal length are
    ordered by a hash of ``doc_id`` and ``start``, so adjacent documents are spread across sequences. Other columns are
    preserved, but existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns no rows.
    """
    if not 0 <= most_slack <= 1:
        raise ValueError("The slack must lie between 0 and 1")
    chunk_struct = F.struct("*").alias("piece")
    chunks = chunks.drop("sequence_id", "offset").select(
        chunk_struct, F.monotonically_increasing_id().alias("row")
    )
    chunks = store(chunks, "pieces")
    items = chunks.select(
        "row", "piece.length", F.xxhash64("piece.doc_id", "piece.start").alias("lot")
    )

    runs = list(
        _plan_to_runs(
            plan_minimum_slack_packing(
                compute_size_histogram(items, "length"), capacity
            ),
            capacity,
            most_slack,
        )
    )
    assigned = assign_items_to_runs(
        items,
        "length",
        ["lot", "row"],
        runs,
        "origin long, pitch long, per_filling long",
    )
    global_offsets = assigned.selectExpr(
        "row",
        "origin + turn div per_filling * pitch + turn % per_filling * length AS place",
    )
    return _split_at_sequence_boundaries(
        chunks.join(broadcast_if_small(store(global_offsets, "places")), "row"),
        capacity,
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, the start ``offsets`` of its chunks, and its ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    ids = F.rpad(ids, 4 * padded_length, F.lit(struct.pack("<I", pad_id)))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
        ids.alias("ids"),
    )


def plan_minimum_slack_packing(
    length_counts: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Return packing patterns (chunk counts by length) that cover the histogram, each with its number of sequences.

    Each pattern starts with the longest remaining chunk, which would only get harder to place, and adds the multiset
    of lengths that minimizes slack. The pattern is repeated as many times as the remaining counts allow.
    """
    if not all(
        length is not None and 0 < length <= capacity for length in length_counts
    ):
        raise ValueError(f"Pieces must have 1 to {capacity} tokens")
    remaining, plan = Counter(dict(sorted(length_counts.items(), reverse=True))), []
    while remaining:
        longest = next(iter(remaining))
        pattern = solve_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        plan.append((pattern, repeats))
        remaining -= {length: count * repeats for length, count in pattern.items()}
    return plan


def solve_subset_sum(length_counts: Mapping[int, int], max_sum: int) -> Counter:
    """Return the multiset of lengths with the largest sum not exceeding ``max_sum``, preferring earlier lengths.

    Uses bitset dynamic programming, where bit ``s`` is set if the sum ``s`` is reachable. Each length's count is split
    into groups of 1, 2, 4 and so on (binary splitting), and backtracking through the groups recovers the solution.
    """
    reachable = 1
    mask = (2 << max_sum) - 1
    groups = []
    for length, count in length_counts.items():
        if reachable >> max_sum:
            break
        count = min(count, max_sum // length)
        group_size = 1
        while count:
            groups.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & mask
            count -= group_size
            group_size = min(2 * group_size, count)

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(groups):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _plan_to_runs(
    plan: list[tuple[Counter, int]], capacity: int, most_slack: float
) -> Iterator[tuple]:
    """Convert a packing plan into runs positioned by global token offset.

    Patterns within the slack limit come first and take one sequence per repeat. The rest are concatenated without gaps.
    """

    def exceeds_max_slack(pattern: Counter) -> bool:
        return capacity - sum(pattern.elements()) > most_slack * capacity

    next_offset = 0
    for pattern, repeats in sorted(plan, key=lambda entry: exceeds_max_slack(entry[0])):
        offset = next_offset
        stride = sum(pattern.elements()) if exceeds_max_slack(pattern) else capacity
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, count * repeats, offset, stride, count
            offset += length * count
        next_offset += stride * repeats


def _split_at_sequence_boundaries(placed: DataFrame, capacity: int) -> DataFrame:
    """Split each ``piece`` into one row per sequence it overlaps, based on its global token offset ``place``."""
    sequence_ids = F.expr(
        f"sequence(place div {capacity}, (place + piece.length - 1) div {capacity})"
    )
    chunk = F.col("piece")
    global_offset = F.col("place")
    sequence_start = F.col("sequence_id") * capacity
    slice_start = F.greatest(sequence_start - global_offset, F.lit(0))
    length = (
        F.least(chunk["length"], sequence_start + capacity - global_offset)
        - slice_start
    )
    ids = F.substring(
        chunk["ids"], (4 * slice_start + 1).cast("int"), (4 * length).cast("int")
    )
    part = (
        chunk.withField("start", chunk["start"] + slice_start)
        .withField("length", length)
        .withField("ids", ids)
    )
    parts = placed.withColumn("sequence_id", F.explode(sequence_ids))
    parts = parts.select(
        part.alias("part"),
        "sequence_id",
        (global_offset + slice_start - sequence_start).alias("offset"),
    )
    return parts.select("part.*", "sequence_id", "offset")


class _CachingEncoder:
    def __init__(self, model: bytes):
        encoder = load_encoder(model)
        self.prefix = encoder.prefix
        self.cache = ArrayCache(
            lambda pretokens: (
                array("I", ids).tobytes() for ids in encoder.encode(pretokens)
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        pretokens, codes, bounds = split_pretokens(texts, self.prefix)
        data, offsets = flatten_binary_array(self.cache(pretokens).take(codes))
        return data.view(np.uint32).astype("<u4", copy=False), offsets[bounds] // 4
