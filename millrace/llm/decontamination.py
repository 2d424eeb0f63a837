"""Benchmark contamination detection, including items whose numbers, names or units were changed.

Words are casefolded and stripped of punctuation. Each text then yields two token sequences: a verbatim one, and a
template in which each number, name and unit becomes a typed slot. Sliding windows over both are joined to the
benchmark's windows by hash. A match also requires consistent slots: two slots have equal values in the document if
and only if they do in the benchmark item.
"""

from __future__ import annotations

import re
import struct
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from millrace.llm.batches import (
    BoundedCache,
    TokenizedBatch,
    map_text_batches,
    broadcast_worker_singleton,
    find_run_starts,
    select_utf8_texts,
    rolling_hashes,
)
from millrace.llm.documents import exclude_ids
from millrace.llm.steps import BROADCAST_ENTRIES, skew_join, store
from millrace.operators.joins import lookup_join

WINDOW_WORDS = 13
MIN_ITEM_WORDS = 6

# Vocabularies for classifying words as numbers or units.
NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion""".split()
)
UNITS = frozenset(
    """mm cm m km millimeter centimeter meter kilometer metre kilometre inch inches foot feet ft yard mile mg g kg gram
    kilogram ton ounce oz pound lb ml l liter litre gallon cup second minute hour day week month year mph kmh dollar
    cent euro yen usd eur percent degree celsius fahrenheit watt volt joule""".split()
)
# Words commonly capitalized at the start of a sentence. Any other capitalized word is treated as a name.
SENTENCE_STARTERS = frozenset(
    """a after all an and are as at before but by calculate can compute determine do does during each every find for
    from given he her his how i if in is it its let now of on she so solve suppose that the their then there these they
    this to we what when where which while who why with you""".split()
)

_PUNCTUATION, _FIXED, _NUMBER, _NAME, _UNIT = range(5)
_WINDOW_SCHEMA = "doc_id long, start int, stop int, width int, verbatim boolean, template long, slots long"

# Bits per benchmark window and total size cap (16 MB) of the Bloom filter that drops most windows before the join.
_BITS_PER_WINDOW, _MOST_BITS = 256, 1 << 27


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shortest_item: int = MIN_ITEM_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and match statistics.

    ``n_verbatim`` and ``n_templated`` count the verbatim and template window matches, and ``item_id`` is the smallest
    matching item id. Null or empty texts are never flagged, and an empty benchmark flags nothing. Rows that share an
    id, including null, each get an output row with their combined statistics. Other columns are ignored, and empty
    input returns no rows.
    """
    match_stats = (
        find_benchmark_matches(docs, benchmark, window, shortest_item)
        .groupBy("doc_id")
        .agg(
            F.count_if("verbatim").alias("n_verbatim"),
            F.count_if(~F.col("verbatim")).alias("n_templated"),
            F.min("item_id").alias("item_id"),
        )
    )
    report = lookup_join(
        docs.select("doc_id"),
        store(match_stats, "evidence"),
        "doc_id",
        nulls_match=True,
    )
    report = report.select(
        "doc_id",
        F.isnotnull("n_verbatim").alias("contaminated"),
        *match_stats.columns[1:],
    )
    return report.fillna(0, ["n_verbatim", "n_templated"])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shortest_item: int = MIN_ITEM_WORDS,
) -> DataFrame:
    """Drop the rows that ``contamination_report`` flags as contaminated, preserving all columns."""
    return exclude_ids(
        docs,
        find_benchmark_matches(docs, benchmark, window, shortest_item)
        .select("doc_id")
        .distinct(),
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shortest_item: int = MIN_ITEM_WORDS,
) -> DataFrame:
    """Return the document windows that match the benchmark (``item_id``, ``text``).

    Each match has ``doc_id``, the word range [``start``, ``stop``), the smallest ``item_id`` containing the window,
    and a ``verbatim`` flag (false for template matches). An item shorter than ``window`` must match in full. Items
    with fewer than ``shortest_item`` words and windows that are mostly slots are skipped to avoid false positives.
    """
    items = select_utf8_texts(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    )
    item_windows = map_text_batches(
        items,
        partial(_extract_benchmark_windows, window, min(shortest_item, window)),
        _WINDOW_SCHEMA,
    )
    item_windows = item_windows.groupBy("template", "slots", "verbatim", "width").agg(
        F.min("doc_id").alias("item_id")
    )
    item_windows = store(
        item_windows.withColumnRenamed("slots", "item_slots"), "benchmark"
    )
    counts_by_width = dict(item_windows.groupBy("width").count().collect())
    n_windows = sum(counts_by_width.values())

    get_scanner = broadcast_worker_singleton(
        docs.sparkSession,
        _WindowScanner,
        _build_bloom_filter(item_windows, n_windows),
        sorted(counts_by_width) or [window],
    )
    candidates = map_text_batches(
        select_utf8_texts(docs),
        lambda batch: get_scanner().suspects(batch),
        _WINDOW_SCHEMA,
    )
    item_windows = item_windows.select("template", "item_slots", "item_id")
    if n_windows <= BROADCAST_ENTRIES:
        matches = candidates.join(F.broadcast(item_windows), "template")
    else:
        matches = skew_join(
            store(candidates, "suspects"), item_windows, "template", ["doc_id", "start"]
        )
    return matches.filter("slots = item_slots").select(
        "doc_id", "start", "stop", "item_id", "verbatim"
    )


class _TokenSequence(NamedTuple):
    """The tokens of a batch slice. Tokens match on ``symbol``; ``value`` hashes the content of a ``slot`` token."""

    verbatim: bool
    symbol: np.ndarray
    value: np.ndarray
    slot: np.ndarray
    text: np.ndarray
    first_word: np.ndarray
    last_word: np.ndarray

    def windows(
        self, width: int, select_starts: Callable[[np.ndarray], np.ndarray]
    ) -> dict[str, np.ndarray]:
        """Return columns for the windows that ``select_starts`` picks by hash, excluding any that span texts."""
        hashes = rolling_hashes(self.symbol, width) + np.uint64(self.verbatim)
        starts = select_starts(hashes)
        starts = starts[self.text[starts] == self.text[starts + width - 1]]
        # Encode each slot as the distance to the previous slot with the same value, so only equality matters.
        pattern, n_slots = np.zeros(len(starts), np.int64), np.zeros(
            len(starts), np.int64
        )
        for offset in range(width):
            pos = starts + offset
            distance = np.zeros(len(starts), np.int64)
            for lag in range(offset, 0, -1):
                distance[
                    self.slot[pos]
                    & self.slot[pos - lag]
                    & (self.value[pos] == self.value[pos - lag])
                ] = lag
            pattern, n_slots = (
                pattern * (2 * width + 1) + distance,
                n_slots + self.slot[pos],
            )
        columns = {
            "doc_id": self.text[starts],
            "start": self.first_word[starts],
            "stop": self.last_word[starts + width - 1] + 1,
            "width": np.full(len(starts), width),
            "verbatim": np.full(len(starts), self.verbatim),
            "template": hashes[starts].view(np.int64),
            "slots": pattern,
        }
        return {name: column[2 * n_slots <= width] for name, column in columns.items()}


class _WindowScanner:
    """Per-worker scanner that finds candidate windows by probing the benchmark's Bloom filter."""

    def __init__(self, bitmap: np.ndarray, widths: Sequence[int]):
        self.bitmap = bitmap
        self.widths = widths
        self.classify = BoundedCache(partial(map, _classify_word))

    def suspects(self, batch: pa.RecordBatch) -> dict:
        sequences = _build_token_sequences(batch["text"], self.classify)
        return _concat_window_columns(
            batch,
            [
                sequence.windows(width, self._marked)
                for sequence in sequences
                for width in self.widths
            ],
        )

    def _marked(self, hashes: np.ndarray) -> np.ndarray:
        cells = self.bitmap[(hashes >> 40).view(np.int64) & (len(self.bitmap) - 1)]
        return np.flatnonzero(
            (cells >> (hashes >> 34 & 63)) & (cells >> (hashes >> 28 & 63)) & 1
        )


def _build_bloom_filter(item_windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build the blocked Bloom filter that ``_WindowScanner`` probes, setting two bits of one 64-bit cell per window."""
    bitmap = np.zeros(
        min(1 << (max(n_windows, 1) * _BITS_PER_WINDOW).bit_length(), _MOST_BITS) // 64,
        np.uint64,
    )
    mask_sql = "shiftleft(1L, int(shiftright(template, 34) & 63)) | shiftleft(1L, int(shiftright(template, 28) & 63))"
    cell_idx = F.shiftright("template", 40).bitwiseAND(len(bitmap) - 1).alias("cell")
    cells = (
        item_windows.groupBy(cell_idx)
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return bitmap


def _extract_benchmark_windows(
    window: int, shortest_item: int, batch: pa.RecordBatch
) -> dict:
    parts = []
    for sequence in _build_token_sequences(
        batch["text"], BoundedCache(partial(map, _classify_word))
    ):
        widths = np.minimum(np.bincount(sequence.text), window)[sequence.text]
        for width in range(shortest_item, window + 1):
            parts.append(
                sequence.windows(
                    width, lambda hashes: np.flatnonzero(widths[: len(hashes)] == width)
                )
            )
    return _concat_window_columns(batch, parts)


def _concat_window_columns(
    batch: pa.RecordBatch, parts: Sequence[dict[str, np.ndarray]]
) -> dict:
    columns = {
        name: np.concatenate([part[name] for part in parts]) for name in parts[0]
    }
    return columns | {"doc_id": batch["doc_id"].take(columns["doc_id"])}


def _build_token_sequences(
    texts: pa.Array, classify: BoundedCache
) -> Iterator[_TokenSequence]:
    words = TokenizedBatch(texts)
    vocab_kinds, vocab_values = (
        np.frombuffer(b"".join(classify(words.vocabulary)), "<u8").reshape(-1, 2).T
    )
    word_idx = np.flatnonzero((vocab_kinds != _PUNCTUATION)[words.codes])
    kinds = vocab_kinds[words.codes[word_idx]]
    values = vocab_values[words.codes[word_idx]]
    text_idx = words.text[word_idx]
    positions = words.place[word_idx]
    yield _TokenSequence(
        True,
        values,
        values,
        np.zeros(len(word_idx), bool),
        text_idx,
        positions,
        positions,
    )

    # Merge adjacent words of the same kind, such as "Mary Ann" or "two hundred", into one slot.
    run_starts = find_run_starts(
        text_idx, kinds, np.where(kinds == _FIXED, positions, 0)
    )
    run_ends = np.append(run_starts, len(word_idx))[1:] - 1
    kinds = kinds[run_starts]
    values = np.diff(np.cumsum(values)[run_ends], prepend=np.uint64(0))
    is_slot = kinds != _FIXED
    placeholders = np.array(
        [xxh3_64_intdigest(b"", seed) for seed in range(_UNIT + 1)], np.uint64
    )
    symbols = np.where(is_slot, placeholders[kinds], values)
    yield _TokenSequence(
        False,
        symbols,
        values,
        is_slot,
        text_idx[run_starts],
        positions[run_starts],
        positions[run_ends],
    )


def _classify_word(word: bytes) -> bytes:
    """Return a word's kind and the hash of its normalized form, packed as two 64-bit integers."""
    stripped = re.sub(
        r"[\W_]+", "", unicodedata.normalize("NFKC", word.decode(errors="replace"))
    )
    normalized = stripped.casefold()
    if not normalized:
        kind = _PUNCTUATION
    elif normalized[0].isdigit() or normalized in NUMBER_WORDS:
        kind = _NUMBER
    elif normalized in UNITS or normalized.removesuffix("s") in UNITS:
        kind = _UNIT
    elif stripped[0].isupper() and normalized not in SENTENCE_STARTERS:
        kind = _NAME
    else:
        kind = _FIXED
    return struct.pack("<QQ", kind, xxh3_64_intdigest(normalized.encode()))
