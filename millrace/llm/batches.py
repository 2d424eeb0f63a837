"""Executor-side text processing: size-bounded Arrow batches, vectorized tokenization and rolling word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from millrace.llm.documents import text_or_empty

# Approximate amount of text a task processes at a time. Longer documents are not split.
SLICE_BYTES = 512 << 10

# Base of the rolling hash. Any odd number with well-mixed bits works.
_HASH_BASE = 0x9E3779B97F4A7C15


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, casting the text to UTF-8 bytes for batch processing."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // SLICE_BYTES
        for start, stop in pairwise([*find_run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, stop - start)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping[str, object]], schema: str
) -> DataFrame:
    """Map each batch slice of ``df``, which needs a binary ``text`` column, to the columns that ``func`` returns."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(func(batch), arrow_schema)
            for batch in slice_batches(batches)
        )

    return df.mapInArrow(process_partition, spark_schema)


def broadcast_worker_singleton[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast ``args`` and return a getter that lazily builds ``factory(*args)`` once for a worker's tasks."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_instance():
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_instance


class BoundedCache:
    """Size-bounded cache of ``compute`` results for short byte strings.

    When full, it evicts the newest entries, which frees space for new keys and retains the frequent ones, since those
    tend to appear early.
    """

    LONGEST_KEY = 48

    def __init__(
        self, compute: Callable[[list[bytes]], Iterable], capacity: int = 340_000
    ):
        self.compute = compute
        self.capacity = capacity
        self.known: dict[bytes, object] = {}

    def __call__(self, values: pa.Array) -> list:
        keys = values.to_numpy(zero_copy_only=False)
        results = list(map(self.known.get, keys))
        miss_idx = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            miss_idx, self.compute(keys[miss_idx].tolist()), strict=True
        ):
            results[i] = result
            if len(self.known) >= self.capacity:
                self.known = dict(islice(self.known.items(), self.capacity * 3 // 4))
            if len(keys[i]) <= self.LONGEST_KEY:
                self.known[keys[i]] = result
        return results


class ArrayCache:
    """Two-way set-associative cache of short binary keys and values, stored in flat arrays so hits need no Python call.

    A key can occupy either slot of its set, and a new key takes the slot with fewer hits. Keys are compared in full.
    """

    KEY_BYTES, VALUE_BYTES = 24, 41

    def __init__(
        self, compute: Callable[[list[bytes]], Iterable[bytes]], num_sets: int = 330_000
    ):
        self.compute = compute
        self.keys = np.zeros((2 * num_sets, self.KEY_BYTES // 8), np.uint64)
        self.values = np.zeros((2 * num_sets, self.VALUE_BYTES), np.uint8)
        self.hits = np.zeros(2 * num_sets, np.uint32)

    def __call__(self, strings: pa.Array) -> pa.Array:
        encoded_keys, key_fits = _encode_fixed_width(strings, self.KEY_BYTES)
        keys = encoded_keys.view(np.uint64)
        hashes = np.zeros(len(encoded_keys), np.uint64)
        for key_part in keys.T:
            hashes = (hashes ^ hashes >> 32 ^ key_part) * _HASH_BASE
        slots = ((hashes >> 32) * len(self.keys) >> 32).view(np.int64)
        in_primary, in_alternate = (
            (self.keys.take(slots ^ way, 0) == keys).all(1) for way in (0, 1)
        )
        hit = key_fits & (in_primary | in_alternate)
        slots ^= np.where(hit, in_alternate, self.hits[slots ^ 1] < self.hits[slots])
        hit_idx = np.flatnonzero(hit)
        miss_idx = np.flatnonzero(~hit)
        self.hits[slots[hit_idx]] += 1
        cached = _decode_fixed_width(self.values.take(slots[hit_idx], 0))
        new = pa.array(
            list(
                self.compute(
                    strings.take(miss_idx).to_numpy(zero_copy_only=False).tolist()
                )
            ),
            cached.type,
        )

        values, value_fits = _encode_fixed_width(new, self.VALUE_BYTES)
        cacheable_idx = np.flatnonzero(value_fits & key_fits[miss_idx])
        targets, first_idx = np.unique(
            slots[miss_idx[cacheable_idx]], return_index=True
        )
        insert_idx = cacheable_idx[first_idx]
        self.keys[targets], self.values[targets], self.hits[targets] = (
            keys[miss_idx[insert_idx]],
            values[insert_idx],
            1,
        )
        return pa.concat_arrays([cached, new]).take(
            np.where(hit, np.cumsum(hit), len(cached) + np.cumsum(~hit)) - 1
        )


class TokenizedBatch:
    """The words of a batch of texts, flattened and dictionary-encoded.

    ``vocabulary`` holds the distinct words and ``codes`` indexes into it. For each word, ``text`` is the index of its
    text, ``place`` is its position in that text, and ``left`` is the number of words remaining, including itself.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_binary_array(texts)
        is_word_byte = np.pad((data != 0x20) & ((data < 0x09) | (data > 0x0D)), 1)
        is_boundary = ~(is_word_byte[:-1] & is_word_byte[1:])
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_word_byte[1:] & is_boundary)
        stops = np.flatnonzero(is_word_byte[:-1] & is_boundary)
        words_and_gaps = build_binary_array(
            data, np.append(np.column_stack([starts, stops]), len(data))
        )
        self.vocabulary, self.codes = distinct(
            words_and_gaps.take(np.arange(len(starts)) * 2)
        )

        first_word_idx = np.searchsorted(starts, offsets)
        self.text = np.repeat(np.arange(len(texts)), np.diff(first_word_idx))
        self.place = np.arange(len(starts)) - first_word_idx[self.text]
        self.left = np.diff(first_word_idx)[self.text] - self.place

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        return hash_binary_values(self.vocabulary)[self.codes]


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets of its values within them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from ``data`` and ascending 64-bit ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode an array, returning its distinct values and each element's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def hash_binary_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of every value in a binary array."""
    return np.fromiter(
        map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a position-independent polynomial hash of every window of ``window_size`` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(num_windows, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.pad(np.cumsum(hashes * powers), (1, 0))
    return (prefix_sums[window_size:] - prefix_sums[:num_windows]) * inverse_powers


def find_run_starts(*columns: Sequence) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_run_start)


def _encode_fixed_width(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each string as a zero-padded row whose last byte is its length plus one, and a mask of those that fit."""
    data, offsets = flatten_binary_array(strings)
    lengths = np.minimum(np.diff(offsets), width).astype(np.uint8)
    rows = sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
    rows *= np.arange(width, dtype=np.uint8) < lengths[:, None]
    rows[:, -1] = lengths + 1
    return rows, lengths < width


def _decode_fixed_width(rows: np.ndarray) -> pa.Array:
    lengths = rows[:, -1] - 1
    data = rows[np.arange(rows.shape[1], dtype=np.uint8) < lengths[:, None]]
    return build_binary_array(data, np.pad(np.cumsum(lengths, dtype=np.int64), (1, 0)))
