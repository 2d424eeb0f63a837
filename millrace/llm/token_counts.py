"""Exact token counting with a two-tier pre-token lookup, in a single pass with no shuffle.

The first tier is a fixed-size broadcast hash table holding the token counts of frequent pre-tokens. Misses fall back
to a per-worker cache, and only cache misses are sent to the tokenizer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.llm.batches import (
    BoundedCache,
    hash_binary_values,
    map_text_batches,
    broadcast_worker_singleton,
    slice_batches,
    select_utf8_texts,
)
from millrace.llm.steps import sample_rows
from millrace.llm.tokenizer import load_encoder, read_model, split_pretokens

TABLE_SLOTS = 1 << 18
SAMPLE_DOCUMENTS = 4000


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    table_slots: int = TABLE_SLOTS,
    sample_size: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` in UTF-8 and ``n_tokens``, excluding BOS and EOS tokens.

    The lookup table is built from about ``sample_size`` documents; neither the sample nor ``table_slots`` affects the
    counts. A null or empty text has zero bytes and zero tokens, and texts are never truncated. Duplicate rows and rows
    with null ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    model = read_model(tokenizer_file)
    texts = select_utf8_texts(docs)
    lookup_table = build_token_count_table(
        sample_rows(texts, sample_size), model, table_slots
    )
    get_counter = broadcast_worker_singleton(
        docs.sparkSession, TwoTierTokenCounter, model, *lookup_table
    )

    def count_batch(batch: pa.RecordBatch) -> dict:
        text = batch["text"]
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(text),
            "n_tokens": get_counter().count(text),
        }

    return map_text_batches(
        texts, count_batch, "doc_id long, n_bytes long, n_tokens long"
    )


def build_token_count_table(
    sample: DataFrame, model: bytes, num_slots: int
) -> tuple[pa.Array, np.ndarray]:
    """Build a hash table of short pre-tokens as key and token count arrays. On collision, keep the most frequent."""

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(model)
        frequencies = Counter()
        for batch in slice_batches(batches):
            pretokens, codes, _ = split_pretokens(batch["text"], encoder.prefix)
            frequencies.update(
                dict(
                    zip(
                        pretokens.to_numpy(zero_copy_only=False),
                        np.bincount(codes).tolist(),
                    )
                )
            )
        frequent_keys = [
            key
            for key, count in frequencies.most_common(num_slots)
            if count > 1 and len(key) <= BoundedCache.LONGEST_KEY
        ]
        frequent_keys = pa.array(frequent_keys, pa.binary())
        occupied_slots, first_indices = np.unique(
            hash_binary_values(frequent_keys) % num_slots, return_index=True
        )
        keys = frequent_keys.take(first_indices)
        lengths = pa.array(map(len, encoder.encode(keys.to_pylist())), pa.int8())
        yield pa.record_batch(
            {"slot": occupied_slots.astype(np.int32), "key": keys, "length": lengths}
        )

    entries = (
        sample.repartition(1)
        .mapInArrow(build_entries, "slot int, key binary, length byte")
        .toArrow()
    )
    keys = np.full(num_slots, b"", object)
    lengths = np.zeros(num_slots, np.int8)
    occupied_slots = entries["slot"].to_numpy()
    keys[occupied_slots], lengths[occupied_slots] = (
        entries["key"].to_numpy(),
        entries["length"].to_numpy(),
    )
    return pa.array(keys, pa.large_binary()), lengths


class TwoTierTokenCounter:
    """Per-worker token counter that checks the broadcast table first and falls back to a local cache."""

    def __init__(self, model: bytes, keys: pa.Array, lengths: np.ndarray):
        encoder = load_encoder(model)
        self.prefix = encoder.prefix
        self.keys = keys
        self.lengths = lengths
        self.cache = BoundedCache(lambda pretokens: map(len, encoder.encode(pretokens)))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pretokens, codes, text_offsets = split_pretokens(texts, self.prefix)
        slots = hash_binary_values(pretokens) % len(self.keys)
        lengths = self.lengths[slots].astype(np.int64)
        is_miss = pc.not_equal(self.keys.take(slots), pretokens)
        lengths[is_miss.to_numpy(zero_copy_only=False)] = self.cache(
            pretokens.filter(is_miss)
        )
        return np.diff(np.pad(np.cumsum(lengths[codes]), (1, 0))[text_offsets])
