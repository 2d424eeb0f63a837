"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

A covering family (Pagh, 2016) is a set of bit masks in which any ``radius`` bits are all excluded by at least one
mask. Two fingerprints within that Hamming distance therefore share a bucket under some mask, so there are no false
negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from millrace.llm.batches import map_text_batches, find_run_starts, select_utf8_texts
from millrace.llm.components import connected_components
from millrace.llm.documents import deduplicate_by_id, exclude_ids
from millrace.llm.steps import skew_join, broadcast_if_small, store
from millrace.operators.joins import lookup_join
from millrace.operators.reshape import union_by_name

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
SEED = 42

# A bucket with more distinct fingerprints than this is split again instead of being searched by one task.
BUCKET_SIZE = 2048

_BUCKET_KEYS = ["mask", "bits"]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the smallest id in the
    connected component. ``bucket_size`` bounds the work per task and does not affect the result.

    A text that is null or has no words gets fingerprint zero and is matched like any other. Duplicate rows are
    preserved. Rows with a null id are matched too; ``component_id`` is null only if every id in the component is null.
    Other columns are ignored, and empty input returns no rows.
    """

    def compute_fingerprints(batch: pa.RecordBatch) -> dict:
        simhashes = [
            _compute_simhash(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        return {"doc_id": batch["doc_id"], "fingerprint": simhashes}

    fingerprints = store(
        map_text_batches(
            select_utf8_texts(docs),
            compute_fingerprints,
            "doc_id long, fingerprint long",
        ),
        "fingerprints",
    )
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("uses")
    )
    nodes = store(nodes, "nodes")

    roots = connected_components(
        find_hamming_edges(nodes.select("fingerprint"), radius, bucket_size)
    )
    connected_nodes = store(
        nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint"),
        "linked",
    )
    component_ids = connected_nodes.groupBy("root").agg(
        F.min("first_id").alias("least_id"), F.count("*").alias("uses")
    )
    labelled_nodes = skew_join(
        connected_nodes.select("fingerprint", "root"),
        store(component_ids, "names"),
        "root",
        ["fingerprint"],
    )
    component_lookup = nodes.join(labelled_nodes, "fingerprint", "left")
    component_lookup = component_lookup.select(
        "fingerprint", F.coalesce("least_id", "first_id").alias("component_id"), "uses"
    )
    doc_components = skew_join(
        fingerprints, store(component_lookup, "classes"), "fingerprint", ["doc_id"]
    )
    return doc_components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows are first deduplicated by id, keeping the greatest text in sort order. Rows with a null id are always kept.
    """
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs,
        find_near_duplicates(docs, shingle_words, radius).filter(
            "doc_id != component_id"
        ),
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints, with the same connectivity as all pairs in ``radius``.

    Each bucket emits fewer edges than it has members. The members of an oversized bucket agree on its masked bits,
    so it is split with a new covering family over the remaining bits. Each round halves the free bits, and splitting
    terminates once too few are left for a bucket to be oversized.
    """
    bucket_size = max(bucket_size, 1 << (radius + 1))
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    edge_dfs = []
    pending = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    while True:
        # Repartition first: each row expands to one row per mask, which would make the scan partitions far too large.
        repartitioned = pending.repartition(num_partitions, "fingerprint")
        entries = repartitioned.mapInArrow(
            partial(_expand_to_finer_masks, radius), "fingerprint long, mask long"
        )
        entries = entries.withColumn("bits", _masked_bits())
        oversized_buckets = (
            entries.groupBy(_BUCKET_KEYS)
            .count()
            .filter(F.col("count") > bucket_size)
            .select(_BUCKET_KEYS)
        )
        oversized_buckets = store(oversized_buckets, "overfull")
        if oversized_buckets.isEmpty():
            return union_by_name([*edge_dfs, _find_edges_in_buckets(entries, radius)])
        oversized_buckets = broadcast_if_small(oversized_buckets)
        edge_dfs.append(
            _find_edges_in_buckets(
                lookup_join(entries, oversized_buckets, _BUCKET_KEYS, "left_anti"),
                radius,
            )
        )
        pending = lookup_join(
            entries, oversized_buckets, _BUCKET_KEYS, "left_semi"
        ).select("fingerprint", "mask")
        pending = store(pending.distinct(), "crowded")


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return masks containing ``fixed_mask`` such that any ``radius`` other bits are all excluded by at least one.

    The free bits are assigned nonzero vectors of length ``radius + 1`` over GF(2) round-robin, unit vectors first.
    Each nonzero vector defines a mask of the bits whose vectors are not orthogonal to it. Any ``radius`` vectors have
    a common nonzero orthogonal vector, whose mask excludes their bits.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    bit_vectors = [
        (1 << bit, vectors[i % len(vectors)]) for i, bit in enumerate(free_bits)
    ]
    return [
        fixed_mask
        | sum(
            bit
            for bit, bit_vector in bit_vectors
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    chunk_size = np.iinfo(np.uint16).max
    for start in range(0, len(hashes), chunk_size):
        bit_counts += (
            np.unpackbits(hashes[start : start + chunk_size].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _masked_bits() -> Column:
    return F.col("fingerprint").bitwiseAND(F.col("mask"))


def _expand_to_finer_masks(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks, mask_indices = np.unique(
            batch["mask"].to_numpy().view(np.uint64), return_inverse=True
        )
        finer_masks = np.array(
            [build_covering_masks(radius, mask) for mask in masks.tolist()], np.uint64
        )[mask_indices]
        fingerprints = np.repeat(batch["fingerprint"].to_numpy(), finer_masks.shape[1])
        yield pa.record_batch(
            {"fingerprint": fingerprints, "mask": finer_masks.ravel().view(np.int64)}
        )


def _find_edges_in_buckets(entries: DataFrame, radius: int) -> DataFrame:
    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fingerprints = masks = np.empty(0, np.uint64)
        for batch in batches:
            fingerprints = np.append(
                fingerprints, batch["fingerprint"].to_numpy().view(np.uint64)
            )
            masks = np.append(masks, batch["mask"].to_numpy().view(np.uint64))
            # Buffer the last bucket, since it may continue in the next batch.
            last_bucket_start = find_run_starts(masks, fingerprints & masks)[-1]
            yield _build_spanning_edges(
                fingerprints[:last_bucket_start], masks[:last_bucket_start], radius
            )
            fingerprints = fingerprints[last_bucket_start:]
            masks = masks[last_bucket_start:]
        yield _build_spanning_edges(fingerprints, masks, radius)

    bucket_cols = [_masked_bits(), F.col("mask")]
    return (
        entries.drop("bits")
        .repartition(*bucket_cols)
        .sortWithinPartitions(*bucket_cols)
        .mapInArrow(find_partition_edges, "a long, b long")
    )


def _build_spanning_edges(
    fingerprints: np.ndarray, masks: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Run union-find within each bucket and return an edge from each non-root fingerprint to its root.

    The input must be sorted by bucket. The root is the first member of its connected component in the bucket.
    """
    bucket_bounds = np.append(
        find_run_starts(masks, fingerprints & masks), len(fingerprints)
    )
    bucket_ends = np.repeat(bucket_bounds[1:], np.diff(bucket_bounds))
    roots = np.arange(len(fingerprints))
    left = np.arange(len(fingerprints))
    offset = 1
    while len(left := left[left + offset < bucket_ends[left]]):
        matches = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset]) <= radius
        ]
        while len(matches := matches[roots[matches] != roots[matches + offset]]):
            root_pairs = roots[matches], roots[matches + offset]
            roots[np.maximum(*root_pairs)] = np.minimum(*root_pairs)
            while not np.array_equal(next_roots := roots[roots], roots):
                roots = next_roots
        offset += 1
    non_roots = np.flatnonzero(fingerprints != fingerprints[roots])
    return pa.record_batch(
        {
            "a": fingerprints[non_roots].view(np.int64),
            "b": fingerprints[roots[non_roots]].view(np.int64),
        }
    )
