"""Exact substring deduplication using a compacted de Bruijn graph.

Each window of ``k`` words is an edge from the node of its first ``k - 1`` words to the node of its last ``k - 1``, so
a text is a walk through the graph. A node is a junction unless all visits share the same incoming and outgoing edge.
Junctions are connected by non-branching paths, which a walk traverses either completely or not at all. Duplicates
can therefore be detected once per path instead of once per window, using the source words in the path's span.

Most windows are unique. A minimizer prefilter discards those at a cost of about one row per seven words, and never
discards a duplicate window. Identical walks, such as copies of a document, are deduplicated so that only the
earliest is added to the graph.
"""

from __future__ import annotations

from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import bind_once
from millrace.llm.batches import (
    TokenizedBatch,
    map_text_batches,
    find_run_starts,
    select_utf8_texts,
    rolling_hashes,
)
from millrace.llm.documents import (
    WHITESPACE_CHARS,
    nest_in_doc_struct,
    deduplicate_by_id,
    text_or_empty,
    split_words,
)
from millrace.llm.steps import skew_join, broadcast_if_small, store
from millrace.operators.reshape import compute_once

WINDOW_WORDS = 20

_SPAN_SCHEMA = "doc_id long, start int, stop int, digest binary"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position, and windows are compared on the original input.
    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans (zero-based word offsets ``start`` and
    exclusive ``stop``) and the remaining ``text``, in which each word keeps its trailing whitespace.

    A text with nothing to remove, such as a null or short one, is returned unchanged. Rows are first deduplicated by
    id, keeping the greatest text in sort order. Rows with a null id cannot be ordered, so they are returned unchanged
    and do not affect other rows. Other columns are ignored, and empty input returns no rows.
    """
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return _with_duplicate_spans(docs, window).select(
        "doc.doc_id",
        F.size(split_words(text_or_empty("doc.text"))).cast("long").alias("n_words"),
        n_removed.alias("n_removed"),
        F.col("spans").alias("removed"),
        F.col("remainder").alias("text"),
    )


def deduplicate_substrings(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Deduplicate the texts as in ``remove_duplicate_substrings``, preserving all input columns.

    Documents that have all their words removed are dropped. ``n_chars``, if present, is recomputed for modified texts.
    """
    is_modified = F.size("spans") > 0
    doc = F.col("doc").withField("text", F.col("remainder"))
    if "n_chars" in docs.columns:
        n_chars = F.length("remainder").cast(docs.schema["n_chars"].dataType)
        doc = doc.withField(
            "n_chars", F.when(is_modified, n_chars).otherwise(F.col("doc.n_chars"))
        )
    retained_docs = _with_duplicate_spans(docs, window).filter(
        ~is_modified | (F.col("remainder") != "")
    )
    return retained_docs.select(doc.alias("doc")).select("doc.*")


def find_duplicate_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id`` and the sorted ``spans`` of words to remove, for documents that have any.

    Ids must be unique and non-null.
    """
    if window < 2:
        raise ValueError("A window needs at least two words")
    walks = _find_candidate_walks(select_utf8_texts(docs), window)
    paths = store(
        _compact_paths(store(_keep_first_span_per_digest(walks), "originals"), window),
        "paths",
    )
    spans = paths.unionByName(walks.drop("text"))
    return store(
        _merge_overlapping_ranges(
            spans.join(
                _keep_first_span_per_digest(spans),
                ["doc_id", "start", "stop"],
                "left_anti",
            )
        ),
        "repeats",
    )


def _with_duplicate_spans(docs: DataFrame, window: int) -> DataFrame:
    docs = deduplicate_by_id(docs)
    duplicate_spans = broadcast_if_small(
        find_duplicate_spans(docs.filter(F.isnotnull("doc_id")), window),
        F.size("spans"),
    )
    joined = nest_in_doc_struct(docs).join(
        duplicate_spans, F.col("doc.doc_id") == F.col("doc_id"), "left"
    )
    text, spans = F.col("doc.text"), F.col("spans")
    deduplicated = compute_once(
        joined,
        "remainder",
        F.when(spans.isNull(), text).otherwise(_remove_spans(text, spans)),
    )
    return deduplicated.select(
        "doc", F.coalesce(spans, F.array()).alias("spans"), "remainder"
    )


def _find_candidate_walks(texts: DataFrame, window: int) -> DataFrame:
    """Return the spans that may contain duplicate windows, with their offsets, ``text`` and ``digest``."""
    window_runs = map_text_batches(
        texts,
        partial(_group_windows_by_minimizer, window),
        "minimizer long, doc_id long, start int, windows int",
    )
    window_runs = store(window_runs, "minimizers")
    duplicate_minimizers = store(
        window_runs.groupBy("minimizer")
        .agg(F.count("*").alias("uses"))
        .filter("uses > 1"),
        "shared",
    )
    candidates = skew_join(
        window_runs, duplicate_minimizers, "minimizer", ["doc_id", "start"], "left_semi"
    )
    candidates = store(
        _merge_overlapping_ranges(
            candidates.withColumn("stop", F.col("start") + F.col("windows"))
        ),
        "suspects",
    )
    candidate_docs = texts.join(
        broadcast_if_small(candidates, F.size("spans")), "doc_id"
    )
    return store(
        map_text_batches(
            candidate_docs,
            partial(_extract_span_texts, window),
            f"{_SPAN_SCHEMA}, text binary",
        ),
        "walks",
    )


def _compact_paths(walks: DataFrame, window: int) -> DataFrame:
    """Split the walks at junction nodes and return each path's offsets and the ``digest`` of its words."""
    visits = map_text_batches(
        walks,
        partial(_extract_walk_nodes, window),
        "node long, edges long, doc_id long, start int, step int",
    )
    nodes = visits.groupBy("node").agg(
        (F.min("edges") != F.max("edges")).alias("branches"), F.count("*").alias("uses")
    )
    junctions = store(nodes.filter("branches").drop("branches"), "junctions")
    split_points = skew_join(
        visits.drop("edges"),
        junctions,
        "node",
        ["doc_id", "start", "step"],
        "left_semi",
    )
    split_points = split_points.groupBy("doc_id", "start").agg(
        F.collect_list("step").alias("cuts")
    )
    walks = walks.join(split_points, ["doc_id", "start"], "left")
    return map_text_batches(
        walks, partial(_split_walks_into_paths, window), _SPAN_SCHEMA
    )


def _keep_first_span_per_digest(spans: DataFrame) -> DataFrame:
    """Return the earliest span per ``digest``. Partial aggregation means each task shuffles only its own earliest."""
    return (
        spans.groupBy("digest")
        .agg(F.min(F.struct(*spans.drop("digest").columns)).alias("first"))
        .select("first.*")
    )


def _group_windows_by_minimizer(window: int, batch: pa.RecordBatch) -> dict:
    """Group consecutive windows by their minimizer, the n-gram with the smallest hash in the window."""
    words = TokenizedBatch(batch["text"])
    ngram_size = max(window * 2 // 5, 1)
    hashes = rolling_hashes(words.hashes(), ngram_size)
    # Pack the position into the low 32 bits, so the minimum also gives the argmin and ties resolve to the leftmost.
    rolling_min = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    ngrams_covered = 1
    ngrams_per_window = window - ngram_size + 1
    while ngrams_covered < ngrams_per_window:
        shift = min(ngrams_covered, ngrams_per_window - ngrams_covered)
        rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
        ngrams_covered = ngrams_covered + shift

    window_starts = np.flatnonzero(words.left >= window)
    minimizer_positions = rolling_min[window_starts].astype(np.uint32)
    run_starts = find_run_starts(minimizer_positions)
    return {
        "minimizer": hashes[minimizer_positions[run_starts]].view(np.int64),
        "doc_id": batch["doc_id"].take(words.text[window_starts[run_starts]]),
        "start": words.place[window_starts[run_starts]],
        "windows": np.diff(run_starts, append=len(window_starts)),
    }


def _extract_span_texts(window: int, batch: pa.RecordBatch) -> dict:
    columns = {"doc_id": [], "start": [], "stop": [], "text": []}
    for doc in batch.to_pylist():
        words = doc["text"].split()
        for span in doc["spans"]:
            columns["doc_id"].append(doc["doc_id"])
            columns["start"].append(span["start"])
            columns["stop"].append(span["stop"] + window - 1)
            columns["text"].append(
                b" ".join(words[span["start"] : span["stop"] + window - 1])
            )
    return columns | {"digest": list(map(_digest, columns["text"]))}


def _extract_walk_nodes(window: int, batch: pa.RecordBatch) -> dict:
    """Return one row per node visit, with a combined hash of its incoming and outgoing ``edges``."""
    words = TokenizedBatch(batch["text"])
    hashes = words.hashes()
    node_starts = np.flatnonzero(words.left >= window - 1)
    edge_hashes = np.pad(rolling_hashes(hashes, window), 1)
    in_edges = np.where(words.place[node_starts] > 0, edge_hashes[node_starts], 0)
    out_edges = np.where(
        words.left[node_starts] >= window, edge_hashes[node_starts + 1], 0
    )
    return {
        "node": rolling_hashes(hashes, window - 1)[node_starts].view(np.int64),
        "edges": (in_edges.byteswap() ^ out_edges).view(np.int64),
        "doc_id": batch["doc_id"].take(words.text[node_starts]),
        "start": batch["start"].take(words.text[node_starts]),
        "step": words.place[node_starts],
    }


def _split_walks_into_paths(window: int, batch: pa.RecordBatch) -> dict:
    columns = {"doc_id": [], "start": [], "stop": [], "digest": []}
    for walk in batch.to_pylist():
        words = walk["text"].split()
        for first_node, last_node in pairwise(
            sorted({0, *(walk["cuts"] or ()), len(words) - window + 1})
        ):
            columns["doc_id"].append(walk["doc_id"])
            columns["start"].append(walk["start"] + first_node)
            columns["stop"].append(walk["start"] + last_node + window - 1)
            columns["digest"].append(
                _digest(b" ".join(words[first_node : last_node + window - 1]))
            )
    return columns


def _digest(words: bytes) -> bytes:
    return blake2b(words, digest_size=16).digest()


def _merge_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Collect each document's ranges into sorted ``spans``, merging adjacent or overlapping ones."""
    bounds = ranges.groupBy("doc_id").agg(
        *(
            F.sort_array(F.collect_list(column)).alias(column)
            for column in ("start", "stop")
        )
    )
    starts = F.filter(
        "start", lambda start, i: (i == 0) | (start > F.get("stop", i - 1))
    )
    stops = F.filter(
        "stop", lambda stop, i: F.coalesce(F.get("start", i + 1) > stop, F.lit(True))
    )
    return bounds.select(
        "doc_id",
        F.arrays_zip(starts.alias("start"), stops.alias("stop")).alias("spans"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_remaining_words(words: Column) -> Column:
        starts = F.array_prepend(spans["stop"], 0)
        stops = F.array_append(spans["start"], F.size(words))
        return F.array_join(
            F.flatten(
                F.zip_with(
                    starts,
                    stops,
                    lambda start, stop: F.slice(words, start + 1, stop - start),
                )
            ),
            "",
        )

    return bind_once(
        F.regexp_extract_all(
            text, F.lit(f"[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*"), 0
        ),
        concat_remaining_words,
    )
