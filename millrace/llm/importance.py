"""Data selection by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams, one on the target documents and one on the raw
corpus. A document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log
weights and taking the top ``k`` samples ``k`` documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    TokenizedBatch,
    map_text_batches,
    slice_batches,
    select_utf8_texts,
    rolling_hashes,
)
from millrace.llm.steps import broadcast_if_small, store
from millrace.operators.ranking import add_row_numbers

NUM_BUCKETS = 10_000

# Cap on a text's total n-gram mass. Longer texts are scaled down to it, both when fitting and when scoring.
# Otherwise a few very long documents would dominate both models, and length would outweigh quality.
EXAMPLE_GRAMS = 256

# Average pseudocount per bucket for smoothing the target model, distributed according to the raw model.
PRIOR_WEIGHT = 1.0


def resample(
    docs: DataFrame, log_ratios: np.ndarray, fraction: float, seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, ``selected`` flag, ``log_weight`` and ``score``.

    Selects ``fraction`` of the rows, rounded to the nearest integer. ``score`` is the mean log ratio; a positive score
    means the text is closer to the target than to the corpus. The noise depends only on ``doc_id`` and ``seed``.

    Null texts and texts without words have a log weight and score of zero and are sampled last. Ties go to the
    smaller id. Duplicate rows and null ids each get a row, other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The share must lie between 0 and 1")
    model = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_log_weights(batch: pa.RecordBatch) -> dict:
        text_idx, bucket_idx, mass = _extract_hashed_ngrams(
            batch["text"], len(model.value)
        )
        return {
            "doc_id": batch["doc_id"],
            "mass": np.bincount(text_idx, mass, len(batch)),
            "log_weight": np.bincount(
                text_idx, mass * model.value[bucket_idx], len(batch)
            ),
        }

    weights = store(
        map_text_batches(
            select_utf8_texts(docs),
            compute_log_weights,
            "doc_id long, mass double, log_weight double",
        ),
        "weights",
    )
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / (
        1 << 52
    )
    keyed = weights.withColumn(
        "key", F.when(F.col("mass") > 0, F.col("log_weight") - F.log(-F.log(uniform)))
    )
    ranked = add_row_numbers(keyed, [], [F.desc("key"), "doc_id"], "draw")
    is_selected = F.col("draw") <= round(fraction * weights.count())
    score = F.col("log_weight") / F.greatest("mass", F.lit(1))
    return ranked.select(
        "doc_id", is_selected.alias("selected"), "log_weight", score.alias("score")
    )


def fit_log_ratios(
    docs: DataFrame, target_ids: DataFrame, buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Return log(target probability / raw probability) per bucket, computed in a single pass over all documents.

    The target set is the documents whose ``doc_id`` is in ``target_ids``; null, duplicate and unknown target ids are
    ignored. If there is no target text, all log ratios are zero and resampling is uniform.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros((2, buckets))
        for batch in slice_batches(batches):
            text_idx, bucket_idx, mass = _extract_hashed_ngrams(batch["text"], buckets)
            raw_counts += np.bincount(bucket_idx, mass, buckets)
            target_counts += np.bincount(
                bucket_idx,
                mass * batch["wanted"].to_numpy(zero_copy_only=False)[text_idx],
                buckets,
            )
        seen_buckets = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": seen_buckets,
                "raw": raw_counts[seen_buckets],
                "target": target_counts[seen_buckets],
            }
        )

    target_flags = store(
        target_ids.select("doc_id", F.lit(True).alias("wanted")).distinct(), "target"
    )
    flagged_docs = (
        select_utf8_texts(docs)
        .join(broadcast_if_small(target_flags), "doc_id", "left")
        .fillna({"wanted": False})
    )
    counts = (
        flagged_docs.mapInArrow(count_ngrams, "bucket long, raw double, target double")
        .groupBy("bucket")
        .sum("raw", "target")
    )
    seen_buckets, raw_counts, target_counts = (
        column.to_numpy() for column in counts.toArrow().columns
    )

    log_ratios = np.zeros(buckets)
    prior = PRIOR_WEIGHT * buckets
    log_ratios[seen_buckets] = np.log(
        (target_counts / raw_counts * raw_counts.sum() + prior)
        / (target_counts.sum() + prior)
    )
    return log_ratios


def _extract_hashed_ngrams(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, bucket and mass of every unigram and bigram.

    Case and punctuation are preserved because they help identify low-quality text.
    """
    words = TokenizedBatch(texts)
    hashes = words.hashes()
    bigram_starts = np.flatnonzero(words.left > 1)
    hashes = np.append(hashes, rolling_hashes(hashes, 2)[bigram_starts])
    text_idx = np.append(words.text, words.text[bigram_starts])
    mass = EXAMPLE_GRAMS / np.maximum(np.bincount(text_idx), EXAMPLE_GRAMS)
    return text_idx, ((hashes >> 32) * buckets >> 32).view(np.int64), mass[text_idx]
