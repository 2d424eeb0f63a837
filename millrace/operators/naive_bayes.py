"""A multi-output text classifier: naive Bayes over binary unigram and bigram features.

Training is a single aggregation of integer counts, so the model does not depend on partitioning or row order.
The model is sparse, storing only observed (feature, class) pairs, so it supports high-cardinality labels.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import bind_once
from millrace.functions.text import tokens
from millrace.operators.classify import Classifier

NUM_BUCKETS = 2**18

# Maximum number of training examples, which bounds the size of the model broadcast to executors.
MAX_EXAMPLES = 50_000

# Number of pseudo-documents with corpus-average feature frequencies added to each class.
SMOOTHING = 1.0

# A feature is selected for a field if its chi-square statistic is this many standard deviations above the null mean.
SIGNIFICANCE = 6

# Present in every document, so its counts are the class sizes.
_BIAS_FEATURE = NUM_BUCKETS


def train(
    examples_df: DataFrame,
    text: Column,
    labels: Mapping[str, Column],
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Train the model, returning the document count (``texts``) per ``field``, ``value`` (as JSON) and ``feature``.

    Inputs larger than ``max_examples`` are sampled uniformly and deterministically by taking the lowest row hashes.
    """
    classes = [
        F.struct(
            F.lit(field).alias("field"), F.to_json(value.cast("variant")).alias("value")
        )
        for field, value in labels.items()
    ]
    return (
        examples_df.select(
            F.xxhash64("*").alias("lot"),
            text.alias("text"),
            F.array(*classes).alias("classes"),
        )
        .orderBy("lot")
        .limit(max_examples)
        .repartition("lot")
        .select("classes", F.explode(_hash_features(F.col("text"))).alias("feature"))
        .select(F.inline("classes"), "feature")
        .groupBy("field", "value", "feature")
        .agg(F.count("*").alias("texts"))
    )


def load_classifier(model_df: DataFrame) -> Classifier:
    """Return a classifier that predicts the most likely value of each field, breaking ties by the lowest value."""
    classes = sorted(
        model_df.filter(F.col("feature") == _BIAS_FEATURE)
        .select("field", "value", "texts")
        .collect()
    )
    if not classes:
        return lambda text: F.lit("{}")

    json_members = [f'"{field}":{value}' for field, value, _ in classes]
    counts = model_df.select(
        "feature", F.format_string('"%s":%s', "field", "value").alias("member"), "texts"
    )
    counts = (
        counts.filter(F.col("feature") != _BIAS_FEATURE)
        .orderBy("feature", "member")
        .toArrow()
    )
    _, field_starts, field_ids = np.unique(
        [row.field for row in classes], return_index=True, return_inverse=True
    )
    weights = _compute_sparse_weights(
        counts["feature"].to_numpy(),
        pc.index_in(counts["member"], pa.array(json_members)).to_numpy(),
        counts["texts"].to_numpy(),
        np.array([row.texts for row in classes]),
        field_ids,
    )
    broadcast_model = model_df.sparkSession.sparkContext.broadcast(
        (json_members, [*field_starts, len(classes)], field_ids, *weights)
    )

    @F.arrow_udf("string")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        (
            json_members,
            field_offsets,
            field_ids,
            base_scores,
            unseen_weights,
            is_selected,
            offsets,
            class_ids,
            feature_weights,
        ) = broadcast_model.value

        def predict_row(features: np.ndarray) -> str:
            lengths = offsets[features + 1] - offsets[features]
            entries = np.repeat(
                offsets[features + 1] - np.cumsum(lengths), lengths
            ) + np.arange(lengths.sum())
            scores = (
                base_scores
                + unseen_weights * is_selected[features].sum(axis=0)[field_ids]
            )
            scores += np.bincount(
                class_ids[entries], feature_weights[entries], len(scores)
            )
            return (
                "{"
                + ",".join(
                    json_members[start + scores[start:end].argmax()]
                    for start, end in pairwise(field_offsets)
                )
                + "}"
            )

        for batch in batches:
            yield pa.array(
                map(predict_row, batch.to_numpy(zero_copy_only=False)), pa.string()
            )

    return lambda text: predict(_hash_features(text))


def _hash_features(text: Column) -> Column:
    def hash_ngrams(words: Column) -> Column:
        unigrams = F.transform(words, lambda word: F.pmod(F.hash(word), NUM_BUCKETS))
        next_words = F.slice(words, 2, F.size(words))
        bigrams = F.zip_with(
            words,
            next_words,
            lambda word, next_word: F.pmod(F.hash(word, next_word), NUM_BUCKETS),
        )
        return F.array_distinct(
            F.concat(F.array(F.lit(_BIAS_FEATURE)), unigrams, bigrams)
        )

    return bind_once(tokens(text), hash_ngrams)


def _compute_sparse_weights(
    feature_ids: np.ndarray,
    class_ids: np.ndarray,
    counts: np.ndarray,
    class_sizes: np.ndarray,
    field_ids: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Convert counts, sorted by feature, into the terms of each class's log-likelihood.

    Returns each class's base score, its weight for selected features it never saw in training, the feature selection
    mask per field, and the observed (feature, class) weights in CSR form (offsets per feature, class IDs, weights).
    """
    num_fields = field_ids.max() + 1
    num_examples = class_sizes.sum() / num_fields
    class_size = class_sizes[class_ids]
    feature_field_ids = feature_ids * num_fields + field_ids[class_ids]

    def sum_by_feature_field(values: np.ndarray) -> np.ndarray:
        return np.bincount(feature_field_ids, values, (NUM_BUCKETS + 1) * num_fields)

    # Chi-square feature selection: features that are independent of the class only add noise.
    marginal_prob = (sum_by_feature_field(counts) + 0.5) / (num_examples + 1)
    sum_of_squares = (
        sum_by_feature_field(counts**2 / class_size)
        - 2 * marginal_prob * sum_by_feature_field(counts)
        + num_examples * marginal_prob**2
    )
    chi_square = (sum_of_squares / (marginal_prob * (1 - marginal_prob))).reshape(
        -1, num_fields
    )
    num_classes = np.bincount(field_ids)
    is_selected = chi_square > num_classes - 1 + SIGNIFICANCE * np.sqrt(2 * num_classes)

    entry_mask = is_selected.ravel()[feature_field_ids]
    log_prob_absent = np.log1p(-counts / (class_size + SMOOTHING))[entry_mask]
    feature_weights = (
        np.log1p(counts / (SMOOTHING * marginal_prob[feature_field_ids]))[entry_mask]
        - log_prob_absent
    )
    base_scores = np.log(class_sizes) + np.bincount(
        class_ids[entry_mask], log_prob_absent, len(class_sizes)
    )
    offsets = np.searchsorted(feature_ids[entry_mask], np.arange(NUM_BUCKETS + 2))
    return (
        base_scores,
        -np.log(class_sizes + SMOOTHING),
        is_selected,
        offsets,
        class_ids[entry_mask],
        feature_weights,
    )
