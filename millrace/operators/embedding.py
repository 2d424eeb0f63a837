"""Text embeddings trained on the input corpus with latent semantic analysis (Deerwester et al., 1990).

Co-occurring words get similar vectors, so two texts can be similar without sharing a word. The word vectors span
the top singular vectors of the TF-IDF matrix, computed by subspace iteration (Halko, Martinsson and Tropp, 2011).
This takes a few passes over the corpus, each of which returns a fixed-size matrix.

The vocabulary is not pruned. Words are hashed into a fixed number of buckets, and each word vector's norm equals
its IDF, however small its projection onto the top singular vectors.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import tokens
from millrace.sources.literals import create_dataframe
from millrace.sources.workspace import materialize

# Pickle this module's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps a text column to a column of unit vectors (`array<float>`), with null for texts that cannot be embedded.
Embedder = Callable[[Column], Column]

# These cap the word vectors at 32 MB, regardless of corpus size.
NUM_BUCKETS = 2**17
DIMENSIONS = 64

# Weight of a small random component, which gives a direction to words orthogonal to the top singular vectors.
_SELF_WEIGHT = 0.01


def fit_word_vectors(
    df: DataFrame, text_col: str, dimensions: int = DIMENSIONS, passes: int = 3
) -> DataFrame:
    """Fit a ``vector`` for each word hash ``bucket`` that occurs in the distinct texts of ``text_col``."""
    docs_df = materialize(
        df.select(text_col)
        .distinct()
        .select(_hash_tokens(F.col(text_col)).alias("words")),
        "words",
    )
    doc_freqs = (
        docs_df.select(F.explode("words").alias("bucket"))
        .groupBy("bucket")
        .count()
        .toArrow()
        .sort_by("bucket")
    )
    if not doc_freqs.num_rows:
        return create_dataframe(df.sparkSession, [], "bucket int, vector array<float>")
    buckets = doc_freqs["bucket"].combine_chunks()
    idf = np.log((docs_df.count() + 1) / doc_freqs["count"].to_numpy())

    basis = initial_basis = np.random.default_rng(0).standard_normal(
        (len(idf), min(dimensions, len(idf)))
    )
    for _ in range(passes):
        singular_vectors, singular_values, _ = np.linalg.svd(
            _multiply_by_gram_matrix(docs_df, buckets, idf, basis), full_matrices=False
        )
        basis = singular_vectors * (singular_values > 1e-9 * singular_values[0])
    vectors = (
        _l2_normalize(basis + _SELF_WEIGHT * _l2_normalize(initial_basis))
        * idf[:, None]
    )
    return df.sparkSession.createDataFrame(
        pa.table({"bucket": buckets, "vector": _to_list_array(vectors)})
    )


def load_embedder(word_vectors_df: DataFrame) -> Embedder:
    """Return an embedder that computes the L2-normalized sum of a text's word vectors."""
    vector_table = word_vectors_df.toArrow()
    if not vector_table.num_rows:
        return lambda _: F.lit(None).cast("array<float>")
    matrix = (
        pc.list_flatten(vector_table["vector"])
        .to_numpy()
        .reshape(vector_table.num_rows, -1)
    )
    broadcast_model = word_vectors_df.sparkSession.sparkContext.broadcast(
        (vector_table["bucket"].combine_chunks(), matrix)
    )

    @F.arrow_udf("array<float>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buckets, matrix = broadcast_model.value
        for hashed_tokens in batches:
            sums = _sparse_dense_matmul(
                *_find_token_occurrences(hashed_tokens, buckets),
                1.0,
                matrix,
                len(hashed_tokens),
            )
            yield pc.if_else(
                sums.any(axis=1), _to_list_array(_l2_normalize(sums)), None
            )

    # Mark the UDF nondeterministic so that filtering on the vectors does not evaluate it twice.
    embed_udf = embed.asNondeterministic()
    return lambda column: embed_udf(_hash_tokens(column))


def _hash_tokens(text: Column) -> Column:
    """Hash tokens into distinct bucket IDs, sorted so that texts with the same words sum to identical vectors."""
    return F.sort_array(
        F.array_distinct(
            F.transform(tokens(text), lambda token: F.pmod(F.hash(token), NUM_BUCKETS))
        )
    )


def _multiply_by_gram_matrix(
    docs_df: DataFrame, buckets: pa.Array, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` for the TF-IDF matrix ``A`` by summing per-partition partial products."""
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast((buckets, idf, basis))
    axis_cols = [f"axis_{index}" for index in range(basis.shape[1])]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buckets, idf, basis = broadcast_model.value
        product = np.zeros_like(basis)
        for batch in batches:
            doc_idx, word_idx = _find_token_occurrences(batch["words"], buckets)
            weights = (
                idf[word_idx]
                / np.sqrt(np.bincount(doc_idx, idf[word_idx] ** 2))[doc_idx]
            )
            projected = _sparse_dense_matmul(
                doc_idx, word_idx, weights, basis, batch.num_rows
            )
            product += _sparse_dense_matmul(
                word_idx, doc_idx, weights, projected, len(basis)
            )
        nonzero_rows = np.flatnonzero(product.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *product[nonzero_rows].T], ["word_no", *axis_cols]
        )

    partial_products_df = docs_df.mapInArrow(
        multiply_partition,
        ", ".join(["word_no bigint", *(f"{axis} double" for axis in axis_cols)]),
    )
    sums = partial_products_df.groupBy("word_no").sum(*axis_cols).toArrow()
    product = np.zeros_like(basis)
    product[sums["word_no"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums.columns[1:]]
    )
    return product


def _find_token_occurrences(
    hashed_tokens: pa.Array, buckets: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and the index into ``buckets`` of each in-vocabulary token."""
    bucket_idx = pc.index_in(pc.list_flatten(hashed_tokens), buckets)
    return (
        pc.list_parent_indices(hashed_tokens).filter(bucket_idx.is_valid()).to_numpy(),
        bucket_idx.drop_null().to_numpy(),
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _to_list_array(vectors: np.ndarray) -> pa.Array:
    offsets = pa.array(np.arange(len(vectors) + 1) * vectors.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(vectors.ravel(), pa.float32()))


def _sparse_dense_matmul(
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    values: np.ndarray | float,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    columns = [
        np.bincount(row_idx, values * dense_col[col_idx], num_rows)
        for dense_col in np.ascontiguousarray(dense.T)
    ]
    return np.column_stack(columns)
