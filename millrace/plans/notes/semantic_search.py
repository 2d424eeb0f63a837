"""Semantic search over order notes, and retrieval evaluation against real staff questions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import is_on_or_after
from millrace.functions.numbers import coalesce_zero
from millrace.operators.embedding import (
    DIMENSIONS,
    Embedder,
    fit_word_vectors,
    load_embedder,
)
from millrace.operators.joins import lookup_join
from millrace.operators.neighbours import NUM_PROBES, VectorIndex
from millrace.plans.notes.keyword_search import NOTE_KEYS, get_order_notes
from millrace.sources.files import list_child_names
from millrace.sources.raw import Source, read_raw
from millrace.sources.workspace import materialize, resolve_output_folder


def note_search_semantic(
    spark: SparkSession,
    source: Source,
    queries: DataFrame | None = None,
    k: int = 3,
    embedder: Embedder | None = None,
    out_dir: str | None = None,
    rebuild: bool = True,
    examples: DataFrame | None = None,
    dimensions: int = DIMENSIONS,
    probes: int = NUM_PROBES,
) -> DataFrame:
    """Return the ``k`` most similar notes for each ``query_text``. Queries default to those in ``agent_runs``.

    If ``embedder`` is None, one is trained on the notes and the ``text`` column of any ``examples``, and saved with
    the index. If ``rebuild`` is False, the latest index in ``out_dir`` is reused; pass the embedder it was built with.
    A query with only out-of-vocabulary words returns a single row with null note columns.
    """
    if queries is None:
        queries = read_raw(spark, source, "agent_runs").select(
            F.col("input_query").alias("query_text")
        )
    notes = get_order_notes(spark, source).filter(F.isnotnull("note_content"))

    root = f"{resolve_output_folder(spark, out_dir)}/note_vectors"
    versions = sorted(
        (int(name) for name in list_child_names(spark, root) if name.isdigit()),
        reverse=True,
    )
    candidates = (
        VectorIndex(spark, f"{root}/{version}")
        for version in ([] if rebuild else versions)
    )
    index = next(
        filter(VectorIndex.exists, candidates),
        VectorIndex(spark, f"{root}/{max(versions, default=0) + 1}"),
    )
    if embedder is None:
        if not index.exists():
            corpus = notes.select(F.col("note_content").alias("text"))
            corpus = (
                corpus if examples is None else corpus.union(examples.select("text"))
            )
            fit_word_vectors(corpus, "text", dimensions).write.parquet(
                f"{index.folder}/words"
            )
        embedder = load_embedder(spark.read.parquet(f"{index.folder}/words"))
    if not index.exists():
        index.build(
            notes.select(*NOTE_KEYS, embedder(F.col("note_content")).alias("vector"))
        )

    query_vectors = (
        queries.select("query_text")
        .distinct()
        .withColumn("vector", embedder(F.col("query_text")))
    )
    neighbours = materialize(index.search(query_vectors, k, probes), "nearest")
    results = neighbours.join(notes, list(NOTE_KEYS))
    results = results.unionByName(
        neighbours.filter(F.isnull("result_rank")), allowMissingColumns=True
    )
    return results.select(
        "query_text",
        "result_rank",
        *NOTE_KEYS,
        "note_type",
        "note_content",
        "similarity",
    )


def note_search_quality(
    spark: SparkSession,
    source: Source,
    test_from: datetime = datetime(2026, 6, 16),
    k: int = 3,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Train semantic search on questions asked before ``test_from`` and evaluate it on the rest, per question kind.

    A question is evaluated if it has non-null text and its ``need_code`` has a relevant note, decided by majority vote
    over the labels of all questions with that code. ``hit_rate`` is the fraction with a relevant note in the top ``k``.
    The relevance labels are incomplete, so the metrics are lower bounds.
    """
    questions = read_raw(spark, source, "note_questions")
    labels = lookup_join(
        read_raw(spark, source, "note_marks").distinct(),
        questions,
        "question_id",
        "inner",
    )
    is_test = is_on_or_after("asked_at", test_from)
    ground_truth = materialize(
        _filter_majority_relevant(labels, "need_code"), "relevant"
    )
    test_set = lookup_join(
        questions.filter(is_test),
        ground_truth.select("need_code").distinct(),
        "need_code",
        "left_semi",
    )
    test_set = test_set.withColumnRenamed("question_text", "query_text").filter(
        F.isnotnull("query_text")
    )

    examples = build_question_answer_texts(
        labels.filter(~is_test), get_order_notes(spark, source)
    )
    results = note_search_semantic(
        spark, source, test_set, k, examples=examples, dimensions=dimensions
    )
    labelled_results = lookup_join(
        lookup_join(test_set, results, "query_text"),
        ground_truth,
        ["need_code", *NOTE_KEYS],
    )
    first_hit_rank = F.min(F.when(F.col("relevant"), F.col("result_rank"))).alias(
        "first_hit"
    )
    return (
        labelled_results.groupBy("question_kind", "question_id")
        .agg(first_hit_rank)
        .groupBy("question_kind")
        .agg(
            F.count("*").alias("questions"),
            (F.count("first_hit") / F.count("*")).alias("hit_rate"),
            F.avg(coalesce_zero(1 / F.col("first_hit"), "double")).alias(
                "mean_reciprocal_rank"
            ),
        )
    )


def build_question_answer_texts(labels: DataFrame, notes: DataFrame) -> DataFrame:
    """Concatenate each ``question_text`` with each relevant note into a training ``text``, so their words co-occur."""
    pairs = lookup_join(
        _filter_majority_relevant(labels, "question_text"), notes, NOTE_KEYS, "inner"
    )
    return pairs.select(F.concat_ws(" ", "question_text", "note_content").alias("text"))


def _filter_majority_relevant(labels: DataFrame, group_column: str) -> DataFrame:
    is_relevant = (F.avg(F.col("relevant").cast("int")) > 0.5).alias("relevant")
    return (
        labels.dropna(subset=group_column)
        .groupBy(group_column, *NOTE_KEYS)
        .agg(is_relevant)
        .filter("relevant")
    )
