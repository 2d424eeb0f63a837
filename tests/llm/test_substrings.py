import random

import pytest
from pyspark.sql import functions as F

from millrace.llm import queries, sql
from millrace.llm.documents import read_table
from millrace.llm.substrings import remove_duplicate_substrings, deduplicate_substrings
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    write_corpus,
    documents,
    create_corpus_duckdb,
    generate_text,
)
from tests.support import assert_matches_sql, collect_sorted_rows


def brute_force_deduplicate(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results[doc_id] = (
            len(words),
            len(removed),
            [word for position, word in enumerate(words) if position not in removed],
        )
    return results


def assert_equals_brute_force(spark, rows, window):
    result = collect_sorted_rows(
        remove_duplicate_substrings(documents(spark, rows), window),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    assert {
        doc_id: (n_words, n_removed, (text or "").encode().split())
        for doc_id, n_words, n_removed, text in result
    } == brute_force_deduplicate(rows, window)


@pytest.mark.parametrize(
    "window, alphabet", [(2, "abcdefghijklmnopqrstuvwxyz"), (7, "abc"), (12, "ab")]
)
def test_densely_branching_graph_matches_brute_force(spark, window, alphabet):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(80)
    ] + EDGE_CASE_TEXTS
    assert_equals_brute_force(
        spark, list(zip(rng.sample(range(-500, 500), len(texts)), texts)), window
    )


def test_cycles_frequent_passage_and_long_text_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("millrace.llm.steps.BROADCAST_ENTRIES", 0)
    passage = generate_text(0, 55)
    long_text = generate_text(1, 400_000)
    texts = [
        "go " * 300,
        "to and fro " * 50,
        f"{long_text} {passage} {long_text[:9000]}",
        long_text[50_000:90_000],
    ]
    texts += [
        f"{generate_text(seed, seed % 7)} {passage}\n{generate_text(-seed, 3)}"
        for seed in range(10, 1500)
    ] + [passage] * 700
    assert_equals_brute_force(spark, list(enumerate(texts)), 20)


def test_reports_removed_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c d"), (2, "x\n\na b\tc y  b c d\nz"), (3, "a b")]
    assert collect_sorted_rows(
        remove_duplicate_substrings(documents(spark, rows), 3),
        "doc_id",
        "text",
        "removed",
    ) == [
        (1, "a b c d", []),
        (2, "x\n\ny  z", [{"start": 1, "stop": 4}, {"start": 5, "stop": 8}]),
        (3, "a b", []),
    ]


def test_deduplication_preserves_schema_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "a b c"),
        (3, "a b c d"),
        (3, "a"),
        (None, "a b c"),
        (4, None),
        (5, " "),
    ]
    docs = documents(spark, rows).withColumn("n_chars", F.lit(-1).cast("long"))
    deduplicated_df = deduplicate_substrings(docs, 3)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (None, "a b c", -1),
        (1, "a b c", -1),
        (3, "d", 1),
        (4, None, -1),
        (5, " ", -1),
    ]
    assert collect_sorted_rows(deduplicated_df) == [
        (doc_id, text, *CONFLICTING_COLUMN_NAMES, n_chars)
        for doc_id, text, n_chars in expected
    ]


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_report_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_case_docs = documents(spark, enumerate(EDGE_CASE_TEXTS, -50)).select(
        "doc_id", "text"
    )
    docs = (
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .union(edge_case_docs)
    )
    report = queries.substring_dedup(spark, write_corpus(docs, tmp_path))
    assert_matches_sql(report, create_corpus_duckdb(docs), sql.SUBSTRING_DEDUP)
