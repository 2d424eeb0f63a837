import pytest

from millrace.llm import queries
from millrace.llm.decontamination import (
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from millrace.llm.documents import read_table
from millrace.sources.literals import create_dataframe
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)
from tests.support import collect_sorted_rows

# Synthetic benchmark questions. The first is exactly one n-gram long.
QUESTION_TEMPLATE = "{} lends {} {} {} of rope. How much does {} have left?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ada", "Ben", "12", "meters", "Ada")
SHORT_QUESTION = "Why does bread go stale faster when chilled?"
BENCHMARK_ITEMS = [
    (7, ORIGINAL_QUESTION),
    (9, ORIGINAL_QUESTION),
    (8, SHORT_QUESTION),
    (10, "Yes."),
    (11, None),
    (12, "1 km 2 km 3 km 4 km"),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_dataframe(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("broadcast_entries", [1000, 0])
def test_detects_template_variants_with_consistent_substitutions(
    spark, benchmark, monkeypatch, broadcast_entries
):
    monkeypatch.setattr(
        "millrace.llm.decontamination.BROADCAST_ENTRIES", broadcast_entries
    )
    cases = {
        ORIGINAL_QUESTION: (True, 1, 1, 7),
        ORIGINAL_QUESTION.upper().replace(" ", " | "): (True, 1, 0, 7),
        QUESTION_TEMPLATE.format("Zoë", "Li Wei", "3.5", "feet", "Zoë"): (
            True,
            0,
            1,
            7,
        ),
        QUESTION_TEMPLATE.format("Ben", "Ada", "two hundred", "kg", "Ben"): (
            True,
            0,
            1,
            7,
        ),
        QUESTION_TEMPLATE.format("Zoë", "Omar", "4", "feet", "Omar"): (
            False,
            0,
            0,
            None,
        ),
        QUESTION_TEMPLATE.format("Zoë", "Zoë", "4", "feet", "Zoë"): (False, 0, 0, None),
        QUESTION_TEMPLATE.format("Zoë", "Omar", "some", "feet", "Zoë"): (
            False,
            0,
            0,
            None,
        ),
        SHORT_QUESTION: (True, 1, 1, 8),
        SHORT_QUESTION.replace("chilled", "sliced"): (False, 0, 0, None),
        "Yes.": (False, 0, 0, None),
        "5 kg 6 kg 7 kg 8 kg": (False, 0, 0, None),
    }
    docs_df = documents(
        spark,
        [
            (i, f"{generate_text(i, 30)} {text}\n{generate_text(i + 50, 30)}")
            for i, text in enumerate(cases)
        ],
    )
    assert collect_sorted_rows(contamination_report(docs_df, benchmark)) == [
        (i, *expected) for i, expected in enumerate(cases.values())
    ]


def test_finds_match_at_end_of_long_document_but_not_across_documents(spark, benchmark):
    rows = [
        (1, f"{generate_text(1, 500_000)} {SHORT_QUESTION}"),
        (2, SHORT_QUESTION[:17]),
        (3, SHORT_QUESTION[17:]),
    ]
    matches_df = find_benchmark_matches(documents(spark, rows).coalesce(1), benchmark)
    assert collect_sorted_rows(matches_df) == [
        (1, 500_000, 500_008, 8, False),
        (1, 500_000, 500_008, 8, True),
    ]


def test_handles_edge_case_rows_and_conflicting_column_names(spark, benchmark):
    docs_df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, SHORT_QUESTION),
            (50, SHORT_QUESTION),
            (50, SHORT_QUESTION),
        ],
    )
    assert collect_sorted_rows(
        contamination_report(docs_df, benchmark).filter("contaminated"), "doc_id"
    ) == [(None,), (50,), (50,)]
    assert collect_sorted_rows(drop_contaminated(docs_df, benchmark)) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in enumerate(EDGE_CASE_TEXTS)
    ]


def test_handles_empty_tables(spark, benchmark):
    assert contamination_report(documents(spark, []), benchmark).count() == 0
    assert collect_sorted_rows(
        contamination_report(
            documents(spark, [(1, SHORT_QUESTION)]), benchmark.limit(0)
        )
    ) == [(1, False, 0, 0, None)]


def test_report_flags_only_documents_with_benchmark_ngram_overlap(spark, sample_dir):
    def extract_ngrams(text):
        words = [
            normalized
            for word in text.split()
            if (normalized := "".join(filter(str.isalnum, word)).casefold())
        ]
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(row.text)
            for row in read_table(spark, sample_dir, "benchmark").collect()
        )
    )
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in rows
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        collect_sorted_rows(
            queries.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
