import random
import re
from fractions import Fraction

import pytest

from millrace.llm import queries, sql
from millrace.llm.documents import read_table
from millrace.llm.licenses import containment_join, scan_licenses
from millrace.sources.literals import create_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus,
    documents,
    create_corpus_duckdb,
    generate_text,
)
from tests.support import assert_matches_sql, get_executed_plan, collect_sorted_rows

LICENSE_NOTICES = [
    "CC BY-NC, cc_by_nc and UNDER THE\n\nMIT LICENSE",
    "Permission is granted, free of charge, to any\nperson obtaining a copy of this software.",
    "Released under the BSD License. Thunder the MIT licensed, under the MİT license, écc by nc",
    "The GNU project.\nA general public license.",
]


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "1"])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(25)]
    templates = {
        " ".join(rng.sample(vocabulary[:20], size)): f"size {size}"
        for size in range(1, 13)
    }
    blocks = [
        (block_id, rng.sample(vocabulary, rng.randrange(22))) for block_id in range(400)
    ]
    containment_scores = [
        (
            block_id,
            label,
            Fraction(len(set(text.split()) & set(tokens)), len(text.split())),
        )
        for block_id, tokens in blocks
        for text, label in templates.items()
    ]
    blocks_df = create_dataframe(spark, blocks, "block int, tokens array<string>")
    pairs_df = containment_join(blocks_df, templates, float(threshold))
    expected = sorted(
        (block_id, label, float(score))
        for block_id, label, score in containment_scores
        if score >= Fraction(threshold)
    )
    assert collect_sorted_rows(pairs_df, "block", "label", "containment") == expected


def test_license_scan_matches_hand_computed_results(spark, tmp_path):
    report_df = queries.license_scan(
        spark,
        write_corpus(documents(spark, enumerate([*LICENSE_NOTICES, None])), tmp_path),
    )
    assert collect_sorted_rows(report_df) == [
        (0, 11, 3, 0, 7, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
        (1, 15, 0, None, None, "", "mit", 14 / 15),
        (2, 16, 0, None, None, "", "mit", 1.0),
        (3, 7, 0, None, None, "", "", 0.0),
        (4, 0, 0, None, None, "", "", 0.0),
    ]
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(report_df)
    )


def test_scans_rows_with_null_or_duplicate_ids_independently(spark):
    rows = [
        (None, "All rights reserved"),
        (None, "free"),
        (1, "All rights reserved"),
        (1, "All rights reserved"),
    ]
    scanned_df = scan_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "size(matches)"
    )
    assert collect_sorted_rows(scanned_df) == [(None, 0), (None, 1), (1, 1), (1, 1)]


def test_handles_empty_table_and_empty_templates(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    assert collect_sorted_rows(
        scan_licenses(documents(spark, [(1, "cc by nc")]), {}, {})
    ) == [(1, 3, [], [])]


def test_license_scan_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_cases_df = documents(
        spark,
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *LICENSE_NOTICES,
                f"{generate_text(1, 300_000)} cc by nc",
            ],
            -50,
        ),
    )
    docs_df = (
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .union(edge_cases_df.select("doc_id", "text"))
    )
    assert_matches_sql(
        queries.license_scan(spark, write_corpus(docs_df, tmp_path)),
        create_corpus_duckdb(docs_df),
        sql.LICENSE_SCAN,
    )
