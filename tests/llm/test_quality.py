import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from millrace.llm import queries, sql
from millrace.llm.documents import read_table
from millrace.llm.importance import fit_log_ratios, resample
from millrace.llm.quality_rules import (
    RULES,
    RuleStats,
    drop_low_quality,
    estimate_rules,
    quality_report,
)
from millrace.sources.literals import create_dataframe
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    write_corpus,
    documents,
    create_corpus_duckdb,
    generate_text,
)
from tests.support import assert_matches_sql, get_executed_plan, collect_sorted_rows

# Synthetic low-quality texts, one per rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": f"{generate_text(2, 30)} {generate_text(2, 30)}",
    "odd_word_length": generate_text(3, 60).replace(" ", "w" * 20 + " "),
    "many_symbols": generate_text(4, 60).replace(" ", "# "),
    "repeated_lines": "".join(
        f"{generate_text(seed, 20)}\nmenu\nhome\n" for seed in range(5, 11)
    ),
    "mostly_capitals": generate_text(11, 60).upper(),
    "mostly_digits": " ".join(map(str, range(1000, 1060))),
}


def test_quality_metrics_match_hand_computed_values(spark):
    report = quality_report(
        documents(
            spark,
            [(1, "a b c #é\n \n \na b c #é\nx a b <y>"), (2, None), (3, "z z z z")],
        )
    )
    assert collect_sorted_rows(report) == [
        (1, 12, 16, 4, 1, 8, True, False),
        (2, 0, 0, 0, 0, 0, True, False),
        (3, 4, 4, 0, 0, 4, True, False),
    ]
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(report))


def test_each_rule_rejects_low_quality_text_and_clean_rows_are_unchanged(spark):
    clean_rows = [
        (None, generate_text(20, 50)),
        (100, generate_text(21, 80)),
        (100, generate_text(21, 80)),
    ]
    docs = documents(spark, [*enumerate(LOW_QUALITY_TEXTS.values()), *clean_rows])
    assert {
        rule: rejection_rate for rule, rejection_rate, _ in estimate_rules(docs, RULES)
    } == dict.fromkeys(LOW_QUALITY_TEXTS, 0.1)
    docs = docs.union(documents(spark, enumerate(EDGE_CASE_TEXTS, 200)))
    assert collect_sorted_rows(drop_low_quality(docs)) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in clean_rows
    ]


def test_rules_are_ordered_by_rejections_per_second(spark):
    def slow_rule(metrics):
        steps = F.sequence(metrics["n_words"], F.lit(500_000))
        return F.aggregate(
            steps, F.lit(0), lambda acc, step: F.hash(acc, step)
        ).isNotNull()

    rules = {
        "idle": lambda m: m["n_words"] < 0,
        "slow": slow_rule,
        "cheap": lambda m: m["n_words"] < 60,
    }
    estimates = estimate_rules(
        documents(spark, [(seed, generate_text(seed, seed)) for seed in range(80)]),
        rules,
    )
    assert [estimate[:2] for estimate in estimates] == [
        ("cheap", 0.75),
        ("slow", 1.0),
        ("idle", 0.0),
    ]


def test_rule_evaluation_short_circuits_on_rejection(spark, monkeypatch):
    rule_stats = [RuleStats("empty", 0.5, 1.0), RuleStats("divides", 0.0, 1.0)]
    monkeypatch.setattr(
        "millrace.llm.quality_rules.estimate_rules", lambda *_: rule_stats
    )
    rules = {
        "divides": lambda m: m["word_chars"] / m["n_words"] > 9,
        "empty": lambda m: m["n_words"] == 0,
    }
    assert collect_sorted_rows(
        drop_low_quality(documents(spark, [(1, ""), (2, "a b")]), rules), "doc_id"
    ) == [(2,)]


def test_rule_report_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_case_docs = documents(
        spark,
        enumerate(
            [*EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values(), generate_text(30, 300_000)],
            -50,
        ),
    ).select("doc_id", "text")
    docs = (
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .union(edge_case_docs)
    )
    report = queries.quality_rule_verdicts(spark, write_corpus(docs, tmp_path))
    assert_matches_sql(report, create_corpus_duckdb(docs), sql.QUALITY_RULE_VERDICTS)


def test_resampling_separates_held_out_labels(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    labels = read_table(spark, sample_dir, "labels")
    train_labels = labels.filter("doc_id % 2 = 0")
    held_out_labels = labels.filter("doc_id % 2 = 1")
    resampled_df = resample(
        docs,
        fit_log_ratios(docs, train_labels.filter("quality = 1")),
        train_labels.agg(F.avg("quality")).first()[0],
    )
    selection_rates = dict(
        collect_sorted_rows(
            resampled_df.join(held_out_labels, "doc_id")
            .groupBy("quality")
            .agg(F.expr("avg(int(selected))"))
        )
    )
    assert selection_rates[1] > 0.95 and selection_rates[0] < 0.15


def test_resampling_report_selection_rate_matches_positive_label_rate(
    spark, sample_dir
):
    positive_rate = (
        read_table(spark, sample_dir, "labels").agg(F.avg("quality")).first()[0]
    )
    selection_counts = Counter(
        collect_sorted_rows(queries.quality_resampling(spark, sample_dir), "selected")
    )
    assert (
        selection_counts.total() == read_table(spark, sample_dir, "documents").count()
    )
    assert selection_counts[True,] == round(positive_rate * selection_counts.total())


def test_weights_are_likelihood_ratios_and_long_text_counts_as_one_example(spark):
    docs = documents(
        spark,
        [
            (0, "a"),
            (1, "a " * 500_000),
            *((i, "ab"[i > 200] + " ") for i in range(2, 801)),
        ],
    )
    docs = docs.withColumn(
        "text",
        F.when(F.col("doc_id") > 1, F.repeat("text", 200)).otherwise(F.col("text")),
    )
    target_ids = create_dataframe(
        spark, zip([*range(1, 201), 1, None, 9999]), "doc_id long"
    )
    weights = dict(
        collect_sorted_rows(
            resample(docs, fit_log_ratios(docs, target_ids, buckets=100), 1.0),
            "doc_id",
            "log_weight",
        )
    )
    assert math.isclose(weights[0], math.log(4), rel_tol=0.01) and weights[800] < 0
    assert math.isclose(weights[1], 256 * math.log(4), rel_tol=0.01)


def test_sampling_is_proportional_to_weights(spark):
    docs = documents(
        spark, [(doc_id, "a b" if doc_id % 2 else "a") for doc_id in range(40_000)]
    )
    sampled_rows = collect_sorted_rows(
        resample(docs, np.full(4, math.log(3) / 2), 0.02).filter("selected"), "doc_id"
    )
    assert (
        len(sampled_rows) == 800
        and 0.70 < sum(doc_id % 2 for (doc_id,) in sampled_rows) / 800 < 0.80
    )


def test_resampling_handles_edge_cases_with_empty_target(spark):
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "one")])
    resampled_df = resample(docs, fit_log_ratios(docs, docs.limit(0)), 9 / 13)
    assert collect_sorted_rows(resampled_df.filter("NOT selected"), "doc_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(resampled_df, "log_weight", "score") == [(0.0, 0.0)] * 13


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert quality_report(docs).count() == 0
    assert resample(docs, fit_log_ratios(docs, docs), 0.5).count() == 0
