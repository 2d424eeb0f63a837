"""Heuristic quality rules, run as a short-circuit cascade of built-in Spark expressions.

Each rule's cost and rejection rate are measured on a sample. The rules are then evaluated in descending order of
rejections per second, stopping at a document's first failure. The order never affects the result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import bind_once
from millrace.llm.documents import (
    WHITESPACE_CHARS,
    nest_in_doc_struct,
    text_or_empty,
    split_words,
)
from millrace.llm.steps import sample_rows, store
from millrace.operators.reshape import compute_once

SAMPLE_DOCUMENTS = 1000

# A rule takes a text's metrics, keyed by name, and returns a predicate that is true if the text should be rejected.
Rule = Callable[[Mapping[str, Column]], Column]

BASE_RULES: dict[str, Rule] = {
    "too_short": lambda m: m["n_words"] < 50,
    "repeated_phrases": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
}
RULES: dict[str, Rule] = {
    **BASE_RULES,
    "odd_word_length": lambda m: (m["word_chars"] < 2 * m["n_words"])
    | (m["word_chars"] > 15 * m["n_words"]),
    "many_symbols": lambda m: 100 * m["n_symbols"] > 25 * m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"],
    "mostly_capitals": lambda m: 100 * m["n_capitals"] > 40 * m["word_chars"],
    "mostly_digits": lambda m: 100 * m["n_digits"] > 40 * m["word_chars"],
}

REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


class RuleStats(NamedTuple):
    """A rule's rejection rate and runtime on the sample."""

    rule: str
    rejected_share: float
    seconds: float


def quality_report(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    sample_size: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Return each row's ``doc_id``, its ``REPORTED_METRICS``, and the ``base_failed`` and ``kept`` flags.

    ``word_chars`` counts the code points in words and ``n_symbols`` the characters in ``#*$%&|<>``. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by a repeated
    trigram. ``base_failed`` is true if any of ``BASE_RULES`` rejects the document; it is ``kept`` if it passes both
    those and ``rules``.

    A null or empty text has all-zero metrics and is rejected as too short. A value exactly at a threshold passes.
    Duplicate rows and null ids each get a row, other columns are ignored, and empty input returns no rows.
    """
    metrics_df, metrics = _add_quality_metrics(docs, REPORTED_METRICS)
    rule_stats = estimate_rules(docs, rules, sample_size, REPORTED_METRICS)
    base_failed = _any_rule_rejects(list(BASE_RULES.values()), metrics)
    passes_all = ~base_failed & ~_any_rule_rejects(
        [rules[stats.rule] for stats in rule_stats], metrics
    )
    return metrics_df.select(
        "doc.doc_id",
        *REPORTED_METRICS,
        base_failed.alias("base_failed"),
        passes_all.alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    sample_size: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns. Only the required metrics are computed.

    As in ``quality_report``, each row is evaluated independently, regardless of its id. Empty input returns no rows.
    """
    metrics_df, metrics = _add_quality_metrics(docs, ())
    rule_stats = estimate_rules(docs, rules, sample_size)
    return metrics_df.filter(
        ~_any_rule_rejects([rules[stats.rule] for stats in rule_stats], metrics)
    ).select("doc.*")


def estimate_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule],
    sample_size: int = SAMPLE_DOCUMENTS,
    precomputed: Sequence[str] = (),
) -> list[RuleStats]:
    """Profile every rule on the same sample and return the statistics in evaluation order.

    The ``precomputed`` metrics are computed for all documents anyway, so they are excluded from a rule's cost.
    """
    sample, metrics = _add_quality_metrics(
        sample_rows(docs.select("text"), sample_size), precomputed
    )
    sample = store(sample.repartition(4), "rule-sample")

    def profile_rule(is_rejected: Column) -> tuple[float, float]:
        rate_df = sample.agg(F.avg(is_rejected.cast("int")))
        start_time = time.perf_counter()
        return rate_df.first()[0] or 0.0, time.perf_counter() - start_time

    trials = {name: profile_rule(rule(metrics)) for name, rule in rules.items()}
    # The fastest trial's runtime is almost entirely job startup overhead.
    overhead = 0.9 * min((seconds for _, seconds in trials.values()), default=0)
    rule_stats = [
        RuleStats(name, rate, seconds - overhead)
        for name, (rate, seconds) in trials.items()
    ]
    return sorted(
        rule_stats,
        key=lambda stats: (-stats.rejected_share / stats.seconds, stats.seconds),
    )


def _any_rule_rejects(rules: Sequence[Rule], metrics: Mapping[str, Column]) -> Column:
    """Return a predicate that is true if any rule rejects the row, evaluating the rules in order.

    Uses ``coalesce`` because it short-circuits and Catalyst neither reorders nor splits its arguments.
    """
    rejections = [F.when(rule(metrics), i) for i, rule in enumerate(rules)]
    return F.coalesce(*rejections, F.lit(-1)) >= 0


def _add_quality_metrics(
    docs: DataFrame, precomputed: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the documents with the ``precomputed`` metrics as columns, and an expression for every metric."""
    text = text_or_empty("doc.text")
    words = F.col("words")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_lines": F.size(lines),
        "n_dup_lines": bind_once(
            lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_trigram_words(words),
    }
    metrics = {
        "text": text,
        "words": words,
        **{name: count.cast("long") for name, count in counts.items()},
    }
    metrics_df = compute_once(
        nest_in_doc_struct(docs), "words", split_words(text)
    ).withColumns({name: metrics[name] for name in precomputed})
    return metrics_df, metrics | {name: F.col(name) for name in precomputed}


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting integers is much cheaper than sorting strings, so only trigrams that share a hash are compared in full.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [F.get(words, start), F.get(words, start + 1), F.get(words, start + 2)]

    def decode_entry(entry: Column) -> Column:
        start = entry.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("triple"), start.alias("start")
        )

    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.shiftleft(F.xxhash64(*get_trigram(i)), 31) + i,
    )
    candidates = _filter_duplicate_key_entries(
        hashed, lambda entry: F.shiftright(entry, 31)
    )
    starts = _filter_duplicate_key_entries(
        F.transform(candidates, decode_entry), lambda entry: entry["triple"]
    )["start"]
    covered_positions = F.array_distinct(
        F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))
    )
    return F.when(F.size(words) > 3, F.size(covered_positions)).otherwise(0)


def _filter_duplicate_key_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. ``key`` must be the entries' primary sort key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return bind_once(F.sort_array(entries), keep_adjacent_duplicates)
