"""Brute-force DuckDB reference queries over the ``documents`` view that define the expected corpus reports."""

from __future__ import annotations

import string
from collections.abc import Mapping

from millrace.llm.licenses import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    CONTAINMENT_THRESHOLD,
)

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

_LOWER_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_LICENSE_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _labelled_values_sql(labels_by_text: Mapping[str, str]) -> str:
    return (
        "(VALUES "
        + ", ".join(f"('{text}', '{label}')" for text, label in labels_by_text.items())
        + ") AS t(text, label)"
    )


LICENSE_SCAN = rf"""
WITH docs AS (SELECT doc_id, {_LICENSE_WORDS} AS words FROM documents),
phrases AS (SELECT label, {_LICENSE_WORDS} AS phrase FROM {_labelled_values_sql(LICENSE_PHRASES)}),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
mentions AS (
    SELECT doc_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word, list(label) AS base
    FROM places JOIN phrases ON word = phrase[1] JOIN docs USING (doc_id)
    WHERE words[place + 1 : place + len(phrase)] = phrase GROUP BY doc_id),
templates AS (
    SELECT text AS template, label, unnest(words) AS word, len(words) AS size
    FROM (SELECT *, list_distinct({_LICENSE_WORDS}) AS words FROM {_labelled_values_sql(LICENSE_TEMPLATES)})),
blocks AS (
    SELECT doc_id, unnest(parts) AS text, unnest(range(len(parts))) AS block
    FROM (SELECT doc_id, regexp_split_to_array(text, '[.!?\n]\r?\n') AS parts FROM documents)),
pairs AS (
    SELECT doc_id, label, count(*) / size AS containment
    FROM (SELECT doc_id, block, unnest(list_distinct({_LICENSE_WORDS})) AS word FROM blocks) JOIN templates USING (word)
    GROUP BY doc_id, block, template, label, size),
matches AS (
    SELECT doc_id, list(label) AS matched, max(containment) AS best FROM pairs WHERE containment >= {CONTAINMENT_THRESHOLD}
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
    coalesce(array_to_string(list_sort(list_distinct(base)), ','), '') AS base_labels,
    coalesce(array_to_string(list_sort(list_distinct(list_concat(base, matched))), ','), '') AS labels,
    CASE WHEN n_base > 0 THEN 1 ELSE coalesce(best, 0) END::DOUBLE AS score
FROM docs LEFT JOIN mentions USING (doc_id) LEFT JOIN matches USING (doc_id)"""

SUBSTRING_DEDUP = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 19)) AS place,
        unnest([array_to_string(words[i + 1 : i + 20], ' ') FOR i IN range(len(words) - 19)]) AS phrase
    FROM docs),
later AS (
    SELECT doc_id, place, true AS repeats FROM windows
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1),
judged AS (
    SELECT *, count(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) > 0 AS removed
    FROM places LEFT JOIN later USING (doc_id, place))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

QUALITY_RULE_VERDICTS = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS} AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
triples AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS place,
        unnest(list_zip(words[:-3], words[2:-2], words[3:], true)) AS triple
    FROM docs WHERE len(words) > 3),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (SELECT * FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1), range(3) AS steps(step)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND word_chars BETWEEN 2 * n_words AND 15 * n_words AND 4 * n_symbols <= n_words
        AND 2 * n_dup_lines <= len(lines) AND 5 * len(regexp_extract_all(body, '\p{{Lu}}')) <= 2 * word_chars
        AND 5 * len(regexp_extract_all(body, '[0-9]')) <= 2 * word_chars AS kept
FROM docs LEFT JOIN repeats USING (doc_id)"""
