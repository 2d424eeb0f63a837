"""License detection by an exact set-similarity join of text blocks and notice templates, in built-in Spark functions.

A block matches a template if the fraction of the template's distinct words that it contains meets the threshold.
The join uses prefix filtering. With words sorted by ascending corpus frequency, any matching block and template must
have a word in common among the first few of each, so only those prefixes are joined and frequent words do not
generate candidates.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.documents import lower_ascii, text_or_empty
from millrace.llm.steps import store
from millrace.operators.reshape import compute_once

CONTAINMENT_THRESHOLD = 0.9

# Phrases that identify a license wherever their words appear consecutively.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Distinctive sentences from common notices, mapped to labels. A variant's notice also gets its license family's label.
LICENSE_TEMPLATES = {
    "GNU Affero General Public License": "agpl",
    "All rights reserved": "all-rights-reserved",
    "Apache License, Version 2.0": "apache-2",
    "SPDX-License-Identifier: Apache-2.0": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "SPDX-License-Identifier: BSD": "bsd",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Licensed under CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "Licensed under CC BY-SA": "cc-by-sa",
    "CC0 Public Domain Dedication": "cc0",
    "Licensed under a Creative Commons license": "creative-commons",
    "GNU General Public License": "gpl",
    "SPDX-License-Identifier: GPL": "gpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee": "isc",
    "GNU Lesser General Public License": "lgpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Released under the MIT License": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
}

# After ASCII lowercasing, a word is a run of digits, letters a-z and non-ASCII characters.
_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

# A block ends at a blank line or a line that ends a sentence, so line-wrapped notices are not split.
_BLOCK_END = r"[.!?\n]\r?\n"


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``mentions`` and ``matches``.

    ``mentions`` lists every phrase occurrence (zero-based starting ``word``, ``label``). ``matches`` lists every block
    that meets the threshold for a template (zero-based ``block``, ``label``, ``containment``). Both are sorted.

    A null or empty text yields zero words and empty lists. The threshold is inclusive. Duplicate rows and null ids
    each get their own row, other columns are ignored, and empty input returns no rows.
    """
    blocks = F.split(lower_ascii(text_or_empty()), _BLOCK_END)
    blocks = F.transform(
        blocks, lambda block: F.array_remove(F.split(block, _SEPARATOR), "")
    )
    tokenized = compute_once(docs.select("doc_id", "text"), "blocks", blocks)
    tokenized = compute_once(tokenized, "words", F.flatten("blocks"))

    # Words that appear in no template cannot affect containment.
    vocabulary = sorted({word for template in templates for word in _words(template)})
    tokens = F.transform(
        "blocks",
        lambda block: F.array_distinct(
            F.filter(block, lambda word: word.isin(vocabulary))
        ),
    )
    scanned = tokenized.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        _find_mentions(F.col("words"), phrases).alias("mentions"),
        tokens.alias("blocks"),
    )
    scanned = store(scanned, "blocks")

    exploded_blocks = scanned.select(
        "row", F.posexplode("blocks").alias("block", "tokens")
    )
    matched = containment_join(exploded_blocks, templates, threshold)
    matched = matched.groupBy("row").agg(
        F.collect_set(F.struct("block", "label", "containment")).alias("matches")
    )
    matches_col = F.coalesce(F.sort_array("matches"), F.array()).alias("matches")
    return scanned.join(matched, "row", "left").select(
        "doc_id", "n_words", "mentions", matches_col
    )


def containment_join(
    blocks: DataFrame, templates: Mapping[str, str], threshold: float
) -> DataFrame:
    """Join blocks of distinct ``tokens`` to their matching templates, adding ``label`` and ``containment``.

    The collected and broadcast data is bounded by the templates' words, so blocks are never shuffled.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    token_ranks = _rank_tokens_by_frequency(
        blocks, sorted({word for template in templates for word in _words(template)})
    )
    index = _build_prefix_index(templates, token_ranks, threshold)
    schema = "array<struct<token: int, place: int, label: string, template: array<int>, needed: int>>"
    index_df = blocks.sparkSession.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(index)), schema))
    )

    indexed_ranks = {entry["token"] for entry in index}
    prefix_words = [word for word in token_ranks if token_ranks[word] in indexed_ranks]
    rank_map = F.from_json(F.lit(json.dumps(token_ranks)), "map<string, int>")
    sorted_ranks = F.sort_array(
        F.array_compact(
            F.transform("tokens", lambda word: F.try_element_at(rank_map, word))
        )
    )
    candidate_blocks = compute_once(
        blocks.filter(F.exists("tokens", lambda word: word.isin(prefix_words))),
        "ranked",
        sorted_ranks,
    )
    prefix_length = (
        F.size("ranked") - min((entry["needed"] for entry in index), default=1) + 1
    )
    prefix = F.slice("ranked", 1, F.greatest(prefix_length, F.lit(0)))
    candidates = candidate_blocks.select(
        "*", F.posexplode(prefix).alias("at", "token")
    ).join(F.broadcast(index_df), "token")

    length_filter = F.size("ranked") >= F.col("needed")
    positional_filter = F.least(
        F.size("ranked") - F.col("at"), F.size("template") - F.col("place")
    ) >= F.col("needed")
    candidates = candidates.filter(length_filter & positional_filter)
    verified = compute_once(candidates, "both", F.array_intersect("ranked", "template"))
    # Deduplicate pairs that share several prefix tokens by keeping only the row for the first one.
    verified = verified.filter(
        (F.size("both") >= F.col("needed")) & (F.array_min("both") == F.col("token"))
    )
    return verified.select(
        *blocks.columns,
        "label",
        (F.size("both") / F.size("template")).alias("containment"),
    )


def _words(text: str) -> list[str]:
    return [
        word for word in re.split(_SEPARATOR, text.encode().lower().decode()) if word
    ]


def _rank_tokens_by_frequency(
    blocks: DataFrame, vocabulary: Sequence[str]
) -> dict[str, int]:
    tokens = blocks.select(F.explode("tokens").alias("word")).filter(
        F.col("word").isin(vocabulary)
    )
    frequency = dict(tokens.groupBy("word").count().collect())
    return {
        word: rank
        for rank, word in enumerate(
            sorted(vocabulary, key=lambda word: frequency.get(word, 0))
        )
    }


def _build_prefix_index(
    templates: Mapping[str, str], token_ranks: Mapping[str, int], threshold: float
) -> list[dict]:
    index = []
    for text, label in templates.items():
        template = sorted({token_ranks[word] for word in _words(text)})
        min_overlap = math.ceil(round(threshold * len(template), 9))
        for position, token in enumerate(template[: len(template) - min_overlap + 1]):
            index.append(
                {
                    "token": token,
                    "place": position,
                    "label": label,
                    "template": template,
                    "needed": min_overlap,
                }
            )
    return index


def _find_mentions(words: Column, phrases: Mapping[str, str]) -> Column:
    empty_array = F.array().cast("array<struct<word: long, label: string>>")

    def find_phrase(phrase: list[str], label: str) -> Column:
        has_all_words = reduce(
            Column.__and__, (F.array_contains(words, word) for word in phrase)
        )
        starts = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1), lambda i: words[i] == phrase[0]
        )
        starts = F.filter(
            starts, lambda i: F.slice(words, i + 1, len(phrase)) == F.lit(phrase)
        )
        mentions = F.transform(
            starts,
            lambda i: F.struct(
                i.cast("long").alias("word"), F.lit(label).alias("label")
            ),
        )
        return F.when(has_all_words, mentions).otherwise(empty_array)

    return F.sort_array(
        F.concat(
            empty_array,
            *(find_phrase(_words(phrase), label) for phrase, label in phrases.items()),
        )
    )
