"""String expressions for tokenization, keyword matching, templating and code lookups."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import as_column

_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def tokens(text: Column | str) -> Column:
    """Tokenize the lowercased text into maximal runs of Unicode letters and numbers; null yields an empty array."""
    # A dotted capital I lowercases to "i" plus a combining mark, which would split the word into two tokens.
    lowercased = F.lower(F.replace(plain_text(text), F.lit("İ"), F.lit("i")))
    return F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{N}]+"), 0)


def mentions(text: Column | str, keywords: Iterable[str]) -> Column:
    """Return whether the text contains any keyword as a substring, ignoring ASCII case; false for null input."""
    pattern = "|".join(map(re.escape, keywords))
    return (
        F.coalesce(as_column(text).rlike(f"(?i){pattern}"), F.lit(False))
        if pattern
        else F.lit(False)
    )


def first_line(text: Column | str) -> Column:
    """Return the text before the first line feed."""
    return F.substring_index(text, "\n", 1)


def strip_quoted_lines(text: Column | str) -> Column:
    """Remove lines that start with ``>``. Only line feeds count as line terminators."""
    return F.regexp_replace(text, r"(?dm)^>.*\n?", "")


def plain_text(value: Column | str) -> Column:
    """Cast the value to a string, replacing null with an empty string."""
    return F.coalesce(as_column(value).cast("string"), F.lit(""))


def escape_html(value: Column | str) -> Column:
    """Escape the value for use between HTML tags, replacing null with an empty string."""
    text = plain_text(value)
    for char, entity in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text


def template_fields(template: str) -> list[str]:
    """Return the distinct placeholder names in a template."""
    return list(
        dict.fromkeys(
            name for _, name, _, _ in Formatter().parse(template) if name is not None
        )
    )


def fill_template(template: str, render: Callable[[str], Column] = F.col) -> Column:
    """Replace each ``{name}`` placeholder with ``render(name)``; null if any substituted value is null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name is not None:
            parts.append(render(name).cast("string"))
    return F.concat(*parts)


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching case, or ``default``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def decode(
    code: Column | str, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up a code in ``mapping``, falling back to ``default``, which may be a constant or a column."""
    code = as_column(code)
    return case_when(((code == key, value) for key, value in mapping.items()), default)
