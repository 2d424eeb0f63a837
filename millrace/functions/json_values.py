"""Strict, typed accessors for JSON data.

``reshape.parse_json_objects`` parses text once into a variant. The typed accessors here return null if a key is
missing or its value has a different JSON type. Keys are case-sensitive and may contain dots.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session's JSON parser to keep the last value of a duplicate key instead of rejecting valid JSON."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def parse_wrapped_json_sql(text_col: str) -> str:
    """Return SQL for the first parsing step: parse ``[<text>, <its hash>]`` as a variant if the text is in braces.

    Spark's parser stops after the first value and would accept ``{"a": 1} and more``. In the wrapper array, the hash
    is the second element only if the text was exactly one JSON value.
    """
    trimmed = rf"btrim({text_col}, ' \t\r\n')"
    in_braces = f"startswith({trimmed}, '{{') AND endswith({trimmed}, '}}')"
    return f"CASE WHEN {in_braces} THEN try_parse_json(concat('[', {text_col}, ',', hash({text_col}), ']')) END"


def unwrap_json_sql(wrapped: str, text: str) -> str:
    """Return SQL for the second parsing step: extract the object if the wrapper's hash matches, otherwise null."""
    return f"CASE WHEN try_variant_get({wrapped}, '$[1]', 'int') = hash({text}) THEN variant_get({wrapped}, '$[0]') END"


def may_contain_any(text_col: str, *substrings: str) -> Column:
    """Return a cheap pre-parse filter that is false only if the JSON cannot contain any substring, even escaped."""
    return reduce(
        or_, (F.col(text_col).contains(substring) for substring in (*substrings, "\\"))
    )


def json_path(*keys: str) -> str:
    """Build the variant path for a sequence of nested keys, starting at the root."""
    return "$" + "".join(f'["{key}"]' for key in keys)


def json_value(document: Column | str, *keys: str, as_type: str = "variant") -> Column:
    """Return the value at the key path, cast to ``as_type``; null if it is missing or the cast fails."""
    return F.try_variant_get(document, json_path(*keys), as_type)


def json_string(document: Column | str, *keys: str) -> Column:
    """Return the string at the key path."""
    return F.when(
        _variant_type_name(document, keys) == "STRING",
        json_value(document, *keys, as_type="string"),
    )


def json_boolean(document: Column | str, *keys: str) -> Column:
    """Return the boolean at the key path."""
    return F.when(
        _variant_type_name(document, keys) == "BOOLEAN",
        json_value(document, *keys, as_type="boolean"),
    )


def json_number(document: Column | str, *keys: str) -> Column:
    """Return the number at the key path as a double."""
    is_number = F.substring_index(_variant_type_name(document, keys), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )
    return F.when(is_number, json_value(document, *keys, as_type="double"))


def json_elements(document: Column | str, *keys: str) -> Column:
    """Return the JSON array at the key path as an array of variants."""
    return json_value(document, *keys, as_type="array<variant>")


def json_members(document: Column | str, *keys: str) -> Column:
    """Return the JSON object at the key path as a map of variants."""
    return json_value(document, *keys, as_type="map<string,variant>")


def json_strings(document: Column | str, *keys: str) -> Column:
    """Return the string elements of the array at the key path, preserving their order."""
    return F.array_compact(
        F.transform(
            json_elements(document, *keys), lambda element: json_string(element)
        )
    )


def _variant_type_name(document: Column | str, keys: tuple[str, ...]) -> Column:
    return F.schema_of_variant(json_value(document, *keys))
