"""Patch string fields in JSON documents while preserving all other values.

Spark's JSON functions re-serialize numbers and can lose precision on long ones. This module processes Arrow batches
and parses only the objects on the path to an edited field, so every other value keeps its original text.
"""

import json
import re
import sys
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from millrace.operators.joins import lookup_join

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDITS_SCHEMA = "array<struct<path: array<string>, text: string, appends: boolean>>"
_JSON_WHITESPACE = " \t\r\n"
_PUNCTUATION = re.compile(f"[{_JSON_WHITESPACE}:,]*")


def patch_documents(
    df: DataFrame,
    column: str,
    set_fields: Mapping[str, str],
    append_fields: Mapping[str, str],
) -> DataFrame:
    """Set or append to the same string fields, given as dotted paths, in every JSON document of a column.

    A missing or non-object parent is replaced with an empty object, and a non-string append target is treated as empty.
    Values that are not JSON objects are left unchanged; the added ``patched`` column flags the patched rows.
    """
    edits = [
        {"path": path.split("."), "text": text, "appends": is_append}
        for fields, is_append in ((set_fields, False), (append_fields, True))
        for path, text in fields.items()
    ]
    paths = [edit["path"] for edit in edits]
    if sum(path[: len(prefix)] == prefix for prefix in paths for path in paths) > len(
        paths
    ):
        raise ValueError(
            "A field can be patched only once, and not together with a field inside it"
        )
    return _apply_edits(
        df, column, F.from_json(F.lit(json.dumps(edits)), _EDITS_SCHEMA)
    )


def apply_changes(
    df: DataFrame, column: str, changes_df: DataFrame, key: str
) -> DataFrame:
    """Apply per-document changes in ascending ``change_no`` order, with the semantics of ``patch_documents``.

    Each change has the document's ``key``, a ``path`` of literal keys, a ``text`` and an ``appends`` flag (append or
    replace). A null text is treated as empty, and a change whose path is null, empty or contains a null is skipped.
    The added ``changes`` column counts each document's changes; ``patched`` is false for documents with none.
    """
    edits = F.sort_array(
        F.collect_list(F.struct("change_no", "path", "text", "appends"))
    ).alias("_edits")
    joined_df = lookup_join(df, changes_df.groupBy(key).agg(edits), key)
    counted_df = joined_df.withColumn(
        "changes", F.coalesce(F.array_size("_edits"), F.lit(0))
    )
    return _apply_edits(counted_df, column, F.col("_edits")).drop("_edits")


def get_string_members(document: Column | str, *keys: str) -> Column:
    """Return the object at path ``keys`` of a valid JSON object as a map, with non-string values set to null."""

    def extract_members(text: str) -> dict[bytes, bytes | None]:
        for key in keys:
            text = _parse_members(text).get(key, "")
        return {
            _encode_utf8_or_none(name): _encode_utf8_or_none(_parse_string(value))
            for name, value in _parse_members(text).items()
        }

    @F.arrow_udf(MapType(StringType(), StringType()))
    def extract_members_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and extract_members(text) for text in texts.to_pylist()],
            pa.map_(pa.string(), pa.string()),
        )

    return extract_members_udf(document)


def _apply_edits(df: DataFrame, column: str, edits: Column) -> DataFrame:
    @F.arrow_udf(StringType())
    def patch_udf(texts: pa.Array, edits: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), edits.to_pylist())
        return pa.array(
            [
                (
                    _patch_document(text, row_edits)
                    if row_edits and _is_json_object(text)
                    else None
                )
                for text, row_edits in pairs
            ],
            pa.string(),
        )

    patched_df = df.withColumn("_new", patch_udf(column, edits))
    return patched_df.withColumns(
        {"patched": F.isnotnull("_new"), column: F.coalesce("_new", column)}
    ).drop("_new")


def _patch_document(document: str, edits: Sequence[Mapping]) -> str:
    """Apply edits to a single JSON document.

    The tree stores parsed objects as dicts, edited fields as lists of string fragments, and other values as raw JSON.
    """
    tree = _parse_members(document)
    for edit in edits:
        if not edit["path"] or None in edit["path"]:
            continue
        *parents, field = edit["path"]
        node = tree
        for key in parents:
            if not isinstance(child := node.get(key), dict):
                node[key] = _parse_members(child) if isinstance(child, str) else {}
            node = node[key]
        old_value = node.get(field) if edit["appends"] else None
        if not isinstance(old_value, list):
            node[field] = (
                [_parse_string(old_value) or ""] if isinstance(old_value, str) else []
            )
        node[field].append(edit["text"] or "")
    return _serialize_node(tree)


def _serialize_node(node: dict | list | str) -> str:
    if isinstance(node, dict):
        return (
            "{"
            + ",".join(
                f"{json.dumps(key)}:{_serialize_node(value)}"
                for key, value in node.items()
            )
            + "}"
        )
    return json.dumps("".join(node)) if isinstance(node, list) else node


def _is_json_object(text: str | None) -> bool:
    try:
        # NaN and Infinity are not valid JSON; parse_constant=int rejects them with a ValueError.
        return isinstance(
            json.loads(text or "", parse_int=len, parse_constant=int), dict
        )
    except (ValueError, RecursionError):
        return False


def _parse_members(value: str) -> dict[str, str]:
    """Map each key of a valid JSON value to its raw JSON text, or return an empty dict if it is not an object.

    Duplicate keys keep the last value.
    """
    value = value.lstrip(_JSON_WHITESPACE)
    members = {}
    decode = json.JSONDecoder(parse_int=len).raw_decode
    end = 1
    while (
        value.startswith("{")
        and value[start := _PUNCTUATION.match(value, end).end()] != "}"
    ):
        key, end = decode(value, start)
        _, end = decode(value, start := _PUNCTUATION.match(value, end).end())
        members[key] = value[start:end]
    return members


def _parse_string(value: str) -> str | None:
    return json.loads(value) if value.startswith('"') else None


def _encode_utf8_or_none(text: str | None) -> bytes | None:
    """Encode text as UTF-8, escaping unpaired surrogates, which JSON allows but string columns cannot store."""
    return None if text is None else text.encode(errors="backslashreplace")
