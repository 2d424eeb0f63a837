"""Scoring of JSON predictions against JSON labels, field by field."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from millrace.functions.json_values import (
    allow_duplicate_json_keys,
    parse_wrapped_json_sql,
    json_path,
    unwrap_json_sql,
)

Weights = Mapping[str, float | Decimal]


def field_matches(field: str) -> Column:
    """Return true if the field has the same non-null string value in the ``label`` and ``reply`` variants, else false."""
    return F.expr(_match_sql(field))


def weighted_score(weights: Weights) -> Column:
    """Return the exact sum of the weights of the fields on which ``label`` and ``reply`` match."""
    return F.expr(_score_sql(weights))


def score_type(weights: Weights, more_places: int = 0) -> str:
    """Return the narrowest decimal type that fits any sum of the weights, with ``more_places`` added to its scale."""
    abs_weights = [abs(Decimal(str(weight))) for weight in weights.values()]
    scale = (
        max(0, *(-weight.as_tuple().exponent for weight in abs_weights)) + more_places
    )
    return f"decimal({len(str(int(sum(abs_weights)))) + scale},{scale})"


def register_score_function(
    spark: SparkSession, name: str, weights: Weights, field_titles: Mapping[str, str]
) -> None:
    """Register the temporary SQL function ``name(expected, predicted)``, which compares two JSON strings.

    It returns a struct of the weighted ``score`` and a ``feedback`` line with PASS or FAIL per weighted field.
    """
    field_feedback_sql = ", ".join(
        f"concat('{field_titles.get(field, field)}: ', if({_match_sql(field)}, 'PASS', 'FAIL'))"
        for field, weight in weights.items()
        if weight
    )
    result_sql = f"named_struct('score', {_score_sql(weights)}, 'feedback', concat_ws(' | ', {field_feedback_sql}))"
    # Each step is a separate SQL function because function arguments are evaluated only once.
    parse_name = f"{name}_parse"
    definitions = {
        f"{name}_unframe(framed VARIANT, raw STRING)": unwrap_json_sql("framed", "raw"),
        f"{parse_name}(raw STRING)": f"{name}_unframe({parse_wrapped_json_sql('raw')}, raw)",
        f"{name}_compare(label VARIANT, reply VARIANT)": result_sql,
        f"{name}(expected STRING, predicted STRING)": f"{name}_compare({parse_name}(expected), {parse_name}(predicted))",
    }
    allow_duplicate_json_keys(spark)
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def _match_sql(field: str) -> str:
    label, reply = (
        f"try_variant_get({column}, '{json_path(field)}', 'string')"
        for column in ("label", "reply")
    )
    return f"coalesce({label} = {reply}, false)"


def _score_sql(weights: Weights) -> str:
    sum_sql = " + ".join(
        f"if({_match_sql(field)}, {Decimal(str(weight)):f}, 0)"
        for field, weight in weights.items()
    )
    return f"cast({sum_sql} AS {score_type(weights)})"
