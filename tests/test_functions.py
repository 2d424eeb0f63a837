from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.functions import dates, json_values, numbers, text
from millrace.operators.reshape import parse_json_objects
from millrace.sources.literals import create_dataframe


def evaluate(spark, expression, values, data_type="string"):
    df = create_dataframe(spark, enumerate(values), f"place int, value {data_type}")
    if data_type == "string":
        df = parse_json_objects(df, document="value")
    return df.orderBy("place").select(expression).toArrow()[0].to_pylist()


AMOUNTS = st.decimals(-(10**18), 10**18, places=5)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=20))
def test_rounded_ratio_is_exact(spark, pairs):
    just_below_half = (Decimal("1004999999.99999"), Decimal("100000000"))
    pairs = [
        *pairs,
        just_below_half,
        (Decimal("-10.05"), Decimal(1)),
        (Decimal(1), Decimal(0)),
    ]

    def divide_half_up(numerator, denominator):
        tenths = Fraction(numerator) / Fraction(denominator) * 10
        return Fraction(
            int(abs(tenths) + Fraction(1, 2)) * (1 if tenths > 0 else -1), 10
        )

    expression = numbers.rounded_ratio(F.col("value")[0], F.col("value")[1], 1)
    expected = [
        divide_half_up(numerator, denominator) if denominator else None
        for numerator, denominator in pairs
    ]
    assert evaluate(spark, expression, pairs, "array<decimal(38,5)>") == expected


def test_parses_only_well_formed_json_objects(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        '{"a": 1} ok',
        '{"a": 1}}',
        '{"a": 1},{"a": 2}',
        '{"a": 1},1]{}',
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": NaN}',
    ]
    non_objects = ['[{"a": 1}]', "1", "null", "", None]
    parsed = evaluate(
        spark,
        F.to_json("document"),
        [' {"a": 1}\n', "{}", '{"a": 1, "a": 2}', *malformed, *non_objects],
    )
    assert parsed == [
        '{"a":1}',
        "{}",
        '{"a":2}',
        *[None] * (len(malformed) + len(non_objects)),
    ]


@pytest.mark.parametrize(
    ("accessor", "expected"),
    [
        (json_values.json_string, ["1", None, None, None, None, None]),
        (json_values.json_number, [None, 1.5, None, None, None, None]),
        (json_values.json_boolean, [None, None, True, None, None, None]),
        (json_values.json_strings, [None, None, None, ["x"], None, None]),
    ],
)
def test_json_accessors_do_not_coerce_types(spark, accessor, expected):
    documents = [
        f'{{"a.b": {value}}}'
        for value in ('"1"', "1.5", "true", '["x", 1, null]', "null")
    ]
    value = accessor("document", "a.b")
    assert evaluate(spark, value, [*documents, '{"a": {"b": "1"}}']) == expected


def test_json_prefilter_keeps_documents_with_unicode_escapes(spark):
    documents = ['{"a": "ERROR"}', r'{"a": "\u0045RROR"}', '{"a": "INFO"}']
    assert evaluate(
        spark, json_values.may_contain_any("value", "ERROR"), documents
    ) == [True, True, False]


def test_hour_functions_ignore_session_time_zone(spark):
    new_york_dst_gap = datetime(2026, 3, 8, 2, 30, 15, 7)
    start = dates.timestamp_ntz_literal(datetime(2026, 3, 8, 1, 59))
    timestamps = [new_york_dst_gap, datetime(2026, 3, 8, 4), datetime(2026, 3, 8), None]
    assert evaluate(
        spark, dates.count_hour_boundaries(start, "value"), timestamps, "timestamp_ntz"
    ) == [1, 3, -1, None]
    assert evaluate(
        spark, dates.format_timestamp("value"), timestamps[:1], "timestamp_ntz"
    ) == ["2026-03-08 02:30:15"]
    truncated = dates.from_epoch_hour(dates.to_epoch_hour("value"))
    assert evaluate(
        spark,
        truncated,
        [new_york_dst_gap, datetime(1969, 12, 31, 23, 5)],
        "timestamp_ntz",
    ) == [
        datetime(2026, 3, 8, 2),
        datetime(1969, 12, 31, 23),
    ]


def test_next_monday_includes_start_date():
    assert dates.next_monday(date(2026, 6, 29)) == date(2026, 6, 29)
    assert dates.next_monday(date(2026, 6, 30)) == date(2026, 7, 6)


def test_tokenizer_handles_unicode_scripts(spark):
    assert evaluate(
        spark, text.tokens("value"), ["CAFÉ-24x7 Склад_梱包 📦 İzmir", "…", None]
    ) == [
        ["café", "24x7", "склад", "梱包", "izmir"],
        [],
        [],
    ]


def test_keyword_matching_is_literal_and_ignores_only_ascii_case(spark):
    kelvin_sign = "K"
    has_keyword = text.mentions("value", ["risk", "a.b (c)"])
    assert evaluate(
        spark, has_keyword, ["RISKY", f"ris{kelvin_sign}", "A.B (C)", "axb c", None]
    ) == [
        True,
        False,
        True,
        False,
        False,
    ]


def test_quoted_lines_end_only_at_line_feeds(spark):
    unquoted = evaluate(
        spark, text.strip_quoted_lines("value"), ["> a\rb\nkeep\r> this\n >too\n>end"]
    )
    assert unquoted == ["keep\r> this\n >too\n"]
