"""Tests for column expressions: dates and times, text, glob patterns and JSON lines."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, concat, lit

from starbuild.functions import clock, text
from starbuild.functions.json_lines import infer_field_types, parse_lines
from starbuild.functions.paths import matches_glob, split_pattern
from starbuild.schemas import BIGINT, DOUBLE, STRING, struct
from tests.builders import create_df, ms
from tests.comparing import collect_sorted_rows

EPOCH = datetime(1970, 1, 1)
BOUNDARY_DATES = [
    "1969-12-01",
    "1970-01-01",
    "2021-01-03",
    "2024-02-29",
    "2024-11-03 04:30",
    "2024-12-30",
]
TIMESTAMPS_MS = [
    ms(boundary) + offset
    for boundary in BOUNDARY_DATES
    for offset in (-1500, -1000, -999, -1, 0, 999, 1000)
]


def evaluate(spark, data_type: str, values: list, expression) -> dict:
    return dict(
        collect_sorted_rows(
            create_df(spark, f"value {data_type}", zip(values)).select(
                "value", expression
            )
        )
    )


def test_start_time_is_truncated_toward_zero(spark):
    expected = {
        value: EPOCH + timedelta(seconds=int(value / 1000)) for value in TIMESTAMPS_MS
    }
    assert (
        evaluate(
            spark, "bigint", TIMESTAMPS_MS, clock.millis_to_truncated_timestamp("value")
        )
        == expected
    )
    assert expected[-1500] == datetime(1969, 12, 31, 23, 59, 59)


def test_calendar_fields_use_utc(spark):
    fields = array(*clock.calendar_fields(clock.millis_to_timestamp("value")).values())
    for value, actual in evaluate(spark, "bigint", TIMESTAMPS_MS, fields).items():
        dt = EPOCH + timedelta(milliseconds=value)
        spark_day_of_week = dt.isoweekday() % 7 + 1
        assert actual == [
            dt.hour,
            dt.day,
            dt.isocalendar().week,
            dt.month,
            dt.year,
            spark_day_of_week,
        ]


def test_week_starts_on_monday_with_fractional_milliseconds(spark):
    values = [ms("2024-12-30") - 0.5, float(ms("2024-12-30")), -0.5]
    actual = evaluate(spark, "double", values, clock.week_start("value"))
    assert actual == dict(
        zip(values, [date(2024, 12, 23), date(2024, 12, 30), date(1969, 12, 29)])
    )


def test_out_of_range_timestamps_are_null(spark):
    values = [None, 2**63 - 1, -(2**63)]
    assert evaluate(
        spark, "bigint", values, clock.millis_to_truncated_timestamp("value")
    ) == dict.fromkeys(values)


@pytest.mark.parametrize(
    ("year", "month"), [(1969, 11), (1969, 12), (1970, 1), (2024, 12)]
)
def test_month_filter_matches_start_time_month(spark, year, month):
    actual = evaluate(
        spark, "bigint", TIMESTAMPS_MS, clock.month_filter("value", year, month)
    )
    for value, is_in_month in actual.items():
        dt = EPOCH + timedelta(seconds=int(value / 1000))
        assert is_in_month == ((dt.year, dt.month) == (year, month))


def test_normalise_text_changes_only_case_and_spaces(spark):
    cases = {
        "  Été   À ": "été à",
        "a\t\tb ": "a\t\tb",
        "   ": "",
        "ПЛЕТ": "плет",
        None: None,
    }
    assert evaluate(spark, "string", list(cases), text.normalise_text("value")) == cases


def test_extracts_states_after_last_comma(spark):
    cases = {
        "A-B, XA-XB": ["XA", "XB"],
        "A, B, XA - XA-": ["XA"],
        "A,": [],
        "A-B": None,
    }
    assert evaluate(spark, "string", list(cases), text.extract_states("value")) == cases


def test_extracts_user_agent_field_from_first_parentheses(spark):
    cases = {
        '"A (x; y ) (z; w)"': "y",
        "A (x)": None,
        "A (x;;z)": None,
        "A (x; y": None,
    }
    assert (
        evaluate(
            spark, "string", list(cases), text.extract_user_agent_field("value", 1)
        )
        == cases
    )


@pytest.mark.parametrize(
    ("pattern", "fitting", "others"),
    [
        (
            "a/*/*.json",
            ["a/b/c.json"],
            ["a/c.json", "a/b/c/d.json", "a/b/c.json.tmp", "a/b/cxjson"],
        ),
        ("a?[0-3][!x]", ["ab2y"], ["a/2y", "ab4y", "ab2x", "ab2/"]),
        (
            "{2024,2025}/a+b",
            ["2024/a+b", "2025/a+b"],
            ["2026/a+b", "2024/aab", "2024/a+b\n"],
        ),
    ],
)
def test_glob_wildcards_do_not_match_path_separator(spark, pattern, fitting, others):
    actual = evaluate(spark, "string", fitting + others, matches_glob("value", pattern))
    assert actual == dict.fromkeys(fitting, True) | dict.fromkeys(others, False)


@pytest.mark.parametrize(
    ("location", "root", "pattern"),
    [
        ("s3a://bucket/song_data/*/*/*/", "s3a://bucket/song_data", "*/*/*/*"),
        ("./data/log_data/*.json", "./data/log_data", "*.json"),
        ("/data/logs/", "/data/logs", "*"),
        ("/data/one.json", "/data", "one.json"),
        ("*.json", ".", "*.json"),
        ("/*/x.json", "/", "*/x.json"),
    ],
)
def test_splits_location_before_first_wildcard(location, root, pattern):
    assert split_pattern(location) == (root, pattern)


def test_valid_line_requires_single_object_matching_schema(spark):
    # The invalid lines are synthetic.
    cases = {
        "good": [
            ' {"n": 1} ',
            "{}",
            '{"n": null, "x": 1, "other": [1]}',
            '{"error": "a field"}',
        ],
        "blank": ["", " \t"],
        "mistyped": [
            '{"n": "1"}',
            '{"n": 1.0}',
            '{"n": 9223372036854775808}',
            '{"x": "NaN"}',
        ],
        "malformed": [
            "null",
            "[{}]",
            "{}{}",
            "{},{}",
            "{} x",
            "{}]}",
            "{'n': 1}",
            '{"x": NaN}',
        ],
    }
    cases["malformed"] += [
        '{"n":1}],"y":[1',
        '{"n":1}],"closed":true} junk',
        '{}],"values":[{}',
    ]
    expected = {body: verdict for verdict, bodies in cases.items() for body in bodies}
    parsed = parse_lines(
        create_df(spark, "body string", zip(expected)), struct(n=BIGINT, x=DOUBLE)
    )
    assert dict(collect_sorted_rows(parsed.select("body", "verdict"))) == expected
    assert parsed.filter("verdict != 'good' AND record IS NOT NULL").isEmpty()


def test_non_string_values_in_string_fields_keep_raw_json(spark):
    cases = {
        "7": "7",
        "true": "true",
        '{"a":[1]}': '{"a":[1]}',
        '"\\u00fc\\/"': "ü/",
        '""': "",
    }
    raw_literals = [
        "12345678.0",
        "1.50",
        "1e3",
        "-0",
        "0",
        '{"s": 1.0, "b":["},:\\"", 1E2]}',
        "[ ]",
    ]
    cases |= {value: value for value in raw_literals} | {
        '"1.50"': "1.50",
        '"[\\u00fc"': "[ü",
    }
    lines = create_df(
        spark, "value string, body string", [(v, f'{{"s": {v}}}') for v in cases]
    )
    assert (
        dict(
            collect_sorted_rows(
                parse_lines(lines, struct(s=STRING)).select("value", "record.s")
            )
        )
        == cases
    )


def test_preserving_numeric_literal_does_not_affect_other_fields(spark):
    body = ' {"s": 1, "x": {"s": 2}, "\\u0073" :\t2.50 , '
    body += '"t": "a, \\"b\\": {", "u": null, "n": 1.50} '
    schema = struct(s=STRING, t=STRING, u=STRING, n=DOUBLE)
    parsed = parse_lines(create_df(spark, "body string", [(body,)]), schema)
    assert collect_sorted_rows(parsed.select("record.*")) == [
        ("2.50", 'a, "b": {', None, 1.5)
    ]


def test_infers_field_types_from_json_literal_syntax(spark):
    cases = {
        "1": "integer",
        "1" + "0" * 50: "integer",
        "1.0": "fraction",
        "1e30": "fraction",
        '"1"': "string",
        '"{\\"a\\": \\\\"': "string",
        '"' + "\\n" * 50_000 + '"': "string",
        '{"a": "b"}': "object",
        "[]": "array",
        "false": "boolean",
        "null": "null",
    }
    body = concat(lit('{"f": '), "value", lit("}"))
    actual = evaluate(spark, "string", list(cases), infer_field_types(body))
    assert actual == {
        value: [{"field": "f", "kind": json_type}] for value, json_type in cases.items()
    }


def test_field_names_preserve_quotes_and_spaces(spark):
    names = ['a" b', ' "', "", "\\"]
    body = json.dumps(dict.fromkeys(names, 1))
    actual = evaluate(spark, "string", [body], infer_field_types(col("value")))
    assert [entry["field"] for entry in actual[body]] == names
