"""Tests that numbers, dates and times parse exactly and malformed input yields null. Malformed inputs are synthetic."""

import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratiform.functions import clock, parsing
from tests.builders import frame
from tests.odd_rows import DST_GAP_TIME

NON_NUMERIC_INPUTS = [
    None,
    "",
    " ",
    "N/A",
    "--",
    "12,5",
    "NaN",
    "Infinity",
    "1f",
    "0x1F",
    "1e",
    ".",
    "+",
    "1 2",
    "\t1",
    "1\n",
]

DECIMAL_PATTERN = r" ?[+-]?([0-9]{1,20}(\.[0-9]{0,8})?|\.[0-9]{1,8})([eE][+-]?[0-9])? ?"


def evaluate(spark, func, inputs, type_name="string"):
    df = frame(spark, [(value,) for value in inputs], f"value {type_name}")
    return dict(df.select("value", func(F.col("value"))).collect())


@pytest.mark.parametrize(
    ("type_name", "expected"),
    [
        (
            "int",
            {
                " 12 ": 12,
                "+7": 7,
                "007": 7,
                "30.6": 30,
                "-3.9": -3,
                "-.5": 0,
                "5.": 5,
                "2.5E1": 25,
                "1e-400": 0,
            },
        ),
        (
            "int",
            {
                "2147483647.9": 2**31 - 1,
                "-2147483648": -(2**31),
                "2147483648": None,
                "1e999999999": None,
            },
        ),
        ("int", {"2." + "9" * 30: 2, "." + "9" * 30: 0, "١٢": None}),
        (
            "bigint",
            {
                "9223372036854775807": 2**63 - 1,
                "9223372036854775808": None,
                "9.007199254740993e15": 2**53 + 1,
            },
        ),
        ("float", {" 0.5": 0.5, "-2.5e1": -25.0, "1e39": None}),
        ("double", {"1e39": 1e39, "1e309": None}),
        (
            "date",
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2024-3-1": None,
                "2024-03-01 ": None,
            },
        ),
        (
            "timestamp_12h",
            {
                "2024-03-02 12:05 AM": datetime(2024, 3, 2, 0, 5),
                "2024-03-02 12:05 pm": datetime(2024, 3, 2, 12, 5),
                "2024-03-02 3:15 Pm": datetime(2024, 3, 2, 15, 15),
                "2024-03-10 02:30 AM": DST_GAP_TIME,
                "2024-03-02 13:15 PM": None,
                "2024-03-02 00:15 AM": None,
                "2024-03-02 01:60 AM": None,
                "2024-02-30 01:00 AM": None,
                "2024-03-02 15:15": None,
            },
        ),
    ],
)
def test_parse_as_converts_strings_to_target_type(spark, type_name, expected):
    expected = {**dict.fromkeys(NON_NUMERIC_INPUTS), **expected}
    assert (
        evaluate(spark, lambda col: parsing.parse_as(col, type_name), expected)
        == expected
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.from_regex(DECIMAL_PATTERN, fullmatch=True)
        | st.text("019.e+- ", max_size=4),
        min_size=25,
    )
)
def test_parse_integer_matches_exact_decimal_arithmetic(spark, texts):
    def parse_with_fraction_flag(col):
        return F.struct(
            parsing.parse_integer(col, "bigint"),
            parsing.is_number(col) & parsing.has_fraction(col),
        )

    for text, (parsed, has_fraction) in evaluate(
        spark, parse_with_fraction_flag, texts
    ).items():
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text):
            exact = Decimal(text)
            assert parsed == (int(exact) if -(2**63) <= int(exact) < 2**63 else None)
            assert has_fraction == (exact != int(exact))
        else:
            assert parsed is None


def test_parse_slot_time_accepts_only_valid_times_of_day(spark):
    expected = {
        "0": timedelta(0),
        "930": timedelta(hours=9.5),
        "2400": None,
        "960": None,
        "-100": None,
        "00000": None,
    }
    assert evaluate(spark, parsing.parse_slot_time, expected) == expected


def test_parse_event_time_returns_null_for_invalid_timestamps(spark):
    invalid_inputs = [
        "2024-02-30T00:00:00Z",
        "2024-03-10T24:00:00Z",
        "2024-03-10T02:30:60Z",
        "2024-03-10 02:30:00",
    ]
    expected = {"2024-03-10T02:30:00Z": DST_GAP_TIME, **dict.fromkeys(invalid_inputs)}
    assert evaluate(spark, parsing.parse_event_time, expected) == expected


def test_hour_truncation_ignores_session_time_zone(spark):
    def format_hour_start(timestamp):
        return clock.format_event_time(clock.hour_start(clock.hour_number(timestamp)))

    expected = {
        DST_GAP_TIME: "2024-03-10T02:00:00Z",
        datetime(1969, 12, 31, 23, 59): "1969-12-31T23:00:00Z",
    }
    assert evaluate(spark, format_hour_start, expected, "timestamp_ntz") == expected
