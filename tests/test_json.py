"""Tests for JSON parsing, schema inference and profiling. All bodies, including the corrupted ones, are synthetic."""

import json
from collections import Counter

import pytest

from stratiform.analytics.drift import profile_fields, extract_rescued_fields
from stratiform.functions.json_text import is_json_object, with_parsed_json
from stratiform.operators.relationalize import write_linked_tables
from stratiform.operators.shapes import with_shape
from stratiform.plans.ingest import decode_landed
from stratiform.plans.linked_tables import summarize_columns, relationalize_json
from stratiform.session import literal_names
from tests.builders import NOON, row_counts, frame

VALID_JSON_OBJECTS = [
    "{}",
    ' \n{"a": 1}\r\n',
    '{"a": "]},{\\"", "b": [{}]}',
    '{"a": 1, "a": 2}',
    '{"fault": 1, "closed": 0}',
]
INVALID_JSON_OBJECTS = [
    *(None, "", "null", "7", '"{}"', "[]", '[{"a": 1}]', "<html></html>"),
    *(
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1}, {"a": 2}',
        '{"a": 1}]',
    ),
    *(
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\n"}',
        '{"a": "\\x"}',
    ),
]


def bodies(spark, texts):
    rows = [(response_id, NOON, text) for response_id, text in enumerate(texts)]
    return frame(
        spark, rows, "response_id bigint, received_at timestamp_ntz, content string"
    )


def test_parses_only_a_single_well_formed_object(spark):
    parsed_df = with_parsed_json(
        bodies(spark, VALID_JSON_OBJECTS + INVALID_JSON_OBJECTS), "content", "value"
    )
    result_df = parsed_df.select(
        "content", is_json_object("content"), parsed_df["value"].isNotNull()
    )
    assert row_counts(result_df) == Counter(
        (text, text in VALID_JSON_OBJECTS, text in VALID_JSON_OBJECTS)
        for text in VALID_JSON_OBJECTS + INVALID_JSON_OBJECTS
    )


def test_type_mismatch_becomes_null_without_affecting_sibling_fields(spark):
    malformed_condition = {
        "temp_C": {"value": 1},
        "humidity": 60,
        "Pressure": "1000",
        "weatherDesc": "Sunny",
        "uvIndex": "4",
    }
    text = json.dumps(
        {
            "current_condition": [malformed_condition, 5],
            "nearest_area": {"latitude": "1"},
            "request": [],
        }
    )
    row = decode_landed(bodies(spark, [text])).first()
    first, second = row.current_condition
    assert {name: value for name, value in first.asDict().items() if value} == {
        "humidity": "60",
        "uvIndex": "4",
    }
    assert (row.readable, second, row.nearest_area, row.request, row.weather) == (
        True,
        None,
        None,
        [],
        None,
    )


def test_bodies_with_same_paths_have_same_shape(spark):
    texts = [
        '{"a": [1, 2], "b": "x"}',
        '{"b": "y",\n "a": [3.5, 4]}',
        '{"a": [1], "b": "x"}',
    ]
    rows = sorted(with_shape(bodies(spark, texts), "content").collect())
    assert rows[0].shape == rows[1].shape != rows[2].shape
    assert rows[0].paths == [
        ("a", "array", 1),
        ("a[]", "number", 2),
        ("b", "string", 1),
    ]


def test_profile_handles_deep_nesting_and_deduplicates_responses(spark):
    responses_df = bodies(
        spark, ['{"a":' * 60 + "1" + "}" * 60, '{"a": null}', *INVALID_JSON_OBJECTS]
    )
    actual = row_counts(
        profile_fields(responses_df.union(responses_df)),
        "field_path",
        "kind",
        "documents",
        "conflicting",
    )
    assert len(actual) == 61
    assert {
        (".".join("a" * 60), "number", 1, False),
        ("a", "null", 1, False),
        ("a", "object", 1, False),
    } <= set(actual)


def test_undeclared_fields_are_rescued_with_full_value(spark):
    text = json.dumps(
        {
            "Request": None,
            "weather": [
                None,
                {"hourly": [{}, {"gust": {"max": [1]}, "time": {"h": 1}}]},
            ],
        }
    )
    assert row_counts(
        extract_rescued_fields(bodies(spark, [text])),
        "field_path",
        "kind",
        "value_json",
    ) == Counter(
        [
            ("Request", "null", "null"),
            ("weather[1].hourly[1].gust", "object", '{"max":[1]}'),
        ]
    )


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (["{}", "cut off"], []),
        (
            [
                '{"uv": "", "UV": {"a": 1}, "l": [[1, null], []], "e": {}}',
                '{"uv": [2], "UV": null, "l": null}',
                "{}",
            ],
            [
                ("root", "uv", 3, 2),
                ("root", "UV.a", 3, 1),
                ("root", "l", 3, 1),
                ("root_l", "l.val", 2, 1),
                ("root_l.val", "l.val.val", 2, 1),
            ],
        ),
    ],
)
def test_relationalizes_and_writes_json_with_unknown_schema(
    spark, tmp_path, texts, expected
):
    tables = relationalize_json(bodies(spark, texts), "response_id", "content")
    with literal_names(spark):
        assert row_counts(
            summarize_columns(write_linked_tables(tables.values(), str(tmp_path)))
        ) == Counter(expected)


def test_parsing_and_profiling_agree_at_nesting_depth_limit(spark):
    texts = [
        '{"top": 1, "a":' + "[" * depth + "]" * depth + "}" for depth in (994, 997, 998)
    ]
    responses_df = bodies(
        spark, [*texts, '{"top": 1, "b":' + '{"b":' * 994 + "1" + "}" * 995]
    )
    parsed_df = with_parsed_json(responses_df, "content", "value").orderBy(
        "response_id"
    )
    validity_df = parsed_df.select(
        is_json_object("content"), parsed_df["value"].isNotNull()
    )
    assert list(map(tuple, validity_df.collect())) == [
        (True, True),
        (True, True),
        (False, False),
        (True, True),
    ]
    document_counts = dict(
        profile_fields(responses_df).select("field_path", "documents").collect()
    )
    assert (
        document_counts["top"],
        document_counts["a" + "[]" * 996],
        document_counts[".".join("b" * 995)],
    ) == (3, 1, 1)
