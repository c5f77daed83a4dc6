"""Compare the JSON jobs with pure-Python reference implementations on randomly mutated synthetic documents."""

import json
import random
from collections import Counter

import pytest

from stratiform.analytics.drift import profile_fields, extract_rescued_fields
from stratiform.plans.ingest import decode_landed
from stratiform.plans.ledger import ingest_and_reconcile
from stratiform.schemas import DOCUMENT, TEXT
from tests.builders import (
    area,
    at,
    row_counts,
    condition,
    documents,
    make_document_arrays,
    make_response,
    responses,
)

MUTATION_VALUES = (
    None,
    7,
    -2.5,
    10**19,
    True,
    "",
    "x",
    [],
    {},
    [None, 1],
    [[]],
    {"value": 3},
    [{"value": "y"}, "z"],
)

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


def places(value, path="", depth=1):
    """Recursively yield ``(container, key, path, depth)`` for every node nested in a parsed JSON value."""
    for key in (
        list(value)
        if isinstance(value, dict)
        else range(len(value)) if isinstance(value, list) else ()
    ):
        child_path = (
            f"{path}.{key}".lstrip(".") if isinstance(value, dict) else f"{path}[]"
        )
        yield value, key, child_path, depth
        yield from places(value[key], child_path, depth + 1)


@pytest.fixture(scope="module", params=[1, 3, 5], ids="from depth {}".format)
def texts(request):
    """Return JSON documents mutated at or below the parametrized depth.

    A type conflict hides all nested fields from schema inference, so deep mutations are also tested without
    shallow ones.
    """
    rng = random.Random(request.param)
    mutated_texts = []
    for _ in range(150):
        document = make_document_arrays(
            current_condition=[condition(), condition(at(1))],
            nearest_area=[area(), area("Westwick")],
        )
        candidate_nodes = [
            node for node in places(document) if node[3] >= request.param
        ]
        for container, key, *_ in rng.sample(candidate_nodes, 4):
            swap_key_case = isinstance(key, str) and rng.random() < 0.2
            container[key.swapcase() if swap_key_case else key] = rng.choice(
                MUTATION_VALUES
            )
        mutated_texts.append(json.dumps(document, indent=rng.choice([None, 1])))
    return mutated_texts


@pytest.fixture(scope="module")
def log(spark, texts):
    return responses(
        spark,
        *[
            make_response(response_id, text, at(response_id / 60))
            for response_id, text in enumerate(texts)
        ],
    )


def conform_to_schema(value, schema):
    if schema == TEXT:
        return (
            None
            if value is None or isinstance(value, dict | list)
            else json.dumps(value).strip('"')
        )
    if schema.typeName() == "array":
        return (
            [conform_to_schema(element, schema.elementType) for element in value]
            if isinstance(value, list)
            else None
        )
    if isinstance(value, dict):
        return {
            field.name: conform_to_schema(value.get(field.name), field.dataType)
            for field in schema
        }
    return None


def iter_merged_leaves(values, path=""):
    values = [value for value in values if value is not None]
    json_types = {JSON_TYPE_NAMES[type(value)] for value in values}
    if json_types == {"object"}:
        for name in {name for value in values for name in value}:
            yield from iter_merged_leaves(
                [value.get(name) for value in values], f"{path}.{name}".lstrip(".")
            )
    elif json_types == {"array"}:
        yield from iter_merged_leaves(
            [element for value in values for element in value], f"{path}[]"
        )
    elif json_types == {"number"}:
        yield path, (
            "bigint"
            if all(isinstance(value, int) and value < 2**63 for value in values)
            else "double"
        )
    else:
        yield path, "boolean" if json_types == {"boolean"} else "string"


def iter_undeclared_fields(value, schema, path=""):
    if schema.typeName() == "array" and isinstance(value, list):
        for index, element in enumerate(value):
            yield from iter_undeclared_fields(
                element, schema.elementType, f"{path}[{index}]"
            )
    elif schema.typeName() == "struct" and isinstance(value, dict):
        for name, child in value.items():
            if name in schema.fieldNames():
                yield from iter_undeclared_fields(
                    child, schema[name].dataType, f"{path}.{name}"
                )
            else:
                yield f"{path}.{name}".lstrip("."), json.dumps(
                    child, separators=(",", ":")
                )


def test_decoding_with_declared_schema_matches_reference(log, texts):
    decoded_df = (
        decode_landed(log).orderBy("response_id").select(*DOCUMENT.fieldNames())
    )
    assert decoded_df.toArrow().to_pylist() == [
        conform_to_schema(json.loads(text), DOCUMENT) for text in texts
    ]


def test_field_profile_matches_reference(log, texts):
    expected = Counter(
        (path, JSON_TYPE_NAMES.get(type(container[key]), "null"))
        for text in texts
        for container, key, path, _ in places(json.loads(text))
    )
    assert {
        (row.field_path, row.kind): row.occurrences
        for row in profile_fields(log).collect()
    } == expected


def test_rescued_fields_match_reference(log, texts):
    expected = Counter(
        (response_id, *field)
        for response_id, text in enumerate(texts)
        for field in iter_undeclared_fields(json.loads(text), DOCUMENT)
    )
    assert (
        row_counts(
            extract_rescued_fields(log), "response_id", "field_path", "value_json"
        )
        == expected
    )
