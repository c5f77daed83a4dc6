"""Tests that the nested data operators work on arbitrary schemas."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratiform.functions.links import LinkCollisionError, link_id
from stratiform.functions.names import quoted
from stratiform.operators.flatten import flatten_structs, unnest
from stratiform.operators.joins import NamedTable, join_null_safe
from stratiform.operators.mapping import apply_mapping, drop_fields
from stratiform.operators.relationalize import (
    join_linked_tables,
    relationalize,
    write_linked_tables,
)
from tests.builders import row_counts, frame

STATION_SCHEMA = """
    key bigint, owner struct<name: string, contact: struct<city: string>>,
    masts array<struct<height: int, sensors: array<struct<kind: string, unit: string>>>>, tags array<string>
"""


@pytest.fixture(scope="module")
def stations():
    rng = random.Random(1)

    def random_array(factory):
        return rng.choice(
            [
                None,
                [],
                [factory()],
                [factory(), None, factory()],
                [factory(), factory()],
            ]
        )

    def make_mast():
        return {
            "height": rng.randrange(3),
            "sensors": random_array(lambda: {"kind": rng.choice("ab"), "unit": "m"}),
        }

    owner = {"name": "Ada", "contact": {"city": "Eastwick"}}
    keys = [*range(-5, 60), 2**62, 2**63 - 1]
    return [
        {
            "key": key,
            "owner": owner,
            "masts": random_array(make_mast),
            "tags": random_array(lambda: "t"),
        }
        for key in keys
    ]


def expected_exploded_rows(stations, fallback=()):
    return Counter(
        (station["key"], (mast or {}).get("height"), (sensor or {}).get("kind"), tag)
        for station in stations
        for mast in station["masts"] or fallback
        for sensor in (mast or {}).get("sensors") or fallback
        for tag in station["tags"] or fallback
    )


@pytest.mark.parametrize("outer", [False, True])
def test_unnest_returns_cross_product_of_arrays(spark, stations, outer):
    paths = ["masts.height", "masts.sensors.kind", "tags"]
    flat_df = unnest(frame(spark, stations, STATION_SCHEMA), paths, ["key"], outer)
    assert row_counts(flat_df, "key", *map(quoted, paths)) == expected_exploded_rows(
        stations, [None] if outer else []
    )


def test_written_linked_tables_join_back_to_exploded_rows(spark, stations, tmp_path):
    tables = relationalize(frame(spark, stations, STATION_SCHEMA), "key")
    assert {
        name: (table.parent, table.frame.columns) for name, table in tables.items()
    } == {
        "root": (None, ["key", "owner.name", "owner.contact.city", "masts", "tags"]),
        "root_masts": (
            "root",
            ["id", "index", "masts.val.height", "masts.val.sensors"],
        ),
        "root_masts.val.sensors": (
            "root_masts",
            ["id", "index", "masts.val.sensors.val.kind", "masts.val.sensors.val.unit"],
        ),
        "root_tags": ("root", ["id", "index", "tags.val"]),
    }
    joined_df = join_linked_tables(write_linked_tables(tables.values(), str(tmp_path)))
    columns = map(
        quoted, ["key", "masts.val.height", "masts.val.sensors.val.kind", "tags.val"]
    )
    assert row_counts(joined_df, *columns) == expected_exploded_rows(stations)


def test_link_ids_are_independent_of_row_order_and_partitioning(spark, stations):
    def count_mast_rows(df):
        return row_counts(relationalize(df, "key")["root_masts"].frame)

    assert count_mast_rows(frame(spark, stations, STATION_SCHEMA)) == count_mast_rows(
        frame(spark, stations[::-1], STATION_SCHEMA).repartition(3)
    )


def test_relationalize_handles_nested_arrays_and_name_collisions(spark):
    rows = [(1, [[7, 8], []], 1, {"b": 2})]
    tables = relationalize(
        frame(
            spark, rows, "key int, grid array<array<int>>, `a.b` int, a struct<b: int>"
        ),
        "key",
    )
    assert tables["root"].frame.columns == ["key", "grid", "a.b", "a.b#2"]
    assert row_counts(tables["root_grid"].frame) == Counter([(1, 0, 256), (1, 1, None)])
    assert row_counts(tables["root_grid.val"].frame) == Counter(
        [(256, 0, 7), (256, 1, 8)]
    )


def test_link_ids_are_unique_beyond_bit_packing_range(spark):
    pairs = [
        (parent, index)
        for parent in (-1, 0, 1, 2**55 - 1, 2**55, 2**56)
        for index in (0, 1, 255, 256, 257)
    ]
    ids_df = frame(spark, pairs, "parent bigint, place int").select(
        link_id(F.col("parent"), F.col("place"))
    )
    assert len(row_counts(ids_df)) == len(pairs)


def test_link_id_hash_collision_raises(spark, tmp_path, monkeypatch):
    documents_df = frame(
        spark, [(2**60, [[1]]), (2**61, [[2]])], "key bigint, grid array<array<int>>"
    )
    write_linked_tables(
        relationalize(documents_df, "key").values(), str(tmp_path / "sound")
    )
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(7).cast("bigint"))
    with pytest.raises(LinkCollisionError, match="root_grid.val"):
        write_linked_tables(
            relationalize(documents_df, "key").values(), str(tmp_path / "colliding")
        )


def test_join_prefixes_left_column_on_name_collision(spark):
    left = NamedTable(
        "a", frame(spark, [(1, 2, "left")], "id int, link int, Note string")
    )
    right = NamedTable(
        "b.c", frame(spark, [(2, "right"), (1, "other")], "id int, note string")
    )
    joined = left.join(right, ["link"], ["id"]).join(
        NamedTable("d", right.frame), ["a.id"], ["id"]
    )
    assert joined.name == "ab.cd"
    assert joined.frame.columns == [
        "a.id",
        "link",
        "a.Note",
        "ab.c.id",
        "ab.c.note",
        "id",
        "note",
    ]
    assert row_counts(joined.frame) == Counter([(1, 2, "left", 2, "right", 1, "other")])


def test_join_without_keys_raises(spark):
    table = NamedTable("a", spark.range(1))
    with pytest.raises(ValueError, match="key columns"):
        table.join(table, [], [])


def test_null_safe_join_matches_null_keys(spark):
    left_df = frame(spark, [(None,), (1,)], "key int")
    right_df = frame(spark, [(None, "x")], "key int, note string")
    assert row_counts(join_null_safe(left_df, right_df, ["key"], "left")) == Counter(
        [(None, "x"), (1, None)]
    )


def test_flatten_structs_names_columns_by_field_path(spark, stations):
    df = frame(spark, stations, STATION_SCHEMA)
    assert flatten_structs(df).columns == [
        "key",
        "owner.name",
        "owner.contact.city",
        "masts",
        "tags",
    ]
    flat_df = flatten_structs(df, "_", first_elements=True)
    assert flat_df.columns[3:] == [
        "masts_height",
        "masts_sensors_kind",
        "masts_sensors_unit",
        "tags",
    ]


def test_drop_fields_removes_fields_at_any_depth(spark):
    masts = [None, {"height": 2, "sensors": [{"kind": "a", "unit": "m"}]}]
    df = frame(spark, [{"key": 1, "masts": masts}], STATION_SCHEMA).withColumn(
        "x.y", F.lit(1)
    )
    pruned_df = drop_fields(
        df, ["owner", "x.y", "masts.sensors.unit", "masts.unknown", "unknown.field"]
    )
    expected = {
        "key": 1,
        "masts": [None, {"height": 2, "sensors": [{"kind": "a"}]}],
        "tags": None,
    }
    assert pruned_df.first().asDict(recursive=True) == expected


def test_drop_fields_removes_structs_left_empty(spark):
    pruned_df = drop_fields(
        frame(spark, [], STATION_SCHEMA),
        ["owner.contact.city", "masts.sensors.kind", "masts.sensors.unit"],
    )
    assert dict(pruned_df.dtypes)["owner"] == "struct<name:string>"
    assert dict(pruned_df.dtypes)["masts"] == "array<struct<height:int>>"
    assert drop_fields(pruned_df, ["masts.height"]).columns == ["key", "owner", "tags"]


def test_apply_mapping_selects_renames_and_casts(spark):
    schema = (
        "big bigint, `a.b` string, ratio double, items array<struct<price: string>>"
    )
    df = frame(
        spark,
        [
            (2**40, "2.9", 7.9, [{"price": "1.5"}, {"price": "9"}]),
            (5, "x", float("nan"), []),
        ],
        schema,
    )
    mapping = [
        ("items.price", "price", "DOUBLE"),
        ("big", "small", "int"),
        ("a.b", "whole", "long"),
        ("ratio", "ratio", "int"),
        ("items.Price", "other_case", "int"),
        ("items", "no_scalar", "string"),
    ]
    mapped_df = apply_mapping(df, mapping)
    assert mapped_df.columns == [target for _, target, _ in mapping]
    assert row_counts(mapped_df) == Counter(
        [(1.5, None, 2, 7, None, None), (None, 5, None, None, None, None)]
    )
