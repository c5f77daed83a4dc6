"""Compare the result of a query with that of its SQL in DuckDB, whatever the order of the rows."""

from __future__ import annotations

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "feeds",
    "fetch_responses",
    "raw_documents",
    "curated_history",
    "landing_objects",
    "catalog_partitions",
    "catalog_columns",
)

# These columns hold JSON, whose spacing, escapes and key order mean nothing.
JSON_COLUMNS = ("body", "value_json")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """The result of ``sql`` over the tables of a data folder."""
    with duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": ""}
    ) as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics leave NaN out, so DuckDB would take a range check on them as always true.
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{files}', can_have_nan = true)"
            )
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = []
    for name in table.column_names:
        values = table[name].to_pylist()
        if name in JSON_COLUMNS:
            values = [
                json.dumps(json.loads(text, parse_int=float), sort_keys=True)
                for text in values
            ]
        columns.append(values)
    exact_first = sorted(
        range(len(columns)),
        key=lambda index: pa.types.is_float64(table.schema[index].type),
    )
    return sorted(
        zip(*columns), key=lambda row: [repr(row[index]) for index in exact_first]
    )


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return (
            math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(found)
            and math.isnan(expected)
        )
    return found == expected


def assert_same_rows(found: pa.Table, expected: pa.Table) -> None:
    """Both tables have the same columns, of the same types, and the same rows as often."""
    assert found.column_names == expected.column_names, (
        found.column_names,
        expected.column_names,
    )
    assert found.schema.types == expected.schema.types, (
        found.schema.types,
        expected.schema.types,
    )
    assert found.num_rows == expected.num_rows, (found.num_rows, expected.num_rows)
    for row, wanted in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert all(map(_values_match, row, wanted)), (row, wanted)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """``result`` is what ``sql`` gives over the tables of ``data_dir``, which is at least one row."""
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(result.toArrow(), expected)
