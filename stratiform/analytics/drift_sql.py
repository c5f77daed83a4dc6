"""DuckDB reference queries for the schema drift and profiling reports."""

from collections.abc import Iterator

from pyspark.sql.types import ArrayType, DataType, StructType

from stratiform.plans.documents_sql import JSON_VALUES
from stratiform.schemas import DOCUMENT, RAW_DOCUMENT


def _iter_field_paths(
    path: str, data_type: DataType, subquery: str
) -> Iterator[tuple[str, str, str]]:
    """Yield ``path`` and its descendants, each with its type and a subquery with one ``value`` per occurrence."""
    yield path, data_type.typeName().replace("long", "bigint").removesuffix(
        "_ntz"
    ), subquery
    if isinstance(data_type, ArrayType):
        yield from _iter_field_paths(
            f"{path}[]",
            data_type.elementType,
            f"(SELECT unnest(value) AS value FROM {subquery})",
        )
    elif isinstance(data_type, StructType):
        for field in data_type:
            field_query = f"(SELECT up.value.{field.name} AS value FROM {subquery} AS up WHERE up.value IS NOT NULL)"
            yield from _iter_field_paths(
                f"{path}.{field.name}", field.dataType, field_query
            )


def _list_field_paths(schema: StructType) -> list[tuple[str, str, str]]:
    return [
        entry
        for field in schema
        for entry in _iter_field_paths(
            field.name,
            field.dataType,
            f"(SELECT {field.name} AS value FROM raw_documents)",
        )
    ]


DESCRIBE_RAW_SCHEMA = " UNION ALL ".join(f"""
    SELECT '{path}' AS field_path, '{type_name}' AS data_type, count(*) AS slots, count(*) - count(value) AS null_count,
           count(*) FILTER ({"len(value) = 0" if type_name in ("array", "string") else "false"}) AS empty_count
    FROM {subquery}""" for path, type_name, subquery in _list_field_paths(RAW_DOCUMENT))

JSON_FIELD_PROFILE = f"""
SELECT *, count(*) FILTER (kind <> 'null') OVER (PARTITION BY field_path) > 1 AS conflicting
FROM (
    SELECT path AS field_path, kind, count(*) AS occurrences, count(DISTINCT response_id) AS documents,
           min(received_at) AS first_seen
    FROM {JSON_VALUES} GROUP BY ALL)
"""

_DECLARED_STRUCT_PATHS = (
    "",
    *(
        path
        for path, type_name, _ in _list_field_paths(DOCUMENT)
        if type_name == "struct"
    ),
)

RESCUE_UNKNOWN_FIELDS = rf"""
SELECT response_id, place AS field_path, kind, value::VARCHAR AS value_json
FROM {JSON_VALUES}
WHERE NOT ends_with(path, '[]')
  AND path NOT IN {tuple(path for path, _, _ in _list_field_paths(DOCUMENT))}
  AND regexp_replace(path, '\.?[^.]*$', '') IN {_DECLARED_STRUCT_PATHS}
"""
