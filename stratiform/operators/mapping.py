"""Select, rename, cast and drop fields by path."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    MapType,
    StringType,
    StructType,
)

from stratiform.functions.names import column, quoted
from stratiform.functions.parsing import INTEGER_TYPES, REAL_TYPES, parse_as

# The JVM does not JIT-compile methods over 8,000 bytes; generated code for a dozen parsed numbers hits that limit.
_NUMERIC_FIELDS_PER_METHOD = 6


class FieldMapping(NamedTuple):
    """A mapping from the field at ``source`` to a ``target`` column of the Spark SQL type ``type``."""

    source: str
    target: str
    type: str


def _resolve_path(schema: StructType, path: str) -> tuple[Column, DataType] | None:
    """Return the scalar at ``path`` and its type, or ``None``. Arrays resolve to their first element."""
    value, data_type = None, schema
    for segment in [path] if path in schema.fieldNames() else path.split("."):
        if (
            not isinstance(data_type, StructType)
            or segment not in data_type.fieldNames()
        ):
            return None
        value = column(segment) if value is None else value[segment]
        data_type = data_type[segment].dataType
        while isinstance(data_type, ArrayType):
            value = F.get(value, 0)
            data_type = data_type.elementType
    return None if isinstance(data_type, StructType | MapType) else (value, data_type)


def extract_typed_field(schema: StructType, source_path: str, type_name: str) -> Column:
    """Return the field at ``source_path`` as ``type_name``, or null if it is missing or cannot be converted."""
    value, data_type = _resolve_path(schema, source_path) or (
        F.lit(None).cast("string"),
        StringType(),
    )
    if isinstance(data_type, StringType):
        return parse_as(value, type_name)
    if isinstance(data_type, FractionalType) or type_name == "timestamp_12h":
        return parse_as(value.cast("string"), type_name)
    return (
        value
        if data_type.simpleString() == type_name
        else value.cast("string").try_cast(type_name)
    )


def build_mapped_columns(
    schema: StructType, mapping: Iterable[tuple[str, str, str]]
) -> list[Column]:
    """Build the column expressions that apply ``mapping`` to a DataFrame with the given schema."""
    fields = [
        FieldMapping(source, target, type_name.lower())
        for source, target, type_name in mapping
    ]
    numeric_fields = [
        field for field in fields if field.type in INTEGER_TYPES + REAL_TYPES
    ]
    columns = []
    for field in fields:
        value = extract_typed_field(schema, field.source, field.type)
        if field in numeric_fields[_NUMERIC_FIELDS_PER_METHOD:]:
            # Repeat the expression so that subexpression elimination evaluates it once, in a separate method.
            value = F.greatest(value, value)
        columns.append(value.alias(field.target))
    return columns


def apply_mapping(df: DataFrame, mapping: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Select exactly the columns listed in ``mapping``, in order, with one output row per input row.

    A source is matched first as a literal column name, including any dots, and then as a dotted path that
    takes the first element of each array. Names must match exactly. Missing fields and invalid values become null.
    """
    return df.select(*build_mapped_columns(df.schema, mapping))


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same data, blocking predicate pushdown so that filters do not recompute expensive columns.

    Catalyst pushes a filter down by copying the expressions it references, so a string that is parsed and then
    filtered would be parsed up to three times. Filters cannot be pushed through a single-element ``inline``.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def _is_empty_after_drop(data_type: DataType, segments: Sequence[str]) -> bool:
    """Return whether dropping the field at the path ``segments`` would leave ``data_type`` empty."""
    if not segments:
        return True
    if isinstance(data_type, ArrayType):
        return _is_empty_after_drop(data_type.elementType, segments)
    is_only_field = isinstance(data_type, StructType) and data_type.fieldNames() == [
        segments[0]
    ]
    return is_only_field and _is_empty_after_drop(data_type[0].dataType, segments[1:])


def _drop_nested_field(
    value: Column, data_type: DataType, segments: Sequence[str]
) -> Column:
    if isinstance(data_type, ArrayType):
        return F.transform(
            value,
            lambda element: _drop_nested_field(
                element, data_type.elementType, segments
            ),
        )
    head, *rest = segments
    if not isinstance(data_type, StructType) or head not in data_type.fieldNames():
        return value
    if _is_empty_after_drop(data_type[head].dataType, rest):
        return value.dropFields(quoted(head))
    return value.withField(
        quoted(head), _drop_nested_field(value[head], data_type[head].dataType, rest)
    )


def drop_fields(df: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Drop columns, or fields nested at any depth in structs and arrays. Unknown paths are ignored.

    Dropping the last field of a struct, or of an array of structs, also drops that struct or array.
    """
    for path in paths:
        head, *rest = [path] if path in df.columns else path.split(".")
        if head not in df.columns:
            continue
        data_type = df.schema[head].dataType
        if _is_empty_after_drop(data_type, rest):
            df = df.drop(head)
        else:
            df = df.withColumn(head, _drop_nested_field(column(head), data_type, rest))
    return df
