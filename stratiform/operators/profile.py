"""Profile nested data and detect fields that are missing from its declared schema."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from stratiform.functions.names import column
from stratiform.operators.flatten import LeafField


def _iter_nested_fields(parent: LeafField) -> Iterator[tuple[LeafField, Column]]:
    """Yield each field nested under ``parent`` with its enclosing struct, without descending into arrays."""
    if isinstance(parent.type, StructType):
        for field in parent.type:
            child = LeafField(
                f"{parent.name}.{field.name}", parent.value[field.name], field.dataType
            )
            yield child, parent.value
            yield from _iter_nested_fields(child)


def _profile_level(df: DataFrame, roots: list[LeafField]) -> Iterator[DataFrame]:
    """Yield one aggregate for the fields at this nesting level, then explode and profile each array among them."""
    fields = [
        entry
        for root in roots
        for entry in [(root, F.lit(1)), *_iter_nested_fields(root)]
    ]
    field_stats = []
    for (path, value, data_type), parent in fields:
        is_empty = F.lit(False)
        if isinstance(data_type, ArrayType):
            is_empty = F.size(value) == 0
        elif isinstance(data_type, StringType):
            is_empty = value == ""
        field_stats.append(
            F.struct(
                F.lit(path).alias("field_path"),
                F.lit(
                    data_type.simpleString().partition("<")[0].removesuffix("_ntz")
                ).alias("data_type"),
                F.count(parent).alias("slots"),
                (F.count(parent) - F.count(value)).alias("null_count"),
                F.count_if(is_empty).alias("empty_count"),
            )
        )
    yield df.agg(F.array(*field_stats).alias("paths")).select(F.inline("paths"))

    for (path, value, data_type), _ in fields:
        if isinstance(data_type, ArrayType):
            exploded_df = df.select(F.explode(value).alias("element"))
            yield from _profile_level(
                exploded_df,
                [LeafField(f"{path}[]", F.col("element"), data_type.elementType)],
            )


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row of completeness statistics per column, nested field and array element in the schema.

    ``slots`` counts the rows, non-null parent structs or array elements in which the path can have a value.
    Of those, ``null_count`` counts the nulls and ``empty_count`` the empty arrays or empty strings.
    """
    columns = [
        LeafField(field.name, column(field.name), field.dataType) for field in df.schema
    ]
    return reduce(DataFrame.union, _profile_level(df, columns))


def _to_variant_schema(data_type: DataType) -> str:
    """Return the ``schema_of_variant`` string for a value that matches ``data_type`` exactly."""
    if isinstance(data_type, ArrayType):
        return f"ARRAY<{_to_variant_schema(data_type.elementType)}>"
    if isinstance(data_type, StructType):
        fields = [
            f"{name}: {_to_variant_schema(data_type[name].dataType)}"
            for name in sorted(data_type.fieldNames())
        ]
        return f"OBJECT<{', '.join(fields)}>"
    return data_type.simpleString().upper()


def find_undeclared_fields(
    value: Column, schema: DataType, path: Column | None = None
) -> Column:
    """Return the fields of a variant that are not in ``schema``, as an array of ``(field_path, value_json)``.

    Paths include array indices, as in ``current_condition[0].air``. An undeclared field is reported once with
    its full value; its nested fields are not listed separately.
    """
    empty_array = F.array().cast("array<struct<field_path:string,value_json:string>>")

    def find_in_element(element: Column, index: Column) -> Column:
        return find_undeclared_fields(
            element, schema.elementType, F.concat(path, F.lit("["), index, F.lit("]"))
        )

    def find_in_entry(entry: Column) -> Column:
        name, field_value = entry["key"], entry["value"]
        field_path = name if path is None else F.concat(path, F.lit("."), name)
        rescued_field = F.struct(
            field_path.alias("field_path"), F.to_json(field_value).alias("value_json")
        )
        result = F.when(~name.isin(schema.fieldNames()), F.array(rescued_field))
        for field in schema:
            if isinstance(field.dataType, ArrayType | StructType):
                result = result.when(
                    name == field.name,
                    find_undeclared_fields(field_value, field.dataType, field_path),
                )
        return result.otherwise(empty_array)

    if isinstance(schema, ArrayType):
        # Unpacking a variant array copies all of it, so skip arrays without schema drift (most documents).
        drifted_value = F.when(
            F.schema_of_variant(value) != _to_variant_schema(schema), value
        )
        nested_results = F.transform(
            drifted_value.try_cast("array<variant>"), find_in_element
        )
    elif isinstance(schema, StructType):
        nested_results = F.transform(
            F.map_entries(value.try_cast("map<string,variant>")), find_in_entry
        )
    else:
        return empty_array
    return F.coalesce(F.flatten(nested_results), empty_array)
