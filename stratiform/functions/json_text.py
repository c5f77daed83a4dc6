"""Parse JSON strings inside the JVM. A body is valid only if it is exactly one JSON object.

Spark's parsers stop after the first value and ignore the rest, and ``from_json`` accepts non-standard JSON by
default. Each body is therefore parsed strictly inside a wrapper array, whose end is reached only if the object has
no trailing content. The expressions are SQL strings because they are used in the raw table's view definition.

Spark's JSON parser allows 1,000 levels of nesting, and the wrapper uses two. A body nested more than 998 levels deep
is therefore treated as malformed and quarantined like any other malformed body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from stratiform.functions.names import column, quoted, sql_string_literal
from stratiform.session import literal_names

# Matches a JSON string and captures its content.
JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"


def _strict_struct_sql(json_col: str, schema: StructType) -> str:
    """Build SQL that parses ``json_col`` as a struct; null unless it is valid and fully conforms to ``schema``."""
    wrapped_json = (
        f"""concat('{{"bodies":[', {quoted(json_col)}, '],"closed":true}}')"""
    )
    wrapper_schema = sql_string_literal(
        f"bodies ARRAY<STRUCT<{schema.toDDL()}>>, closed BOOLEAN, fault STRING"
    )
    return (
        f"get(filter(array(from_json({wrapped_json}, {wrapper_schema}, {_STRICT_JSON_OPTIONS})), "
        "parsed -> parsed.fault IS NULL AND parsed.closed AND size(parsed.bodies) = 1), 0).bodies[0]"
    )


def is_json_object(json_col: str) -> Column:
    """Check whether ``json_col`` holds exactly one valid JSON object; false for null."""
    return F.expr(_strict_struct_sql(json_col, StructType())).isNotNull()


def json_variant_sql(json_col: str) -> str:
    """Build SQL that parses ``json_col`` as a variant; null if it is malformed."""
    quoted_col = quoted(json_col)
    return (
        f"CASE WHEN {quoted_col} RLIKE r'\\A\\s*\\{{' "
        f"AND get_json_object(concat('[[', {quoted_col}, ',\"end of body\"]]'), '$[0][1]') = 'end of body' "
        f"THEN try_parse_json({quoted_col}) END"
    )


def json_struct_sql(json_col: str, schema: StructType) -> str:
    """Build SQL that parses ``json_col`` as a struct of type ``schema``; null if it is malformed.

    Field names must match exactly. One type mismatch can make ``from_json`` drop sibling fields too, so such
    bodies fall back to variant parsing, which is five times slower but nulls only the mismatched value.
    """
    variant_fallback = (
        f"try_cast({json_variant_sql(json_col)} AS STRUCT<{schema.toDDL()}>)"
    )
    return f"coalesce({_strict_struct_sql(json_col, schema)}, {variant_fallback})"


def _with_variant_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_variant_leaves(field.dataType))
                for field in data_type
            ]
        )
    return (
        ArrayType(_with_variant_leaves(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else VariantType()
    )


def cast_variant(value: Column, target_type: DataType) -> Column:
    """Cast a variant to a type made of arrays, structs and strings. Values of a mismatched JSON type become null."""

    def cast_leaves(node: Column, node_type: DataType) -> Column:
        if isinstance(node_type, ArrayType):
            return F.transform(
                node, lambda element: cast_leaves(element, node_type.elementType)
            )
        if isinstance(node_type, StructType):
            fields = [
                cast_leaves(node[field.name], field.dataType).alias(field.name)
                for field in node_type
            ]
            return F.when(node.isNotNull(), F.struct(*fields))
        return F.when(
            ~F.schema_of_variant(node).rlike("^(OBJECT|ARRAY)"),
            node.try_cast(node_type),
        )

    # Bind the cast to a lambda variable so that it is evaluated once rather than once per field.
    return F.transform(
        F.array(value.try_cast(_with_variant_leaves(target_type))),
        lambda x: cast_leaves(x, target_type),
    )[0]


def _parse_declared_schema(json_col: str, schema: StructType) -> Column:
    """Parse ``json_col`` with a schema whose leaf fields are all strings.

    ``from_json`` returns an array or object in a string field as raw JSON, indistinguishable from a string like
    ``[12]``. Its result is therefore used only if no string starts with a bracket or brace. Other bodies fall back to
    a variant, which preserves JSON types. Numbers are quoted first because a variant would round them.
    """
    strict_parsed = F.array(F.expr(_strict_struct_sql(json_col, schema)))
    unambiguous = F.get(
        F.filter(strict_parsed, lambda body: ~F.to_json(body).rlike(r'"[\[{]')), 0
    )
    quoted_json = F.regexp_replace(
        column(json_col), rf"{JSON_STRING_PATTERN}|(-?\d[-+.\deE]*)", '"$1$2"'
    )
    return F.coalesce(
        unambiguous,
        F.when(
            is_json_object(json_col),
            cast_variant(F.try_parse_json(quoted_json), schema),
        ),
    )


def _with_parsed_once(df: DataFrame, output_col: str, parsed: Column) -> DataFrame:
    """Add ``parsed`` via a one-element ``explode``, so Catalyst cannot inline it and parse a body repeatedly."""
    return df.withColumn(output_col, F.explode(F.array(parsed)))


def with_declared_json(
    df: DataFrame, json_col: str, output_col: str, schema: StructType
) -> DataFrame:
    """Parse ``json_col`` into ``output_col`` with a schema of arrays, structs and strings; null if malformed.

    Strings are unchanged, numbers keep their digits, and mismatched types become null. Rows are parsed independently.
    """
    with literal_names(df.sparkSession):
        return _with_parsed_once(
            df, output_col, _parse_declared_schema(json_col, schema)
        )


def with_parsed_json(
    df: DataFrame, json_col: str, output_col: str, schema: StructType | None = None
) -> DataFrame:
    """Parse ``json_col`` into ``output_col`` with an inferred ``schema``, or as a variant if none is given."""
    with literal_names(df.sparkSession):
        parse_sql = (
            json_variant_sql(json_col)
            if schema is None
            else json_struct_sql(json_col, schema)
        )
        return _with_parsed_once(df, output_col, F.expr(parse_sql))


def json_kind(encoded: Column) -> Column:
    """Return the JSON type of a compactly serialized value: object, array, string, boolean, null or number."""
    return (
        F.when(encoded.startswith("{"), "object")
        .when(encoded.startswith("["), "array")
        .when(encoded.startswith('"'), "string")
        .when(encoded.isin("true", "false"), "boolean")
        .when(encoded == "null", "null")
        .otherwise("number")
    )
