"""Flatten nested columns without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from stratiform.functions.names import column


class LeafField(NamedTuple):
    """A non-struct field with its dotted name, column expression and data type."""

    name: str
    value: Column
    type: DataType


def iter_struct_leaves(
    name: str,
    value: Column,
    data_type: DataType,
    separator: str = ".",
    first_elements: bool = False,
) -> Iterator[LeafField]:
    """Recursively yield the leaf fields of ``value``.

    Arrays are treated as leaves, unless ``first_elements`` is set, which replaces each with its first element.
    """
    while first_elements and isinstance(data_type, ArrayType):
        value = F.get(value, 0)
        data_type = data_type.elementType
    if isinstance(data_type, StructType):
        for field in data_type:
            child_name = f"{name}{separator}{field.name}"
            yield from iter_struct_leaves(
                child_name, value[field.name], field.dataType, separator, first_elements
            )
    else:
        yield LeafField(name, value, data_type)


def iter_schema_leaves(
    schema: StructType, separator: str = ".", first_elements: bool = False
) -> Iterator[LeafField]:
    """Yield the leaf fields of every column, in schema order."""
    for field in schema:
        yield from iter_struct_leaves(
            field.name, column(field.name), field.dataType, separator, first_elements
        )


def flatten_structs(
    df: DataFrame, separator: str = ".", first_elements: bool = False
) -> DataFrame:
    """Replace each struct column with one column per field, named ``outer.inner``.

    Arrays are left unchanged, unless ``first_elements`` is set, which replaces each with its first element.
    """
    leaves = iter_schema_leaves(df.schema, separator, first_elements)
    return df.select(*[leaf.value.alias(leaf.name) for leaf in leaves])


def element_position(array_path: str) -> Column:
    """Return the :func:`unnest` output column holding each element's zero-based position in ``array_path``."""
    return column(f"{array_path}#position")


def unnest(
    df: DataFrame,
    paths: Iterable[str],
    keep_columns: Sequence[str] = (),
    outer: bool = False,
) -> DataFrame:
    """Explode the arrays along ``paths``, producing one row per combination of elements.

    A path such as ``nearest_area.region.value`` becomes a column of that name, alongside ``keep_columns``.
    Arrays on a shared prefix are exploded once, so fields of the same element stay in the same row. A null
    or empty array drops the combination, as an inner join would; with ``outer`` it produces a single null
    element with a null position.

    Only the requested fields are selected, which allows nested column pruning in Parquet scans.
    """
    path_tree: dict = {}
    for path in paths:
        subtree = path_tree
        for field_name in path.split("."):
            subtree = subtree.setdefault(field_name, {})

    explode_fn = F.posexplode_outer if outer else F.posexplode
    output_columns = [column(name) for name in keep_columns]
    queue = [
        (name, column(name), df.schema[name].dataType, subtree)
        for name, subtree in path_tree.items()
    ]
    while queue:
        path, value, data_type, subtree = queue.pop(0)
        if isinstance(data_type, ArrayType):
            elements = (
                F.arrays_zip(
                    *[value[field_name].alias(field_name) for field_name in subtree]
                )
                if subtree
                else value
            )
            df = df.select(
                "*", explode_fn(elements).alias(f"{path}#position", f"{path}#element")
            )
            output_columns.append(element_position(path))
            value, data_type = column(f"{path}#element"), data_type.elementType
        if not subtree:
            output_columns.append(value.alias(path))
        for field_name, children in subtree.items():
            queue.append(
                (
                    f"{path}.{field_name}",
                    value[field_name],
                    data_type[field_name].dataType,
                    children,
                )
            )
    return df.select(*output_columns)
