"""Encode and decode partition values as Hive-style paths, such as ``areaName=a%2Fb/localObsDate=2024-03-02``.

Some strings are not valid in a directory name because they are too long, contain a null byte, or are reserved by Spark.
These are replaced by a hash, and the original is stored in the data files in a ``<name>_in_full`` column that is
otherwise null.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

FULL_VALUE_SUFFIX = "_in_full"

# Characters that Spark percent-encodes in partition paths.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""

# File systems limit names to 255 bytes.
_MAX_NAME_BYTES = 255

# Spark would read the first alternative as null and skip the second; the third could collide with a hashed value.
_RESERVED_NAME_PATTERN = rf"\A{NULL_PARTITION}\z|\._COPYING_\z|\A~[0-9a-f]{{64}}\z|\x00"


def encode_partition_value(column_name: str, value: Column) -> Column:
    """Return ``value``, or its hash if it is not valid in a directory name for partition column ``column_name``."""
    name_bytes = (
        len(f"{column_name}=".encode())
        + F.octet_length(value)
        + 2 * F.regexp_count(value, F.lit(_ESCAPED_CHARS_PATTERN))
    )
    return F.when(
        (name_bytes > _MAX_NAME_BYTES) | value.rlike(_RESERVED_NAME_PATTERN),
        F.concat(F.lit("~"), F.sha2(value, 256)),
    ).otherwise(value)


def encode_partition_columns(df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Encode the given string partition columns for storage, keeping the original of each hashed value."""
    for name in column_names:
        df = df.withColumns(
            {
                name: encode_partition_value(name, F.col(name)),
                name + FULL_VALUE_SUFFIX: F.col(name),
            }
        )
        df = df.withColumn(
            name + FULL_VALUE_SUFFIX, F.nullif(name + FULL_VALUE_SUFFIX, name)
        )
    return df


def decode_partition_columns(df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Restore the original values of the given encoded partition columns."""
    for name in column_names:
        if name + FULL_VALUE_SUFFIX in df.columns:
            df = df.withColumn(name, F.coalesce(name + FULL_VALUE_SUFFIX, name)).drop(
                name + FULL_VALUE_SUFFIX
            )
    return df


def _unescape_path_name(escaped: Column) -> Column:
    return F.when(
        escaped.contains("%"),
        F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B"))),
    ).otherwise(escaped)


def with_partition_columns_from_path(
    source_df: DataFrame, partition_fields: Sequence[StructField]
) -> DataFrame:
    """Add ``partition_fields`` to a file-based DataFrame by parsing them from each file's parent directories."""
    path_segments = {
        field.name: F.substring_index(
            F.substring_index("_metadata.file_path", "/", -offset_from_end), "/", 1
        )
        for offset_from_end, field in enumerate(reversed(partition_fields), start=2)
    }
    df = source_df.withColumns(path_segments)
    partition_values = {}
    for field in partition_fields:
        # Prune files outside the partition directories so they are never opened.
        df = df.filter(F.col(field.name).contains("="))
        # The value is escaped twice: once as a directory name and again as part of a URI.
        unescaped = _unescape_path_name(
            _unescape_path_name(F.substring_index(field.name, "=", -1))
        )
        partition_values[field.name] = F.nullif(unescaped, F.lit(NULL_PARTITION)).cast(
            field.dataType
        )
    return df.withColumns(partition_values)


def build_partition_path(partition_values: Mapping[str, object]) -> str:
    """Build a partition path, relative to the table root, from encoded partition values."""

    def escape_value(value: object) -> str:
        if value is None or value == "":
            return NULL_PARTITION
        return re.sub(
            _ESCAPED_CHARS_PATTERN, lambda match: f"%{ord(match[0]):02X}", str(value)
        )

    return "/".join(
        f"{name}={escape_value(value)}" for name, value in partition_values.items()
    )


def parse_partition_path(path: str) -> dict[str, str | None]:
    """Parse a path from :func:`build_partition_path` back into its encoded partition values, as strings."""
    segments = (segment.partition("=") for segment in path.split("/"))
    return {
        name: None if value == NULL_PARTITION else unquote(value)
        for name, _, value in segments
    }
