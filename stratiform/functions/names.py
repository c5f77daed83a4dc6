"""Helpers for column names that contain dots or other Spark SQL special characters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape ``text`` as a SQL string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Return the column named exactly ``name``, without treating dots as nested field access."""
    return F.col(quoted(name))


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Return the first of ``name``, ``name#2``, ``name#3`` and so on that is not in ``existing_names``."""
    existing_names = set(existing_names)
    candidate, suffix = name, 1
    while candidate in existing_names:
        suffix += 1
        candidate = f"{name}#{suffix}"
    return candidate
