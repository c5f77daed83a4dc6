"""Fingerprint the structure (shape) of JSON objects with an unknown schema.

Spark expressions cannot recurse to a data-dependent depth, so this step runs in Python on Arrow batches.
It reduces each body to a 16-byte digest; all grouping is then done by Spark on those digests.
"""

from __future__ import annotations

import hashlib
import json
import sys
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from stratiform.functions.json_text import is_json_object
from stratiform.functions.names import column
from stratiform.schemas import BIGINT, TEXT, build_struct

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

_PATHS_ARROW_TYPE = pa.list_(
    pa.struct(
        [("path", pa.string()), ("kind", pa.string()), ("occurrences", pa.int64())]
    )
)

# The structure of a JSON value: a type name for a scalar, or (field names, child shapes) for a container.
# For an array, the field names are None.
Shape = str | tuple


def _infer_shapes(values: Iterable) -> tuple[Shape, ...]:
    """Return the shapes of decoded JSON values. The decoder has already replaced each object with its shape."""
    return tuple(
        [
            _JSON_TYPE_NAMES.get(type(v))
            or (v if type(v) is tuple else (None, _infer_shapes(v)))
            for v in values
        ]
    )


def _count_paths(document: dict) -> list[tuple[bytes, str, int]]:
    counts = Counter()
    stack = list(document.items())
    while stack:
        path, value = stack.pop()
        if type(value) is list:
            counts[path, "array"] += 1
            stack += [(f"{path}[]", element) for element in value]
        elif type(value) is dict:
            counts[path, "object"] += 1
            stack += [(f"{path}.{name}", field) for name, field in value.items()]
        else:
            counts[path, _JSON_TYPE_NAMES[type(value)]] += 1
    # A field name may contain an escaped lone surrogate, which cannot be encoded as UTF-8.
    return sorted(
        (path.encode(errors="replace"), kind, count)
        for (path, kind), count in counts.items()
    )


def _fingerprint_shapes(json_strings: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return each JSON object's shape digest, plus path counts for the first occurrence of each shape."""
    decoder = json.JSONDecoder(
        object_hook=lambda obj: (tuple(obj), _infer_shapes(obj.values()))
    )
    digest_cache: dict[Shape, bytes] = {}
    digests, paths = [], []
    for text in json_strings.to_pylist():
        try:
            shape = decoder.decode(text)
            digest = digest_cache.get(shape)
        except RecursionError:
            # The shape is only a cache key and path counting is iterative, so key deeply nested arrays by raw text.
            shape, digest = text, digest_cache.get(text)
        path_counts = None
        if digest is None:
            path_counts = _count_paths(json.loads(text))
            digest = digest_cache[shape] = hashlib.blake2b(
                repr(path_counts).encode(), digest_size=16
            ).digest()
        digests.append(digest)
        paths.append(path_counts)
    return pa.array(digests, pa.binary()), pa.array(paths, _PATHS_ARROW_TYPE)


def with_shape(df: DataFrame, json_col: str) -> DataFrame:
    """Replace ``json_col`` with ``shape``, a digest shared by bodies with the same path counts, and ``paths``.

    Millions of bodies share a shape, so ``paths`` is populated for only a few rows per shape (at least one).
    It lists the body's ``(path, kind, occurrences)``, with paths like ``weather[].hourly[].time``, and
    is empty if the text is not a JSON object.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, paths = _fingerprint_shapes(batch[json_col])
            yield batch.drop_columns([json_col]).append_column(
                "shape", digests
            ).append_column("paths", paths)

    paths_type = ArrayType(build_struct(path=TEXT, kind=TEXT, occurrences=BIGINT))
    schema = build_struct(
        df.drop(json_col).schema, shape=BinaryType(), paths=paths_type
    )
    sanitized_json = F.when(
        is_json_object(json_col), F.make_valid_utf8(column(json_col))
    ).otherwise("{}")
    return df.withColumn(json_col, sanitized_json).mapInArrow(
        fingerprint_batches, schema
    )
