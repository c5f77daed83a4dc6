"""Distribute this package to the executors so that Python tasks can import it."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import stratiform
from stratiform.sources.storage import qualify_path, get_scratch_root, write_bytes

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors. If it was loaded from an archive, they already have it."""
    package_dir = Path(stratiform.__file__).parent
    context = spark.sparkContext
    if context in _SHIPPED_CONTEXTS or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    path = f"{get_scratch_root(spark)}/package-{uuid.uuid4().hex}.zip"
    write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(qualify_path(spark, path))
    _SHIPPED_CONTEXTS.add(context)
