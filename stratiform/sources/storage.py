"""Helpers for directories, marker files and shared scratch space on any file system Spark is configured for."""

from __future__ import annotations

import atexit
import os
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache, lru_cache

from pyspark.sql import DataFrame, SparkSession

from stratiform.session import is_single_machine

# On file: paths, Hadoop writes a checksum file next to each file, which doubles the file count.
WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# The default JSON format truncates timestamps to milliseconds.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Parquet has built-in checksums, so it does not need Hadoop's checksum files.
WRITE_OPTIONS = {
    "parquet": WITHOUT_CHECKSUM_FILES,
    "json": {"compression": "lz4", "timestampNTZFormat": JSON_TIME_FORMAT},
}

# File system calls are I/O-bound, so run this many concurrently.
_CALLS_AT_ONCE = 8

# Scratch directories created by this thread in its innermost :func:`releasing_scratch` block.
_TO_RELEASE: ContextVar[list[OwnedFolder]] = ContextVar("to_release")


def _locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@lru_cache(maxsize=1)
def _is_default_fs_local(spark: SparkSession) -> bool:
    return qualify_path(spark, "/") == "file:/"


def to_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path for an absolute path on a local or mounted disk, or ``None`` for any other path.

    This lets callers bypass Hadoop, which needs several JVM round trips, each far slower than the system call itself.
    """
    match = re.fullmatch(r"(file:(?://)?)?(/(?!/).*)", path, re.DOTALL)
    return (
        match[2]
        if match and os.name == "posix" and (match[1] or _is_default_fs_local(spark))
        else None
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    if local_path := to_local_path(spark, path):
        return os.path.exists(local_path)
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so the catalog does not resolve it against the warehouse."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small directory, or an empty list if it does not exist."""
    if (local_path := to_local_path(spark, folder)) and os.path.isdir(local_path):
        return sorted(
            name
            for name in os.listdir(local_path)
            if not (name.startswith(".") and name.endswith(".crc"))
        )
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_max_name(spark: SparkSession, folder: str, pattern: str = "*") -> str | None:
    """Return the lexicographically greatest name directly under ``folder`` that matches a glob pattern, if any."""
    fs, hadoop_path = _locate(spark, f"{folder}/{pattern}")
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().getName() if statuses else None


def count_names(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries directly under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return 0
    return len(
        fs.listStatus(
            hadoop_path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        )
    )


def ensure_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory within a file system. ``target`` must not exist."""
    local_path = to_local_path(spark, path)
    local_target = to_local_path(spark, target)
    # Use Hadoop for single files, so their checksum files move too, and as a fallback if a plain rename fails.
    if (
        local_path
        and local_target
        and os.path.isdir(local_path)
        and not os.path.lexists(local_target)
    ):
        with suppress(OSError):
            os.makedirs(os.path.dirname(local_target), exist_ok=True)
            os.rename(local_path, local_target)
            return
    fs, hadoop_path = _locate(spark, path)
    _, hadoop_target = _locate(spark, target)
    fs.mkdirs(hadoop_target.getParent())
    if fs.exists(hadoop_target) or not fs.rename(hadoop_path, hadoop_target):
        raise OSError(f"{path} cannot be moved to {target}")


def map_paths[T](action: Callable[[str], T], paths: Iterable[str]) -> list[T]:
    """Apply a file system operation to each path concurrently and return the results in order."""
    with ThreadPoolExecutor(_CALLS_AT_ONCE) as pool:
        return list(pool.map(action, paths))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, note: str = "") -> None:
    """Write a marker file, optionally containing ``note``."""
    write_bytes(spark, path, note.encode())


@dataclass(frozen=True)
class OwnedFolder:
    """A uniquely named directory created by this run. The library never deletes anything outside these directories."""

    spark: SparkSession
    path: str

    @classmethod
    def inside(cls, spark: SparkSession, parent: str, label: str) -> OwnedFolder:
        """Reserve the path ``parent/label-<random>``. The directory is created on first write."""
        return cls(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _locate(self.spark, self.path)
        fs.delete(hadoop_path, True)


@cache
def _local_scratch_root() -> str:
    root = tempfile.mkdtemp(prefix="stratiform-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a session on a single machine may do without the setting; it gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_scratch_root()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique directory path in the shared scratch space."""
    folder = OwnedFolder.inside(spark, get_scratch_root(spark), label)
    _TO_RELEASE.get([]).append(folder)
    return folder.path


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Delete the scratch directories created in the block on exit. Its DataFrames must not be used afterwards."""
    token = _TO_RELEASE.set(scratch_folders := [])
    try:
        yield
    finally:
        _TO_RELEASE.reset(token)
        for folder in scratch_folders:
            folder.discard()


def store(frame: DataFrame, folder: str) -> DataFrame:
    """Write ``frame`` as Parquet to ``folder``, which must not exist, and read it back."""
    frame.write.options(**WRITE_OPTIONS["parquet"]).parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to scratch space and read it back, so that it is computed only once.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate
    size statistics for deciding whether to broadcast the result.
    """
    return store(frame, new_scratch_folder(frame.sparkSession, label))
