"""Spark jobs that read and write large numbers of small Parquet files on a local or mounted disk.

Spark's file source has milliseconds of overhead per file, and lists and commits all files in a single process. Here
Spark only distributes the rows or directories, and each task handles its own files with Arrow. A file listing is a
DataFrame with the columns ``partition`` and ``file``; it is never collected to the driver.
"""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from glob import iglob
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratiform.schemas import TEXT, build_struct
from stratiform.session import overriding
from stratiform.sources import folders, local_files, storage
from stratiform.sources.shipping import ship_package
from stratiform.sources.tables import create_local_dataframe

type Batches = Iterable[pa.RecordBatch]
type Pieces = Callable[[Batches, pa.Schema], Iterator[tuple]]

_FILE_LISTING_SCHEMA = build_struct(partition=TEXT, file=TEXT)

# Types that Spark and Arrow store identically, regardless of session configuration.
_SUPPORTED_TYPES = {
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
    "string",
    "date",
    "timestamp_ntz",
}

# Below this row count, dictionary encoding and column statistics cost more than they save.
_SMALL_FILE_MAX_ROWS = 1_000

# Files up to this size are loaded into memory with a single read.
_SMALL_FILE_MAX_BYTES = 1 << 20

# Task cost depends on file count, not bytes. AQE's 1 MB minimum partition can span thousands of files while cores idle.
_SMALL_TASK_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}

_BATCHES_PER_ROW_GROUP = 32
_FILES_PER_BATCH = 128
_ROWS_PER_READ = 2_048


def supports_schema(schema: StructType) -> bool:
    """Return whether this module can read and write every column type in ``schema``."""
    return all(field.dataType.simpleString() in _SUPPORTED_TYPES for field in schema)


def append(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str],
    rows_per_file: int | None = None,
) -> None:
    """Append ``df`` to the table at ``root``. It must already have its partition values and be shuffled for writing.

    One job writes the files to a staging directory and saves their listing, so only one attempt of a retried task
    counts. A second job commits the listed files by renaming them. No row is visible until all rows are written, and
    partial files are never visible.
    """
    spark = df.sparkSession
    stage = storage.OwnedFolder.inside(spark, f"file:{root}", "_writing")
    sorted_df = _stringify_partition_columns(df, partition_by).sortWithinPartitions(
        *partition_by
    )
    write = partial(
        _write_files,
        storage.to_local_path(spark, stage.path),
        partition_by,
        rows_per_file or sys.maxsize,
    )
    try:
        with storage.releasing_scratch(), overriding(spark, _SMALL_TASK_CONF):
            _find_files(
                _snapshot_listing(_find_files(sorted_df, write)),
                partial(_commit_staged_files, root),
            ).collect()
    finally:
        stage.discard()
    os.makedirs(root, exist_ok=True)
    Path(root, "_SUCCESS").touch()
    spark.catalog.refreshByPath(f"file:{root}")


def list_data_files(
    spark: SparkSession, root: str, partition_by: Sequence[str]
) -> DataFrame:
    """List the current data files of the table at ``root``. Only the top level is listed on the driver."""
    top_dirs = [
        (name,)
        for name in storage.list_names(spark, f"file:{root}")
        if "=" in name and name[0] != "."
    ]
    subdir_glob = "/".join(["*=*"] * (len(partition_by) - 1))

    def iter_files(batches: Batches) -> Iterator[tuple[str, str]]:
        for (top_dir,) in _rows(batches):
            for subdir in iglob(subdir_glob, root_dir=f"{root}/{top_dir}"):
                yield from _list_partition_files(root, f"{top_dir}/{subdir}")

    dirs_df = create_local_dataframe(
        spark, top_dirs, build_struct(top=TEXT)
    ).repartition(spark.sparkContext.defaultParallelism)
    return _snapshot_listing(_find_files(dirs_df, iter_files))


def files_of(partitions_df: DataFrame, root: str) -> DataFrame:
    """List the current data files of the partitions in ``partitions_df``, which holds distinct partition values."""
    names = partitions_df.columns

    def iter_files(batches: Batches) -> Iterator[tuple[str, str]]:
        for values in _rows(batches):
            yield from _list_partition_files(
                root, folders.build_partition_path(dict(zip(names, values)))
            )

    return _snapshot_listing(
        _find_files(_stringify_partition_columns(partitions_df, names), iter_files)
    )


def filter_nonempty_partitions(partitions_df: DataFrame, root: str) -> DataFrame:
    """Filter the partition values in ``partitions_df`` to the partitions that contain data files."""
    names = partitions_df.columns

    def filter_batches(batches: Batches) -> Batches:
        for batch in batches:
            paths = (
                folders.build_partition_path(dict(zip(names, values)))
                for values in batch["_texts"].to_pylist()
            )
            yield batch.select(names).filter(
                pa.array(
                    [bool(_list_partition_files(root, path)) for path in paths],
                    pa.bool_(),
                )
            )

    ship_package(partitions_df.sparkSession)
    return _snapshot_listing(
        partitions_df.withColumn("_texts", place(names)).mapInArrow(
            filter_batches, partitions_df.schema
        )
    )


def sample_partitions_by_schema(files_df: DataFrame) -> list[str]:
    """Return a sample of partitions that covers every schema in ``files_df``. Reads all footers on the executors."""

    def read_schemas(batches: Batches) -> Batches:
        partition_by_schema = {}
        for partition, path in _rows(batches):
            with _open_parquet(path) as file:
                partition_by_schema[
                    file.schema_arrow.remove_metadata().serialize().to_pybytes()
                ] = partition
        if partition_by_schema:
            yield pa.record_batch(
                [list(partition_by_schema), list(partition_by_schema.values())],
                ["schema", "partition"],
            )

    schemas_df = _repartition_files(files_df).mapInArrow(
        read_schemas, "schema binary, partition string"
    )
    return sorted(
        {
            row[1]
            for row in schemas_df.groupBy("schema").agg(F.min("partition")).collect()
        }
    )


def read(
    files_df: DataFrame, schema: StructType, partition_by: Sequence[str]
) -> DataFrame:
    """Read the listed files with ``schema``, which includes the partition columns. Missing columns are read as null."""
    return _read_with_arrow(
        _repartition_files(files_df), _iter_file_chunks, schema, partition_by
    )


def read_compacted_partitions(
    partitions_df: DataFrame, root: str, schema: StructType
) -> DataFrame:
    """Read the partitions in ``partitions_df`` that are already compacted, skipping all others.

    A compacted partition is a single small, readable ``part-`` file with exactly the data columns of ``schema``.
    """
    names = partitions_df.columns
    spark = partitions_df.sparkSession
    values_df = _stringify_partition_columns(partitions_df, names).repartition(
        2 * spark.sparkContext.defaultParallelism, *names
    )
    ship_package(spark)
    return _read_with_arrow(
        values_df.distinct(),
        partial(_iter_compacted_chunks, root, names),
        schema,
        names,
    )


def place(partition_by: Sequence[str]) -> Column:
    """Return a normalized key shared by all rows of a partition, even with null, empty or invalid UTF-8 values."""
    return F.array(*map(_to_partition_string, partition_by))


def _read_with_arrow(
    source_df: DataFrame,
    pieces_of: Pieces,
    schema: StructType,
    partition_by: Sequence[str],
) -> DataFrame:
    data_schema = build_struct(
        **{
            field.name: field.dataType
            for field in schema
            if field.name not in partition_by
        }
    )
    read_schema = build_struct(data_schema, **dict.fromkeys(partition_by, TEXT))
    df = source_df.mapInArrow(
        partial(_read_files, pieces_of, to_arrow_schema(data_schema), partition_by),
        read_schema,
    )
    return df.withColumns(
        {name: F.col(name).cast(schema[name].dataType) for name in partition_by}
    )


def _to_partition_string(name: str) -> Column:
    return F.nullif(F.make_valid_utf8(F.col(name).cast(TEXT)), F.lit(""))


def _stringify_partition_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.withColumns({name: _to_partition_string(name) for name in names})


def _find_files(
    source_df: DataFrame, iter_files: Callable[[Batches], Iterable[tuple[str, str]]]
) -> DataFrame:
    def to_listing_batches(batches: Batches) -> Batches:
        for entries in batched(iter_files(batches), _ROWS_PER_READ):
            yield pa.record_batch(
                [list(column) for column in zip(*entries)],
                _FILE_LISTING_SCHEMA.fieldNames(),
            )

    ship_package(source_df.sparkSession)
    return source_df.mapInArrow(to_listing_batches, _FILE_LISTING_SCHEMA)


def _snapshot_listing(listing_df: DataFrame) -> DataFrame:
    """Materialize ``listing_df`` so that later file system changes do not affect it."""
    spark = listing_df.sparkSession
    folder = storage.new_scratch_folder(listing_df.sparkSession, "listing")
    listing_df.write.options(**local_files.options(spark)).parquet(folder)
    return spark.read.schema(listing_df.schema).parquet(folder)


def _repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing across all cores, since its size does not reflect the cost of reading the files."""
    return files_df.repartition(
        2 * files_df.sparkSession.sparkContext.defaultParallelism, "file"
    )


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _list_partition_files(root: str, partition: str) -> list[tuple[str, str]]:
    """List the files Spark would read in a partition, skipping hidden, in-progress and empty files."""
    try:
        with os.scandir(f"{root}/{partition}") as entries:
            visible = [
                entry
                for entry in entries
                if entry.name[0] not in "._" and not entry.name.endswith("._COPYING_")
            ]
    except (FileNotFoundError, NotADirectoryError):
        return []
    return [
        (partition, entry.path)
        for entry in visible
        if entry.is_file() and entry.stat().st_size
    ]


def _split_at_file_boundaries(
    batches: Batches, partition_by: Sequence[str], rows_per_file: int
) -> Iterator[tuple]:
    """Split sorted batches at file boundaries, yielding ``(partition, file index within the partition, rows)``."""
    current_partition, rows_written = None, 0
    for batch in batches:
        keys, data = batch.select(partition_by), batch.drop_columns(list(partition_by))
        offsets = sorted(
            {0}.union(
                *(
                    pc.run_end_encode(column).run_ends.to_pylist()
                    for column in keys.columns
                )
            )
        )
        for key, (start, end) in zip(
            keys.take(pa.array(offsets[:-1], pa.int64())).to_pylist(), pairwise(offsets)
        ):
            if (partition := folders.build_partition_path(key)) != current_partition:
                current_partition, rows_written = partition, 0
            while start < end:
                size = min(end - start, rows_per_file - rows_written % rows_per_file)
                yield partition, rows_written // rows_per_file, data.slice(start, size)
                start = start + size
                rows_written = rows_written + size


def _write_files(
    stage: str, partition_by: Sequence[str], rows_per_file: int, batches: Batches
) -> Iterator[tuple]:
    attempt_id = uuid.uuid4().hex
    os.makedirs(f"{stage}/{attempt_id}")
    chunks_by_file = groupby(
        _split_at_file_boundaries(batches, partition_by, rows_per_file),
        itemgetter(0, 1),
    )
    for file_index, ((partition, _), chunks) in enumerate(chunks_by_file):
        path = f"{stage}/{attempt_id}/part-{file_index:05}-{attempt_id}.snappy.parquet"
        row_groups = map(
            pa.Table.from_batches,
            batched(map(itemgetter(2), chunks), _BATCHES_PER_ROW_GROUP),
        )
        first_group = next(row_groups)
        options = dict.fromkeys(
            ("use_dictionary", "write_statistics"),
            first_group.num_rows >= _SMALL_FILE_MAX_ROWS,
        )
        with (
            pa.BufferedOutputStream(pa.OSFile(path, "wb"), 1 << 16) as file,
            pq.ParquetWriter(
                file,
                first_group.schema,
                store_schema=False,
                write_page_checksum=True,
                **options,
            ) as writer,
        ):
            for row_group in chain([first_group], row_groups):
                writer.write_table(row_group)
        yield partition, path


def _commit_staged_files(root: str, batches: Batches) -> Iterable[tuple]:
    for partition, path in _rows(batches):
        target = f"{root}/{partition}/{os.path.basename(path)}"
        os.makedirs(f"{root}/{partition}", exist_ok=True)
        try:
            os.rename(path, target)
        except FileNotFoundError:
            # Another attempt of this task may have already committed the file.
            if not os.path.exists(target):
                raise
    return ()


def _open_parquet(path: str) -> pq.ParquetFile:
    with open(path, "rb", buffering=0) as file:
        source = (
            pa.BufferReader(file.readall())
            if os.fstat(file.fileno()).st_size <= _SMALL_FILE_MAX_BYTES
            else path
        )
    return pq.ParquetFile(source, coerce_int96_timestamp_unit="us")


def _iter_file_chunks(batches: Batches, schema: pa.Schema) -> Iterator[tuple]:
    """Yield ``(schema, partition, rows)`` for each chunk of the listed files. Column matching is case-insensitive."""
    requested_columns = {name.lower() for name in schema.names}
    for partition, path in _rows(batches):
        with _open_parquet(path) as file:
            names = [
                name
                for name in file.schema_arrow.names
                if name.lower() in requested_columns
            ]
            for chunk in file.iter_batches(
                _ROWS_PER_READ, columns=names, use_threads=False
            ):
                yield chunk.schema, partition, chunk


def _iter_compacted_chunks(
    root: str, names: Sequence[str], batches: Batches, schema: pa.Schema
) -> Iterator[tuple]:
    expected_columns = schema.names, schema.types
    for values in _rows(batches):
        partition = folders.build_partition_path(dict(zip(names, values)))
        paths = [path for _, path in _list_partition_files(root, partition)]
        if (
            len(paths) != 1
            or not Path(paths[0]).name.startswith("part-")
            or os.path.getsize(paths[0]) > _SMALL_FILE_MAX_BYTES
        ):
            continue
        try:
            with _open_parquet(paths[0]) as file:
                table = file.read(use_threads=False)
        except (OSError, ValueError, pa.ArrowException):
            continue
        if (table.schema.names, table.schema.types) == expected_columns:
            yield from (
                (table.schema, partition, chunk)
                for chunk in table.to_batches(_ROWS_PER_READ)
            )


def _read_files(
    pieces_of: Pieces, schema: pa.Schema, partition_by: Sequence[str], batches: Batches
) -> Batches:
    for file_schema, chunks in groupby(pieces_of(batches, schema), itemgetter(0)):
        for chunk_group in batched(chunks, _FILES_PER_BATCH):
            _, partitions, record_batches = zip(*chunk_group)
            batch_indices = np.repeat(
                np.arange(len(record_batches)),
                [batch.num_rows for batch in record_batches],
            )
            table = pa.Table.from_batches(record_batches)
            file_columns = {
                name.lower(): table[name].combine_chunks() for name in file_schema.names
            }
            data_columns = [
                file_columns.get(field.name.lower(), pa.nulls(len(batch_indices))).cast(
                    field.type
                )
                for field in schema
            ]
            partition_values = zip(
                *(
                    folders.parse_partition_path(partition).values()
                    for partition in partitions
                )
            )
            partition_columns = [
                pa.array(column, pa.string()).take(batch_indices)
                for column in partition_values
            ]
            yield pa.record_batch(
                data_columns + partition_columns, [*schema.names, *partition_by]
            )
