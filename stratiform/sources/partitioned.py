"""A table stored as a directory of partitioned files, with writes that are safe to interrupt and retry.

A write either appends files or uses Spark's dynamic partition overwrite. The library itself never deletes from a
caller's directory: when a partition becomes empty, its files are archived under ``_retired``. Concurrent writers to
the same table are not supported.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched, compress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratiform.functions.clock import utc_now
from stratiform.functions.parsing import empty_as_null
from stratiform.operators.joins import join_null_safe
from stratiform.schemas import DOUBLE, FLOAT, INT, TEXT, build_struct
from stratiform.sources import folders, local_files, small_files, storage
from stratiform.sources.tables import empty_table

_LOG = logging.getLogger(__name__)

# Directories per schema merge. Spark merges schemas in one task per core, and each task holds all its footers in memory.
_FOLDERS_AT_ONCE = 20_000

# Spark commits a job's overwritten partitions sequentially in a single thread, while no tasks run. Limit each job to
# about this many partitions and run jobs concurrently, so that some write while others commit.
_REPLACED_PER_JOB = 5_000
_JOBS_AT_ONCE = 4

# The Parquet writer allocates a page-sized buffer (1 MB by default) for each file.
_SMALL_PAGES = {
    "parquet.page.size": "65536",
    "parquet.size.statistics.enabled": "false",
}

# By default, the reader looks for a checksum file next to each local file and delegates each read to another thread.
_PLAIN_READS = {
    **storage.WITHOUT_CHECKSUM_FILES,
    "parquet.hadoop.vectored.io.enabled": "false",
}


def is_in_null_safe(value: Column, values: Collection) -> Column:
    """Test whether ``value`` is in ``values``, where ``None`` matches null."""
    is_match = value.isin([item for item in values if item is not None])
    return is_match | value.isNull() if None in values else is_match


def shard_for_key(key: str, num_shards: int) -> Column:
    """Hash ``key`` to a shard number, for partitioning a table that has a key but no date column."""
    return F.pmod(F.xxhash64(key), F.lit(num_shards)).cast("int")


@dataclass(frozen=True)
class PartitionedTable:
    """A directory of files with a declared schema and Hive-style partitioning.

    The schema is declared rather than inferred so that a partition value like ``0412`` stays a string. The last
    partition column must have low cardinality, such as a date. Rows that share a value in it form a *slice*,
    and updates read only the affected slices. Callers that already know the ``slices`` of their input can
    pass them in to avoid an extra scan.

    Rows are shuffled by the SQL expressions in ``cluster_by`` before writing, to reduce the number of files per
    partition; adaptive query execution splits an oversized cluster across tasks. If ``cluster_by`` is empty,
    rows are written without a shuffle, which suits tables with few partitions.

    Partition columns listed in ``free_text`` may hold any string, even one that is not a valid directory name.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    cluster_by: tuple[str, ...] = ()
    rows_per_file: int | None = None
    free_text: tuple[str, ...] = ()

    @property
    def stored_schema(self) -> StructType:
        """The physical schema: the table's columns plus those that hold the originals of hashed partition values."""
        return build_struct(
            self.schema,
            **{name + folders.FULL_VALUE_SUFFIX: TEXT for name in self.free_text},
        )

    @property
    def write_options(self) -> dict[str, str]:
        """Spark writer options, for both batch and streaming writes."""
        if self._is_fine_grained:
            return local_files.options(self.spark) | _SMALL_PAGES
        return storage.WRITE_OPTIONS.get(self.format, {})

    @property
    def catalog_options(self) -> dict[str, str]:
        """Spark reader options to store with the table in a catalog. They do not depend on this library."""
        return _PLAIN_READS if self._local_root else {}

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return storage.exists(self.spark, self.folder)

    def has_partitions(self) -> bool:
        """Return whether the table has any partition directories."""
        return (
            storage.count_names(self.spark, self.folder, f"{self.partition_by[0]}=*")
            > 0
        )

    def read(self) -> DataFrame:
        """Read all rows in the declared column order. The result is empty if the table does not exist."""
        return self._load([self.folder] if self.exists() else [])

    def scan(self, *columns: str) -> DataFrame:
        """Like :meth:`read`, but optimized for a full table scan, optionally of only some ``columns``.

        Where possible, files are listed and opened on executors, which greatly reduces the per-file overhead.
        Filters on the result do not prune files.
        """
        columns = columns or tuple(self.schema.fieldNames())
        if root := self._local_root:
            return self._rows_of(
                small_files.list_data_files(self.spark, root, self.partition_by),
                columns,
            )
        return self.read().select(*columns)

    def slices_of(self, rows: DataFrame) -> set:
        """Return the distinct values of the last partition column in ``rows``."""
        return {
            row[0] for row in rows.select(self.partition_by[-1]).distinct().collect()
        }

    def read_slices(self, slices: Collection) -> DataFrame:
        """Read the given slices without opening the files of any other slice."""
        return self._load(self._folders_of(slices)).filter(
            is_in_null_safe(F.col(self.partition_by[-1]), slices)
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the partition paths for ``rows``, relative to the table root."""
        return sorted(
            folders.build_partition_path(row.asDict())
            for row in self._folder_values(rows).collect()
        )

    def stored_among(self, partitions: Sequence[str]) -> list[str]:
        """Filter ``partitions`` to those whose directory exists, without listing the rest of the table."""
        exists_flags = storage.map_paths(
            lambda path: storage.exists(self.spark, f"{self.folder}/{path}"), partitions
        )
        return list(compress(partitions, exists_flags))

    def read_partitions(self, partitions: Sequence[str]) -> DataFrame:
        """Read the given partitions, which must exist."""
        return self._load([f"{self.folder}/{path}" for path in partitions])

    def widened(self, partitions: Sequence[str]) -> PartitionedTable:
        """Return this table with its schema extended by any undeclared columns found in the files of ``partitions``."""
        return reduce(
            PartitionedTable._widened_by, batched(partitions, _FOLDERS_AT_ONCE), self
        )

    def opened(self, partitions_df: DataFrame) -> tuple[PartitionedTable, DataFrame]:
        """Read the partitions in ``partitions_df``, returning the table with their merged schema and their rows."""
        if root := self._local_root:
            files_df = small_files.files_of(self._folder_values(partitions_df), root)
            table = self.widened(small_files.sample_partitions_by_schema(files_df))
            if table._local_root:
                return table, storage.materialize(
                    table._rows_of(files_df, table.schema.fieldNames()), "stored"
                )
        existing_partitions = self.stored_among(self.partitions_of(partitions_df))
        table = self.widened(existing_partitions)
        return table, table.read_partitions(existing_partitions)

    def unseen(
        self, rows: DataFrame, key: Sequence[str], slices: Collection | None = None
    ) -> DataFrame:
        """Return the rows whose key does not already exist in the affected slices."""
        if not self.exists():
            return rows
        self.recover()
        return join_null_safe(rows, self._stored_near(rows, slices), key, "left_anti")

    def missing(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` that an interrupted ``append`` did not write. Only their partitions are read."""
        self.recover()
        rows = rows.select(*self.schema.fieldNames())
        return rows.exceptAll(
            self.read_partitions(self.stored_among(self.partitions_of(rows)))
        )

    def as_stored(self, rows: DataFrame) -> DataFrame:
        """Prepare ``rows`` for writing: rebalance by ``cluster_by`` and convert to the physical schema."""
        if self.cluster_by:
            rows = rows.withColumn(
                "_cluster", F.hash(*map(F.expr, self.cluster_by))
            ).hint("rebalance", "_cluster")
        return folders.encode_partition_columns(
            rows.select(*self.schema.fieldNames()), self.free_text
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as new files."""
        if root := self._local_root:
            small_files.append(
                self.as_stored(rows), root, self.partition_by, self.rows_per_file
            )
        else:
            self._write(rows, "append")

    def append_unseen(
        self, rows: DataFrame, key: Sequence[str], slices: Collection | None = None
    ) -> None:
        """Append only the rows with a new key. This operation is idempotent."""
        self.append(self.unseen(rows.select(*self.schema.fieldNames()), key, slices))

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, which must not be derived from this table."""
        if not self.partition_by:
            raise ValueError(f"{self.folder} has no partitions that could be replaced")
        if not self.exists():
            self.append(rows)
        elif self._is_fine_grained:
            with storage.releasing_scratch():
                self._replace_many(rows.select(*self.schema.fieldNames()))
        else:
            self._write(rows, "overwrite")

    def overwrite(
        self, rows: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> list[str]:
        """Replace everything written by earlier calls with ``rows``, and return the partitions that were archived.

        A partition's old rows stay readable until its new rows are written. Each call first records its partitions in a
        manifest under ``_written``, so the next call finds them without a listing, even after an interruption, and
        touches no others. ``validate`` receives the materialized rows before the write and may raise to abort it. On a
        local or mounted disk, small partitions whose rows are unchanged are not rewritten.
        """
        self.recover()
        rows = storage.materialize(rows.select(*self.schema.fieldNames()), "rows")
        if validate:
            validate(rows)
        current_partitions_df = self._partitions_in(rows)
        manifest = PartitionedTable(
            self.spark,
            f"{self.folder}/_written/partitions",
            current_partitions_df.schema,
        )
        is_rerun = manifest.exists()
        previous_partitions_df = manifest.read()
        manifest.append(current_partitions_df.subtract(previous_partitions_df))
        if self.has_partitions():
            with storage.releasing_scratch():
                self.overwrite_partitions(
                    self._of_changed_partitions(rows) if is_rerun else rows
                )
        else:
            self.append(rows)
        return (
            self.retire(
                self.partitions_of(
                    previous_partitions_df.subtract(current_partitions_df)
                ),
                prefix="part-",
            )
            if is_rerun
            else []
        )

    def retire(
        self,
        partitions: Sequence[str],
        archive_root: str | None = None,
        prefix: str = "",
    ) -> list[str]:
        """Archive the data files of ``partitions``, and return the partitions that had any.

        Files keep their relative paths in a new directory under ``archive_root``, by default the table's ``_retired``.
        Files whose names do not start with ``prefix`` are left in place, as are hidden files that Spark ignores.
        """
        archive_dir = storage.OwnedFolder.inside(
            self.spark,
            archive_root or f"{self.folder}/_retired",
            f"{utc_now():%Y%m%dT%H%M%S}",
        )

        def archive_partition(partition: str) -> bool:
            names = storage.list_names(self.spark, f"{self.folder}/{partition}")
            data_files = [
                f"{partition}/{name}"
                for name in names
                if name.startswith(prefix) and name[0] not in "._"
            ]
            for path in (
                [partition]
                if data_files and len(data_files) == len(names)
                else data_files
            ):
                storage.move(
                    self.spark, f"{self.folder}/{path}", f"{archive_dir.path}/{path}"
                )
            return bool(data_files)

        archived_partitions = list(
            compress(partitions, storage.map_paths(archive_partition, partitions))
        )
        if archived_partitions:
            _LOG.warning(
                "retired %d partitions of %s to %s",
                len(archived_partitions),
                self.folder,
                archive_dir.path,
            )
        return archived_partitions

    def rewrite_partitions(
        self, rows: DataFrame, replacing: DataFrame | None = None, change: str = ""
    ) -> None:
        """Like :meth:`overwrite_partitions`, but for rows derived from the table itself.

        Spark overwrites a partition by deleting it and moving the new one in, so an interruption in between would
        lose data. The new rows are therefore staged under ``_staged`` first, after which :meth:`recover` can
        complete the write. Partitions listed in ``replacing`` are archived if ``rows`` has no data for them.
        """
        staging_dir = storage.OwnedFolder.inside(
            self.spark, f"{self.folder}/_staged", "rewrite"
        )
        staged_df = storage.store(
            rows.select(*self.schema.fieldNames()), f"{staging_dir.path}/rows"
        )
        if replacing is not None:
            storage.store(
                self._partitions_in(replacing).subtract(self._partitions_in(staged_df)),
                f"{staging_dir.path}/emptied",
            )
        if change:
            storage.write_marker(self.spark, f"{staging_dir.path}/change/{change}")
        storage.write_marker(self.spark, f"{staging_dir.path}/ready")
        self._publish(staging_dir.path, staged_df)
        staging_dir.discard()

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        change: str = "",
        slices: Collection | None = None,
    ) -> None:
        """Rewrite the affected slices with ``merge_fn`` applied to the union of their existing rows and ``rows``.

        ``merge_fn`` must keep at least one row in each partition. If merging the same rows twice would double-count
        them, pass ``change`` as an idempotency key: each key is applied once, however often it is submitted.
        """
        if self.exists():
            self.recover()
            if not (
                change
                and storage.exists(self.spark, f"{self.folder}/_applied/{change}")
            ):
                existing_df = self._stored_near(rows, slices)
                self.rewrite_partitions(
                    merge_fn(existing_df.select(*rows.columns).union(rows)),
                    change=change,
                )
        elif change:
            self.rewrite_partitions(merge_fn(rows), change=change)
        else:
            self.append(merge_fn(rows))

    def recover(self) -> None:
        """Complete any interrupted writes. Call this before a read-modify-write of the table."""
        if storage.exists(self.spark, f"{self.folder}/_temporary"):
            # The next write would commit a killed job's completed tasks along with its own output. Commit them
            # now with an empty write, so their rows are visible before the next update is computed.
            self._write(empty_table(self.spark, self.schema), "append")
        for name in storage.list_names(self.spark, f"{self.folder}/_staged"):
            staging_path = f"{self.folder}/_staged/{name}"
            markers = storage.list_names(self.spark, staging_path)
            if "ready" in markers and "published" not in markers:
                self._publish(
                    staging_path, self.spark.read.parquet(f"{staging_path}/rows")
                )

    @property
    def _is_fine_grained(self) -> bool:
        """Whether this is a Parquet table with multiple partition columns, where file count matters more than size."""
        return len(self.partition_by) > 1 and self.format == "parquet"

    @property
    def _local_root(self) -> str | None:
        """The table's local file system path if executors can access its files directly, otherwise ``None``."""
        is_supported = self._is_fine_grained and small_files.supports_schema(
            self.schema
        )
        return (
            storage.to_local_path(
                self.spark, storage.qualify_path(self.spark, self.folder)
            )
            if is_supported
            else None
        )

    @property
    def _text_partitions(self) -> list[str]:
        return [
            name for name in self.partition_by if self.schema[name].dataType == TEXT
        ]

    def _widened_by(self, partitions: Sequence[str]) -> PartitionedTable:
        paths = [f"{self.folder}/{path}" for path in partitions]
        try:
            merged_schema = self.spark.read.load(
                paths, self.format, mergeSchema=True, recursiveFileLookup=True
            ).schema
        except AnalysisException as error:
            # Spark raises UNABLE_TO_INFER_SCHEMA when the directories contain no files.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self
        undeclared_fields = [
            field
            for field in merged_schema
            if field.name not in self.stored_schema.fieldNames()
        ]
        return replace(self, schema=StructType(self.schema.fields + undeclared_fields))

    def _partitions_in(self, rows: DataFrame) -> DataFrame:
        partitions_df = rows.select(*self.partition_by)
        return partitions_df.withColumns(
            {name: empty_as_null(F.col(name)) for name in self._text_partitions}
        ).distinct()

    def _folder_values(self, rows: DataFrame) -> DataFrame:
        return folders.encode_partition_columns(
            self._partitions_in(rows), self.free_text
        ).select(*self.partition_by)

    def _stored_near(self, rows: DataFrame, slices: Collection | None) -> DataFrame:
        return self.read_slices(self.slices_of(rows) if slices is None else slices)

    def _publish(self, staging_path: str, rows: DataFrame) -> None:
        replace(self, schema=rows.schema).overwrite_partitions(rows)
        if storage.exists(self.spark, f"{staging_path}/emptied"):
            self.retire(
                self.partitions_of(self.spark.read.parquet(f"{staging_path}/emptied"))
            )
        for change in storage.list_names(self.spark, f"{staging_path}/change"):
            storage.write_marker(self.spark, f"{self.folder}/_applied/{change}")
        storage.write_marker(self.spark, f"{staging_path}/published")

    def _folders_of(self, slices: Collection) -> list[str]:
        """Return glob patterns for the existing ``slices``. Date and numeric slices avoid listing the whole table."""
        *parent_columns, slice_column = self.partition_by
        parent_glob = "".join(f"/{column}=*" for column in parent_columns)
        patterns = [
            f"{self.folder}{parent_glob}/{folders.build_partition_path({slice_column: value})}"
            for value in slices
        ]
        patterns = [self.folder] if slice_column in self._text_partitions else patterns
        return [
            pattern for pattern in patterns if storage.glob_exists(self.spark, pattern)
        ]

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, self.schema)
        if self._is_fine_grained:
            # Bypass Spark's partition discovery, which is quadratic in the number of directories.
            file_schema = StructType(
                [
                    field
                    for field in self.stored_schema
                    if field.name not in self.partition_by
                ]
            )
            options = {"recursiveFileLookup": "true", **local_files.options(self.spark)}
            source_df = self.spark.read.load(paths, self.format, file_schema, **options)
            encoded_df = folders.with_partition_columns_from_path(
                source_df, [self.schema[name] for name in self.partition_by]
            )
        else:
            encoded_df = self.spark.read.load(
                paths, self.format, self.stored_schema, basePath=self.folder
            )
        return folders.decode_partition_columns(encoded_df, self.free_text).select(
            *self.schema.fieldNames()
        )

    def _rows_of(self, files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        pruned_columns = set(self.schema.fieldNames()) - {*columns, *self.partition_by}
        read_schema = StructType(
            [field for field in self.stored_schema if field.name not in pruned_columns]
        )
        encoded_df = small_files.read(files_df, read_schema, self.partition_by)
        return folders.decode_partition_columns(encoded_df, self.free_text).select(
            *columns
        )

    def _of_changed_partitions(self, rows: DataFrame) -> DataFrame:
        """Filter out of ``rows`` the partitions that match the stored data exactly, including duplicate counts."""
        root = self._local_root
        if not root or self.rows_per_file:
            return rows
        existing_df = small_files.read_compacted_partitions(
            self._folder_values(rows), root, self.stored_schema
        )
        existing_df = folders.decode_partition_columns(existing_df, self.free_text)
        partition_key = small_files.place(self.partition_by).alias("_place")
        # Compare floats as strings, because numeric grouping treats 0.0 and -0.0 as equal.
        data_columns = [
            (
                F.col(field.name).cast(TEXT)
                if field.dataType in (FLOAT, DOUBLE)
                else F.col(field.name)
            )
            for field in self.schema
            if field.name not in self.partition_by
        ]
        union_df = rows.withColumn("_gain", F.lit(1)).unionByName(
            existing_df.withColumn("_gain", F.lit(-1))
        )
        count_diff_df = union_df.groupBy(partition_key, *data_columns).agg(
            F.sum("_gain").alias("_gain")
        )
        changed_partitions_df = storage.materialize(
            count_diff_df.filter(F.col("_gain") != 0).select("_place").distinct(),
            "changed",
        )
        return storage.materialize(
            rows.select("*", partition_key)
            .join(changed_partitions_df, "_place", "left_semi")
            .drop("_place"),
            "rows",
        )

    def _replace_many(self, rows: DataFrame) -> None:
        """Append the rows of new partitions, and overwrite the remaining partitions in batches of bounded size."""
        overwrite_partitions_df = storage.materialize(
            self._folder_values(rows), "partitions"
        )
        overwrite_count = total_count = overwrite_partitions_df.count()
        if root := self._local_root:
            overwrite_partitions_df = small_files.filter_nonempty_partitions(
                overwrite_partitions_df, root
            )
            overwrite_count = overwrite_partitions_df.count()
        if overwrite_count < total_count:
            normalized_df = rows.withColumns(
                {name: empty_as_null(F.col(name)) for name in self._text_partitions}
            )
            encoded_df = folders.encode_partition_columns(normalized_df, self.free_text)
            append_df, rows = (
                folders.decode_partition_columns(
                    join_null_safe(
                        encoded_df, overwrite_partitions_df, self.partition_by, how
                    ),
                    self.free_text,
                )
                for how in ("left_anti", "left_semi")
            )
            self.append(append_df)
        num_jobs = math.ceil(overwrite_count / _REPLACED_PER_JOB)
        if num_jobs == 1:
            self._write(rows, "overwrite")
        elif num_jobs:
            scratch_dir = storage.new_scratch_folder(self.spark, "shares")
            schema = build_struct(self.schema, _job=INT)
            batches_table = PartitionedTable(
                self.spark, scratch_dir, schema, ("_job",), cluster_by=("_job",)
            )
            partition_columns = [
                empty_as_null(F.col(name).cast(TEXT)) for name in self.partition_by
            ]
            batches_table.append(
                rows.withColumn(
                    "_job", F.pmod(F.hash(*partition_columns), F.lit(num_jobs))
                )
            )

            @inheritable_thread_target(self.spark)
            def overwrite_batch(job_index: int) -> None:
                self._write(batches_table.read_slices([job_index]), "overwrite")

            with ThreadPoolExecutor(_JOBS_AT_ONCE) as pool:
                list(pool.map(overwrite_batch, range(num_jobs)))

    def _write(self, rows: DataFrame, mode: str) -> None:
        options = {"partitionOverwriteMode": "dynamic", **self.write_options}
        if self.rows_per_file:
            options["maxRecordsPerFile"] = str(self.rows_per_file)
        self.as_stored(rows).write.save(
            self.folder, self.format, mode, list(self.partition_by), **options
        )
