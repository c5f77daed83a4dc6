"""Stream raw response bodies from a landing zone or from an external directory with one file per fetch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stratiform.functions.json_text import is_json_object
from stratiform.operators.totals import with_exclusive_cumsum
from stratiform.plans.crawl import CURATED_TABLE, RAW_TABLE, publish_raw
from stratiform.plans.documents import OBSERVATION_PATHS, curated_rows
from stratiform.plans.ingest import decode_landed
from stratiform.schemas import BIGINT, BOOLEAN, CURATED, INT, TEXT, build_struct
from stratiform.sources import storage
from stratiform.sources.catalog import (
    register,
    register_files,
    register_files_by_folder,
    table_name,
)
from stratiform.sources.curated import get_curated_table, read_catalog_table
from stratiform.sources.landing import (
    LANDED_OBJECT,
    LOOSE_FILE,
    LOOSE_FILE_OPTIONS,
    LandingZone,
    loose_object_sql,
)
from stratiform.sources.loose_files import FILE_LISTING_SCHEMA, list_files, read_files
from stratiform.sources.partitioned import PartitionedTable
from stratiform.streaming.job import StreamJob, ForeachBatchJob, read_file_stream

_OBJECT_KEY_COLUMNS = ["bucket", "path"]

_INTERVAL_SECONDS_SQL = (
    "SELECT unix_seconds(timestamp_seconds(0) + CAST(:span AS INTERVAL))"
)


def stream_objects(zone: LandingZone) -> DataFrame:
    """Stream each object version in a landing zone exactly once. An overwrite is emitted as a new object."""
    storage.ensure_folder(zone.spark, zone.versions.folder)
    return read_file_stream(
        zone.spark,
        zone.versions.folder,
        LANDED_OBJECT,
        "json",
        recursiveFileLookup="true",
    )


class MalformedObjectQuarantine(StreamJob):
    """Quarantines landed objects whose content is not a JSON object, which the document jobs skip."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        malformed_df = stream.filter(~is_json_object("content"))
        return malformed_df.writeStream.options(
            path=f"{self.folder}/objects", **storage.WRITE_OPTIONS["parquet"]
        )

    def result(self) -> DataFrame:
        """Return the quarantined objects, including their content."""
        return PartitionedTable(
            self.spark, f"{self.folder}/objects", LANDED_OBJECT
        ).read()


@dataclass(frozen=True)
class ExternalFolderCuration(ForeachBatchJob):
    """Curates the files an external fetcher writes to ``landing_folder/<bucket>/<path>``, without moving them.

    Each file is processed once, when first discovered, so the fetcher must write it atomically or under a temporary
    extension. Spark's file listing skips names that start with a dot or an underscore.

    A local or mounted directory is listed and read on the executors, and the stream reads from a table of the listed
    files. Other file systems use Spark's file source, which holds the entire listing in memory.
    """

    database: str
    landing_folder: str

    @property
    def files(self) -> PartitionedTable:
        """The table of processed files, each with a ``readable`` flag and the document ID its link IDs derive from."""
        return self.table(
            "files",
            build_struct(
                document_id=BIGINT, bucket=TEXT, path=TEXT, readable=BOOLEAN, batch=INT
            ),
        )

    @property
    def curated(self) -> PartitionedTable:
        """The curated table, including the source file of each row."""
        return get_curated_table(
            self.spark,
            f"{self.folder}/curated",
            build_struct(build_struct(bucket=TEXT, path=TEXT), CURATED),
        )

    def run(self, every: str | None = None) -> None:
        """Curate all unprocessed files and stop, or keep running with a trigger interval such as ``"1 minute"``."""
        storage.ensure_folder(self.spark, self.landing_folder)
        if self._mounted:
            self._follow_listing(every)
        else:
            stream = read_file_stream(
                self.spark,
                self.landing_folder,
                LOOSE_FILE,
                "binaryFile",
                **LOOSE_FILE_OPTIONS,
            )
            self.start(stream, every).awaitTermination()
        register(self.curated, self.database, CURATED_TABLE, written=[])

    def crawl(self, table: str = RAW_TABLE) -> None:
        """Publish a raw table over the processed files, using their merged schema."""
        register_args = (
            self.spark,
            self.database,
            f"{table}_files",
            self.landing_folder,
            LOOSE_FILE_OPTIONS,
        )
        if self._mounted:
            processed_df = self._with_file(self.files.read()).select("file")
            folders = (
                processed_df.select(F.regexp_replace("file", r"/[^/]*\z", ""))
                .distinct()
                .toLocalIterator()
            )
            files_table = register_files_by_folder(
                *register_args, (f"file:{folder}" for (folder,) in folders)
            )
            bodies_df = self._as_objects(read_files(processed_df))
        else:
            files_table = register_files(*register_args)
            bodies_df = None
        objects_sql = f"SELECT {', '.join(loose_object_sql(self.spark, self.landing_folder))} FROM {files_table}"
        ids_table = register(self.files, self.database, f"{table}_ids")
        ids_sql = f"SELECT document_id AS response_id, bucket, path FROM {ids_table}"
        joined_sql = (
            f"SELECT * FROM ({objects_sql}) JOIN ({ids_sql}) USING (bucket, path)"
        )
        publish_raw(self.spark, self.database, table, joined_sql, bodies_df)

    def unreadable(self) -> DataFrame:
        """Return the ``bucket`` and ``path`` of each file whose content is not a JSON object."""
        return self.files.read().filter(~F.col("readable")).select("bucket", "path")

    def extract(self, stream: DataFrame) -> DataFrame:
        return decode_landed(
            self._as_objects(stream).select(*_OBJECT_KEY_COLUMNS, "content"),
            OBSERVATION_PATHS,
        ).drop("content")

    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        batch_id = int(batch_name.removeprefix("batch-"))
        is_retry = bool(self.files.stored_among([f"batch={batch_id}"]))
        last_id = (
            self.files.read()
            .filter(F.col("batch") < batch_id)
            .agg(F.max("document_id"))
            .first()[0]
            or 0
        )
        keys_df = (
            batch_df if self._mounted else self._as_objects(self.files_of(batch_id))
        ).select(*_OBJECT_KEY_COLUMNS)
        indexed_df = with_exclusive_cumsum(
            keys_df, [], _OBJECT_KEY_COLUMNS, F.lit(1), "place"
        ).join(batch_df, _OBJECT_KEY_COLUMNS, "left")
        documents_df = indexed_df.withColumns(
            {"document_id": last_id + 1 + F.col("place"), "batch": F.lit(batch_id)}
        )
        documents_df = storage.materialize(
            documents_df.fillna({"readable": False}), "documents"
        )
        self.files.overwrite_partitions(documents_df)
        curated_df = curated_rows(documents_df, self.curated.schema.fieldNames())
        self.curated.append(
            self.curated.missing(curated_df) if is_retry else curated_df
        )
        register(
            self.curated,
            self.database,
            CURATED_TABLE,
            self.curated.partitions_of(curated_df),
        )

    def result(self) -> DataFrame:
        """Read the curated table from the catalog."""
        name = table_name(self.database, CURATED_TABLE)
        return read_catalog_table(self.spark, name).select(
            *self.curated.schema.fieldNames()
        )

    @property
    def _mounted(self) -> str | None:
        return storage.to_local_path(
            self.spark, storage.qualify_path(self.spark, self.landing_folder)
        )

    @property
    def _listed(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.folder}/listed",
            build_struct(FILE_LISTING_SCHEMA, bucket=TEXT, path=TEXT),
        )

    def _list_new_files(self) -> None:
        self._listed.recover()
        with storage.releasing_scratch():
            files_df = list_files(self.spark, self._mounted, ".json")
            keys_df = self._as_objects(
                files_df.withColumnRenamed("file", "path")
            ).select(*_OBJECT_KEY_COLUMNS)
            known_keys_df = (
                self._listed.read()
                .select(*_OBJECT_KEY_COLUMNS)
                .union(self.files.read().select(*_OBJECT_KEY_COLUMNS))
            )
            new_keys_df = storage.materialize(
                keys_df.join(known_keys_df, _OBJECT_KEY_COLUMNS, "left_anti"),
                "new-files",
            )
            if not new_keys_df.isEmpty():
                self._listed.append(self._with_file(new_keys_df))

    def _follow_listing(self, every: str | None) -> None:
        poll_seconds = (
            every and self.spark.sql(_INTERVAL_SECONDS_SQL, {"span": every}).first()[0]
        )
        storage.ensure_folder(self.spark, self._listed.folder)
        self._list_new_files()
        query = self.start(
            read_files(
                read_file_stream(self.spark, self._listed.folder, FILE_LISTING_SCHEMA)
            ),
            every,
        )
        try:
            while every and not query.awaitTermination(max(poll_seconds, 1)):
                self._list_new_files()
            query.awaitTermination()
        finally:
            query.stop()

    def _with_file(self, keys_df: DataFrame) -> DataFrame:
        return keys_df.withColumn(
            "file",
            F.concat_ws(
                "/", F.lit(self._mounted), F.nullif("bucket", F.lit("")), "path"
            ),
        )

    def _as_objects(self, files_df: DataFrame) -> DataFrame:
        return files_df.to(LOOSE_FILE).selectExpr(
            *loose_object_sql(self.spark, self.landing_folder)
        )


def adopt(
    spark: SparkSession, database: str, landing_folder: str, output_folder: str
) -> ExternalFolderCuration:
    """Curate the new files in a directory with one file per fetch, and publish a raw table over it if none exists."""
    job = ExternalFolderCuration(spark, output_folder, database, landing_folder)
    job.run()
    if not spark.catalog.tableExists(table_name(database, RAW_TABLE)):
        job.crawl()
    return job
