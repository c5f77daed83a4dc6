"""Streaming jobs that build observation tables from raw documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stratiform.analytics.readings import filter_valid_observations
from stratiform.operators.mapping import with_pushdown_barrier
from stratiform.operators.ranking import latest_per_key
from stratiform.plans.documents import (
    OBSERVATION_PATHS,
    curated_rows,
    primary_fields,
    select_primary_observations,
)
from stratiform.schemas import BIGINT, CURATED, INT, TEXT, TIMESTAMP, build_struct
from stratiform.session import overriding
from stratiform.sources.curated import get_curated_table
from stratiform.sources.partitioned import PartitionedTable, shard_for_key
from stratiform.sources.storage import new_scratch_folder
from stratiform.sources.tables import read_table
from stratiform.streaming.job import StreamJob, ForeachBatchJob, replay


class ContinuousCuration(StreamJob):
    """Curates documents as they land. The metadata log of Spark's file sink provides exactly-once semantics."""

    @property
    def curated(self) -> PartitionedTable:
        """The curated table, including each row's source ``document_id``."""
        return get_curated_table(
            self.spark,
            f"{self.folder}/curated",
            build_struct(build_struct(document_id=BIGINT), CURATED),
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        table = self.curated
        curated_df = table.as_stored(curated_rows(stream, table.schema.fieldNames()))
        return (
            curated_df.writeStream.format(table.format)
            .partitionBy(*table.partition_by)
            .option("path", table.folder)
        )

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # The file sink resolves its file system from the session config at query start, not from writer options.
        with overriding(stream.sparkSession, self.curated.write_options):
            return super().start(stream, trigger_interval)

    def result(self) -> DataFrame:
        """Return all curated rows."""
        return self.curated.read()


class DistinctObservations(ForeachBatchJob):
    """Deduplicates observations, however late the duplicates arrive. A correction counts as a new observation."""

    @property
    def observations(self) -> PartitionedTable:
        """The observations written so far, which also serve as the deduplication state."""
        measures = ("temp_C", "humidity", "pressure", "precipMM", "windspeedKmph")
        columns = ("areaName", "localObsTimeStamp", *measures, "localObsDate")
        return self.table(
            "observations", StructType([CURATED[name] for name in columns])
        )

    def extract(self, stream: DataFrame) -> DataFrame:
        return filter_valid_observations(
            with_pushdown_barrier(
                curated_rows(stream, self.observations.schema.fieldNames())
            )
        )

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        self.observations.append_unseen(batch_df.distinct(), batch_df.columns)

    def result(self) -> DataFrame:
        """Return the distinct observations."""
        return self.observations.read().drop("localObsDate")


@dataclass(frozen=True)
class LatestConditions(ForeachBatchJob):
    """Upserts the latest observation for each area. Late arrivals never overwrite a newer observation."""

    shards: int = 8

    @property
    def conditions(self) -> PartitionedTable:
        """One row per area."""
        schema = build_struct(
            areaName=TEXT,
            document_id=BIGINT,
            localObsTimeStamp=TIMESTAMP,
            temp_C=INT,
            humidity=INT,
            windspeedKmph=INT,
            weatherDesc=TEXT,
            landed_at=TIMESTAMP,
            shard=INT,
        )
        return self.table("conditions", schema)

    def extract(self, stream: DataFrame) -> DataFrame:
        weather_columns = primary_fields(
            "temp_C", "humidity", "windspeedKmph", "weatherDesc"
        )
        conditions = select_primary_observations(
            stream, "document_id", "landed_at", *weather_columns
        )
        return conditions.withColumn("shard", shard_for_key("areaName", self.shards))

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        order_by = ["localObsTimeStamp", "landed_at", "document_id"]
        self.conditions.merge(
            batch_df, lambda df: latest_per_key(df, ["areaName"], order_by)
        )

    def result(self) -> DataFrame:
        """Return the latest weather conditions for each area."""
        return self.conditions.read().drop("landed_at", "shard")


def stream_curate_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw documents as two batches of JSON files and curate them as a stream."""
    documents = read_table(spark, data_dir, "raw_documents")
    return replay(
        ContinuousCuration(spark, new_scratch_folder(spark, "curation")),
        documents,
        "landed_at",
        format="json",
    )


def stream_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw documents into a table of deduplicated observations."""
    documents = read_table(
        spark,
        data_dir,
        "raw_documents",
        ["document_id", "landed_at", *OBSERVATION_PATHS],
    )
    return replay(
        DistinctObservations(spark, new_scratch_folder(spark, "distinct")),
        documents,
        "landed_at",
    )


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw documents into a table of the latest weather conditions per area."""
    documents = read_table(
        spark,
        data_dir,
        "raw_documents",
        ["document_id", "landed_at", *OBSERVATION_PATHS],
    )
    return replay(
        LatestConditions(spark, new_scratch_folder(spark, "latest")),
        documents,
        "landed_at",
    )
