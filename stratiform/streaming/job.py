"""Base classes for streaming jobs, and a helper that replays a stored table through a job."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stratiform.functions.clock import hour_number
from stratiform.sources.partitioned import PartitionedTable
from stratiform.sources.storage import releasing_scratch, new_scratch_folder

# Cap the micro-batch size so that an interruption during a backlog loses at most this much work.
MAX_BYTES_PER_BATCH = 64 * 2**30


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the files arriving in ``folder`` as a stream with an explicit schema.

    Overrides Spark's defaults, which ignore files over a week older than the newest and tolerate malformed JSON lines.
    """
    strict_options = {
        "maxBytesPerTrigger": MAX_BYTES_PER_BATCH,
        "maxFileAge": "36500d",
        "mode": "FAILFAST",
    }
    return spark.readStream.load(folder, format, schema, **strict_options, **options)


@dataclass(frozen=True)
class StreamJob(ABC):
    """A resumable streaming job that stores its output and checkpoint in ``folder``."""

    spark: SparkSession
    folder: str

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to ``stream`` and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running with a trigger interval such as ``"1 minute"``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.writer(stream)
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.folder}/checkpoint")
        )

    def files_of(self, batch_id: int) -> DataFrame:
        """Return the ``path`` of each input file of a batch from the checkpoint, the only record of empty files."""
        log_glob = (
            f"{self.folder}/checkpoint/sources/0/{{{batch_id},{batch_id}.compact}}"
        )
        log_df = self.spark.read.json(log_glob, "path string, batchId long")
        decoded_path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
        return log_df.filter(F.col("batchId") == batch_id).select(
            decoded_path.alias("path")
        )


class ForeachBatchJob(StreamJob):
    """A streaming job that merges each micro-batch into stored tables using ``foreachBatch``."""

    @abstractmethod
    def extract(self, stream: DataFrame) -> DataFrame:
        """Extract the fields the job needs from each input row."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        """Merge extracted rows into the tables. Must be idempotent, as a batch can be retried after a restart."""

    def hold(self, batch_df: DataFrame) -> DataFrame:
        """Persist the extracted rows of a batch, since :meth:`absorb` reads them several times."""
        return batch_df.persist()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                with releasing_scratch():
                    self.absorb(self.hold(batch_df), f"batch-{batch_id}")
            finally:
                batch_df.unpersist()

        return self.extract(stream).writeStream.foreachBatch(process_batch)

    def table(self, name: str, schema: StructType) -> PartitionedTable:
        """Return the job's table ``name``, partitioned by the last column of ``schema``."""
        partition_by = (schema.fieldNames()[-1],)
        return PartitionedTable(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            partition_by,
            cluster_by=partition_by,
        )


def replay(
    job: StreamJob,
    df: DataFrame,
    arrival_col: str,
    num_intervals: int = 2,
    format: str = "parquet",
) -> DataFrame:
    """Replay a stored table through a job in arrival order and return the job's result.

    The rows are split into ``num_intervals`` equal time intervals and appended to an input directory one
    interval at a time. After each append, the job starts, processes the new files and stops.
    """
    input_table = PartitionedTable(
        job.spark, new_scratch_folder(job.spark, "inbox"), df.schema, format=format
    )
    hour = hour_number(F.col(arrival_col))
    min_hour, max_hour = (
        value or 0 for value in df.agg(F.min(hour), F.max(hour)).first()
    )
    for interval in range(num_intervals):
        input_table.append(
            df.filter(
                F.floor((hour - min_hour) * num_intervals / (max_hour - min_hour + 1))
                == interval
            )
        )
        job.start(
            read_file_stream(job.spark, input_table.folder, df.schema, format)
        ).awaitTermination()
    return job.result()
