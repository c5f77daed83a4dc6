"""Daily incremental runs that curate only the documents that landed since the previous run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratiform.functions.clock import date_of, hours_interval
from stratiform.plans.documents import (
    OBSERVATION_LISTS,
    OBSERVATION_PATHS,
    curated_rows,
)
from stratiform.plans.ingest import load_observations
from stratiform.schemas import (
    BIGINT,
    CURATED_COLUMNS,
    CURATED_PARTITION_COLUMNS,
    DATE,
    TEXT,
    build_struct,
)
from stratiform.sources import storage
from stratiform.sources.curated import get_curated_table
from stratiform.sources.landing import LandingZone
from stratiform.sources.partitioned import PartitionedTable
from stratiform.sources.tables import read_table

RUN_HOUR = 3

RUN_SUMMARY_SCHEMA = build_struct(
    run_date=DATE, areaName=TEXT, localObsDate=DATE, documents=BIGINT, rows_added=BIGINT
)


def next_run_date(landed_at: Column) -> Column:
    """Return the date of the first daily run strictly after ``landed_at``."""
    return date_of(landed_at + hours_interval(24 - RUN_HOUR))


@dataclass(frozen=True)
class IncrementalCuration:
    """Incrementally append to a curated table, checkpointing progress in ``progress_folder``.

    A run is marked as started before it writes and as completed once all its rows are in the table. A
    document's rows are deterministic, including their ids, so an interrupted run is resumed by appending
    only the rows missing from the table. Existing files are never rewritten.

    Progress is tracked by the document ids each run processed rather than by a time watermark, so a document that
    arrives after its scheduled run is picked up by the next one.

    If a landing ``zone`` is set, pass the result of ``list_arrivals`` instead of documents to read only new bodies.
    """

    table: PartitionedTable
    progress_folder: str
    zone: LandingZone | None = None

    def run(self, documents: DataFrame, run_date: date) -> None:
        """Curate documents that landed before the ``run_date`` run and that no completed run has processed."""
        self._make_runs(documents, run_date, run_date)

    def catch_up(self, documents: DataFrame, now: datetime | None = None) -> None:
        """Execute all pending daily runs for ``documents`` in date order.

        If documents are still landing, pass the current UTC time as ``now``. Runs scheduled after it stay
        pending, so they include everything that lands before they start.
        """
        self._make_runs(
            documents, None, now and (now - timedelta(hours=RUN_HOUR)).date()
        )

    def history(self) -> DataFrame:
        """Return the rows added per completed run and partition, with each partition's cumulative row count."""
        cumulative_window = Window.partitionBy(*CURATED_PARTITION_COLUMNS).orderBy(
            "run_date"
        )
        run_summaries = self._receipts.read_slices(self._marked("completed"))
        return run_summaries.withColumn(
            "rows_total", F.sum("rows_added").over(cumulative_window)
        )

    @property
    def _receipts(self) -> PartitionedTable:
        return self._by_run(f"{self.progress_folder}/receipts", RUN_SUMMARY_SCHEMA)

    @property
    def _taken(self) -> PartitionedTable:
        return self._by_run(
            f"{self.progress_folder}/taken",
            build_struct(document_id=BIGINT, due=DATE, run_date=DATE),
        )

    def _by_run(self, folder: str, schema: StructType) -> PartitionedTable:
        return PartitionedTable(self.table.spark, folder, schema, ("run_date",))

    def _marked(self, state: str) -> list[date]:
        names = storage.list_names(self.table.spark, f"{self.progress_folder}/{state}")
        return [date.fromisoformat(name) for name in names]

    def _mark(self, state: str, run_date: date) -> None:
        storage.write_marker(
            self.table.spark, f"{self.progress_folder}/{state}/{run_date}"
        )

    def _untaken(self, documents: DataFrame, completed_runs: list[date]) -> DataFrame:
        """Return the documents that no completed run has processed.

        Both sides are first reduced to a count and checksum per due date, which needs only the ids and does not
        shuffle them. The anti join then covers only the few dates where these differ.
        """
        processed_df = self._taken.read().filter(F.col("run_date").isin(completed_runs))

        def checksum(df: DataFrame) -> DataFrame:
            return df.groupBy("due").agg(
                F.count("*"), F.bit_xor(F.xxhash64("document_id"))
            )

        has_changed = F.col("due").isin(
            [
                row.due
                for row in checksum(documents)
                .subtract(checksum(processed_df))
                .collect()
            ]
        )
        return documents.filter(has_changed).join(
            processed_df.filter(has_changed), ["document_id", "due"], "left_anti"
        )

    def _make_runs(
        self, documents: DataFrame, first_run: date | None, last_run: date | None
    ) -> None:
        def is_within_cutoff(run_date: Column) -> Column:
            return run_date <= F.lit(last_run) if last_run else F.lit(True)

        documents = documents.withColumn(
            "due", next_run_date(F.col("landed_at"))
        ).filter(is_within_cutoff(F.col("due")))
        if completed_runs := self._marked("completed"):
            documents = self._untaken(documents, completed_runs)
            first_run = max(
                first_run or date.min, completed_runs[-1] + timedelta(days=1)
            )
        run_date = F.greatest("due", F.lit(first_run))
        new_documents = documents.filter(is_within_cutoff(run_date))
        if self.zone:
            new_documents = load_observations(self.zone, new_documents)
        array_cols = [name for name in OBSERVATION_LISTS if "." not in name]
        backlog = self._backlog(
            new_documents.select(
                "document_id", "due", *array_cols, run_date.alias("run_date")
            )
        )
        staged_df = backlog.read()
        curated_df = staged_df.filter("is_curated")
        run_summaries = curated_df.groupBy("run_date", *CURATED_PARTITION_COLUMNS).agg(
            F.count_distinct("document_id").alias("documents"),
            F.count("*").alias("rows_added"),
        )
        self._receipts.overwrite_partitions(run_summaries)
        self._taken.overwrite_partitions(staged_df.filter("is_first"))
        for day in sorted(backlog.slices_of(staged_df)):
            self._append(backlog.read_slices([day]).filter("is_curated"), day)

    def _backlog(self, new_documents: DataFrame) -> PartitionedTable:
        """Stage the new documents in a scratch table, flattening and casting them once for all pending runs.

        Documents that yield no rows are kept, so the output and the checkpoint come from one read of a growing input.
        """
        rows = curated_rows(
            new_documents,
            [*CURATED_COLUMNS, "document_id", "due", "run_date"],
            outer=True,
        )
        backlog = self._by_run(
            storage.new_scratch_folder(self.table.spark, "backlog"), rows.schema
        )
        backlog.append(rows)
        return backlog

    def _append(self, rows: DataFrame, run_date: date) -> None:
        if self._marked("started")[-1:] != self._marked("completed")[-1:]:
            rows = self.table.missing(rows)
        self._mark("started", run_date)
        self.table.append(rows)
        self._mark("completed", run_date)


def curate_daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily runs over the raw documents and return one row per run and partition written."""
    table = get_curated_table(spark, storage.new_scratch_folder(spark, "curated"))
    curation = IncrementalCuration(table, storage.new_scratch_folder(spark, "progress"))
    curation.catch_up(
        read_table(
            spark,
            data_dir,
            "raw_documents",
            ["document_id", "landed_at", *OBSERVATION_PATHS],
        )
    )
    return curation.history()
