"""Run the end-to-end pipeline from responses to the registered table, and reconcile every response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.functions.clock import utc_now
from stratiform.plans.documents import OBSERVATION_LISTS, fanout
from stratiform.plans.ingest import decode_landed, land_per_feed, succeeded
from stratiform.plans.workflow import DailyWorkflow
from stratiform.sources.catalog import scratch_database
from stratiform.sources.landing import LandingZone
from stratiform.sources.partitioned import PartitionedTable
from stratiform.sources.storage import (
    OwnedFolder,
    materialize,
    new_scratch_folder,
    store,
)
from stratiform.sources.tables import read_table

# Response outcomes, in order: status is not 200, overwritten by a later upload to the same key, body is not
# a single JSON object, produces no rows, or written to the curated table.
OUTCOMES = ("rejected", "overwritten", "unreadable", "rowless", "curated")


class LedgerMismatchError(RuntimeError):
    """Raised when the curated table's row count differs from the count expected from the landed documents."""


def _classify_stored_responses(zone: LandingZone) -> DataFrame:
    """Return each stored response's ``outcome`` and ``curated_rows``, plus its ``content`` if it produced no rows."""
    has_curated_rows = F.col("curated_rows") > 0
    outcome = (
        F.when(has_curated_rows, "curated")
        .when(F.col("readable"), "rowless")
        .otherwise("unreadable")
    )
    nested_array_paths = [path for path in OBSERVATION_LISTS if "." in path]
    landed = (
        decode_landed(zone.objects(), nested_array_paths)
        .withColumn("curated_rows", fanout())
        .withColumns(
            {"outcome": outcome, "content": F.when(~has_curated_rows, F.col("content"))}
        )
        .select("response_id", "location", "outcome", "content", "curated_rows")
    )
    rejected = zone.rejected.read().select(
        "response_id", "location", F.lit("rejected"), "error", F.lit(0)
    )
    return materialize(landed.union(rejected), "outcomes")


def ingest_and_reconcile(responses: DataFrame, workflow: DailyWorkflow) -> DataFrame:
    """Land ``responses``, run the daily workflow, and count responses by location and outcome.

    The ledger and the quarantined responses (those that produced no rows) are written to the workflow's
    output folder. The expected row count is derived from each document's array sizes, independently of
    curation. Raises :class:`LedgerMismatchError` if the registered table's row count differs.
    """
    spark = workflow.spark
    output_folder = workflow.output_folder
    zone = land_per_feed(responses, workflow.landing_folder)
    curated_table = workflow.run()

    classified = _classify_stored_responses(zone)
    quarantined = classified.filter(F.col("outcome") != "curated").drop("curated_rows")
    quarantine_table = PartitionedTable(
        spark, f"{output_folder}/set_aside", quarantined.schema, ("outcome",)
    )
    quarantine_table.append_unseen(quarantined, ["response_id"])

    uploads = responses.filter(succeeded()).select("response_id", "location").distinct()
    overwritten = uploads.join(classified, "response_id", "left_anti").withColumn(
        "outcome", F.lit("overwritten")
    )
    counts = (
        classified.unionByName(overwritten, allowMissingColumns=True)
        .groupBy("location")
        .agg(
            F.count("*").alias("responses"),
            *[F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES],
            F.coalesce(F.sum("curated_rows"), F.lit(0)).alias("curated_rows"),
        )
    )
    ledger = store(
        counts,
        OwnedFolder.inside(
            spark, f"{output_folder}/ledger", f"{utc_now():%Y%m%dT%H%M%S}"
        ).path,
    )

    expected_count = ledger.agg(F.sum("curated_rows")).first()[0] or 0
    actual_count = curated_table.count()
    if expected_count != actual_count:
        raise LedgerMismatchError(
            f"the ledger accounts for {expected_count} curated rows, but the table holds {actual_count}"
        )
    return ledger


def ingest_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the fetch log into a registered table and return response outcome counts per location."""
    folders = new_scratch_folder(spark, "landing"), new_scratch_folder(spark, "daily")
    workflow = DailyWorkflow(spark, scratch_database(spark), *folders)
    return ingest_and_reconcile(
        read_table(spark, data_dir, "fetch_responses"), workflow
    )
