"""Land, curate and analyse nested weather documents on Apache Spark.

Each command runs one schedulable job. A SOURCE is a Parquet file or directory, or
"table:NAME" for a catalog table. Raw documents can also be read from "landing:FOLDER".
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform import analytics, models, plans, streaming
from stratiform.commands import CommandLine, write_or_show, read_source, summary
from stratiform.functions.clock import utc_now
from stratiform.operators.relationalize import relationalize, write_linked_tables
from stratiform.plans import crawl, curate, ingest, ledger, maintenance
from stratiform.plans.archive import MonthlyArchive
from stratiform.plans.increments import IncrementalCuration
from stratiform.plans.workflow import DailyWorkflow
from stratiform.schemas import FETCH_RESPONSE, RAW_DOCUMENT
from stratiform.sources.curated import (
    get_curated_table,
    read_areas,
    discover_curated_table,
)
from stratiform.sources.landing import LandingZone, read_loose_documents
from stratiform.streaming.job import read_file_stream
from stratiform.streaming.landed import MalformedObjectQuarantine, adopt, stream_objects
from stratiform.streaming.monitors import ForecastCheck, PressureAlerts, WindowSummary
from stratiform.streaming.observations import (
    ContinuousCuration,
    DistinctObservations,
    LatestConditions,
)
from stratiform.streaming.responses import DriftWatch, FeedSessions, ResponseRouter

# Job name -> (job class, input schema, description of the required static lookup table or None).
STREAM_JOBS = {
    "curate": (ContinuousCuration, RAW_DOCUMENT, None),
    "distinct-observations": (DistinctObservations, RAW_DOCUMENT, None),
    "latest-conditions": (LatestConditions, RAW_DOCUMENT, None),
    "window-summary": (WindowSummary, RAW_DOCUMENT, None),
    "pressure-alerts": (PressureAlerts, RAW_DOCUMENT, None),
    "forecast-check": (ForecastCheck, RAW_DOCUMENT, None),
    "feed-sessions": (FeedSessions, FETCH_RESPONSE, None),
    "route-responses": (ResponseRouter, FETCH_RESPONSE, "the feeds"),
    "schema-drift": (DriftWatch, FETCH_RESPONSE, "the known columns"),
}

# argparse settings by parameter name. A command's options are derived from its handler's signature.
OPTIONS = {
    "areas": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "list and read only these areas of the curated folder",
    },
    "curated": {"metavar": "FOLDER", "help": "the curated table"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "the first date that stays in the live table",
    },
    "database": {"help": "database of the catalog; created if it is missing"},
    "documents": {"metavar": "SOURCE", "help": "raw documents"},
    "end": {
        "type": datetime.fromisoformat,
        "help": "last UTC hour, like 2024-03-07T23:00",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '1 minute' or so",
    },
    "feeds": {"metavar": "SOURCE", "help": "settings of the feeds"},
    "format": {
        "choices": ("parquet", "json"),
        "help": "format of the input rows; a landing zone needs none",
    },
    "input": {"metavar": "FOLDER", "help": "where the input files are"},
    "job": {"choices": tuple(STREAM_JOBS)},
    "landing": {"metavar": "FOLDER", "help": "the landing zone"},
    "location": {"help": "the place that the documents were fetched for"},
    "lookup": {
        "metavar": "SOURCE",
        "help": "the feeds for route-responses, the known columns for schema-drift",
    },
    "name": {"help": "a name that the command 'queries' lists"},
    "output": {"metavar": "FOLDER", "help": "where to write"},
    "quarantine": {"metavar": "FOLDER", "help": "where to keep the faulty documents"},
    "responses": {"metavar": "SOURCE", "help": "log of fetch responses"},
    "run_date": {
        "type": date.fromisoformat,
        "help": "make this one run instead of all that are due",
    },
    "run_id": {"help": "give the id of a run that stopped to resume it"},
    "start": {
        "type": datetime.fromisoformat,
        "help": "first UTC hour, like 2024-03-01",
    },
    "statement": {
        "help": "a query in Spark SQL; a curated folder is the table 'observations'"
    },
    "table": {"help": "name of the table within the database"},
    "tables": {
        "metavar": "FOLDER",
        "help": "folder with one <name>.parquet per input table",
    },
    "unkeyed": {
        "metavar": "FOLDER",
        "help": "where to keep new rows without an area or a time",
    },
}


def read_raw_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read raw documents from a SOURCE argument, regardless of the schema a crawl inferred for them."""
    scheme, _, name = source.partition(":")
    if scheme == "landing":
        return ingest.read_landed_documents(LandingZone(spark, name))
    if scheme == "table":
        database, _, table = name.rpartition(".")
        return crawl.read_raw_table(
            spark, database or spark.catalog.currentDatabase(), table
        )
    return spark.read.parquet(source)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions with the signature ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for package in (plans, analytics, models, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if not name.startswith("_") and list(
                    inspect.signature(function).parameters
                ) == ["spark", "data_dir"]:
                    queries[name] = function
    return queries


def _plan(
    spark: SparkSession,
    feeds: str,
    start: datetime,
    end: datetime,
    output: str | None = None,
) -> None:
    """List the URL and object key of every fetch scheduled in a time range."""
    write_or_show(ingest.plan_requests(read_source(spark, feeds), start, end), output)


def _land(
    spark: SparkSession,
    responses: str,
    feeds: str,
    landing: str,
    output: str | None = None,
) -> None:
    """Write response bodies to the landing zone and report the result for each response."""
    write_or_show(
        ingest.land(read_source(spark, responses), read_source(spark, feeds), landing),
        output,
    )


def _import_files(
    spark: SparkSession, input: str, landing: str, location: str | None = None
) -> None:
    """Copy a directory with one <event time>.json file per fetch into the landing zone."""
    LandingZone(spark, landing).put(read_loose_documents(spark, input, location))


def _adopt(
    spark: SparkSession,
    database: str,
    input: str,
    output: str,
    every: str | None = None,
) -> None:
    """Curate new JSON files (one per fetch) directly from their source directory."""
    curation = adopt(spark, database, input, output)
    if every:
        curation.run(every)


def _daily(
    spark: SparkSession,
    database: str,
    landing: str,
    output: str,
    run_id: str | None = None,
) -> None:
    """Crawl the landing zone, curate it and register the result."""
    run_id = run_id or f"{utc_now():%Y%m%dT%H%M%S}"
    print(f"run {run_id}", flush=True)
    DailyWorkflow(spark, database, landing, output).run(run_id)


def _ingest(
    spark: SparkSession, responses: str, database: str, landing: str, output: str
) -> None:
    """Land responses, run the daily workflow and reconcile every response."""
    ledger.ingest_and_reconcile(
        read_source(spark, responses), DailyWorkflow(spark, database, landing, output)
    ).show()


def _crawl_raw(
    spark: SparkSession, database: str, landing: str, table: str = crawl.RAW_TABLE
) -> None:
    """Infer the schema of the landed documents and publish the raw table."""
    print(crawl.crawl_raw(spark, database, landing, table).treeString())


def _curate(
    spark: SparkSession, database: str, output: str, table: str = crawl.RAW_TABLE
) -> None:
    """Curate a raw catalog table into partitioned Parquet."""
    curate.curate(spark, database, table, output)


def _crawl_curated(
    spark: SparkSession, database: str, curated: str, table: str = crawl.CURATED_TABLE
) -> None:
    """Register a curated directory in the catalog with its schema and partitions."""
    print(crawl.crawl_curated(spark, database, curated, table))


def _curate_strictly(
    spark: SparkSession, documents: str, output: str, quarantine: str
) -> None:
    """Curate valid documents and quarantine invalid ones."""
    curate.curate_strictly(
        read_raw_documents(spark, documents), output, quarantine
    ).groupBy("verdict").count().show()


def _forecasts(spark: SparkSession, documents: str, output: str) -> None:
    """Extract forecasts from raw documents into a table of time slots."""
    curate.write_forecasts(read_raw_documents(spark, documents), output)


def _split(spark: SparkSession, documents: str, output: str) -> None:
    """Normalize nested documents into flat tables linked by join keys."""
    tables = relationalize(read_raw_documents(spark, documents), "document_id")
    print(*write_linked_tables(tables.values(), output), sep="\n")


def _increment(
    spark: SparkSession, documents: str, curated: str, run_date: date | None = None
) -> None:
    """Append documents that no earlier daily run has processed."""
    scheme, _, path = documents.partition(":")
    zone = LandingZone(spark, path) if scheme == "landing" else None
    source_df = (
        ingest.list_arrivals(zone) if zone else read_raw_documents(spark, documents)
    )
    curation = IncrementalCuration(
        get_curated_table(spark, curated), f"{curated}/_progress", zone
    )
    if run_date:
        curation.run(source_df, run_date)
    else:
        curation.catch_up(source_df, utc_now())


def _upsert(spark: SparkSession, documents: str, curated: str, unkeyed: str) -> None:
    """Upsert observations into a curated table so that corrections replace earlier rows."""
    actions_df = maintenance.upsert(
        get_curated_table(spark, curated), read_raw_documents(spark, documents), unkeyed
    )
    actions_df.groupBy("action").count().show()


def _backfill(spark: SparkSession, documents: str, curated: str) -> None:
    """Rebuild the partitions affected by late-arriving documents."""
    maintenance.backfill(
        get_curated_table(spark, curated), read_raw_documents(spark, documents)
    ).show()


def _compact(spark: SparkSession, curated: str, output: str) -> None:
    """Write a deduplicated, compacted copy of a curated table."""
    maintenance.compact(discover_curated_table(spark, curated).read(), output)


def _archive(
    spark: SparkSession, database: str, curated: str, output: str, cutoff: date
) -> None:
    """Move partitions older than a cutoff date from a curated table to a monthly archive."""
    print(
        MonthlyArchive(get_curated_table(spark, curated), output, database).run(cutoff)
    )


def _require_ids(df: DataFrame) -> DataFrame:
    """Fail on a null ID in the first column, so that rows without one are not treated as duplicates."""
    id_col = df.columns[0]
    message = f"an input row has no {id_col}; for a folder with one document per file, use the command 'adopt'"
    return df.withColumn(id_col, F.coalesce(id_col, F.raise_error(message)))


def _stream(
    spark: SparkSession,
    job: str,
    input: str,
    output: str,
    format: str = "parquet",
    lookup: str | None = None,
    every: str | None = None,
) -> None:
    """Run a streaming job on a landing zone or input directory, resuming from its last checkpoint."""
    job_class, schema, required_lookup = STREAM_JOBS[job]
    if required_lookup and not lookup:
        raise SystemExit(f"{job} needs {required_lookup} as --lookup")
    lookup_dfs = [read_source(spark, lookup)] if required_lookup else []
    zone = LandingZone(spark, input.rstrip("/").removesuffix("/objects"))
    queries = []
    if schema == RAW_DOCUMENT and zone.last_batch():
        stream_df = ingest.to_raw_documents(stream_objects(zone))
        queries.append(
            MalformedObjectQuarantine(spark, f"{output}/unreadable").start(
                stream_objects(zone), every
            )
        )
    else:
        stream_df = _require_ids(read_file_stream(spark, input, schema, format))
    for query in [
        job_class(spark, output, *lookup_dfs).start(stream_df, every),
        *queries,
    ]:
        query.awaitTermination()


def _sql(
    spark: SparkSession,
    statement: str,
    curated: str | None = None,
    areas: Sequence[str] = (),
    output: str | None = None,
) -> None:
    """Run SQL against catalog tables, or against a curated directory optionally filtered by area."""
    if curated:
        curated_df = (
            read_areas(spark, curated, areas)
            if areas
            else discover_curated_table(spark, curated).read()
        )
        curated_df.createOrReplaceTempView(crawl.CURATED_TABLE)
    elif areas:
        raise SystemExit(
            "--areas needs --curated; a registered table is pruned by the statement itself"
        )
    write_or_show(spark.sql(statement), output)


def _query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a named report, model or job on a directory of tables."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"there is no query {name!r}; the command 'queries' lists them"
        )
    write_or_show(queries[name](spark, tables), output)


def _queries() -> None:
    """List the named queries."""
    for name, function in sorted(discover_queries().items()):
        print(f"{name:<33}{summary(function)}")


COMMANDS = {
    "plan": _plan,
    "land": _land,
    "import-files": _import_files,
    "adopt": _adopt,
    "daily": _daily,
    "ingest": _ingest,
    "crawl-raw": _crawl_raw,
    "curate": _curate,
    "crawl-curated": _crawl_curated,
    "curate-strictly": _curate_strictly,
    "forecasts": _forecasts,
    "split": _split,
    "increment": _increment,
    "upsert": _upsert,
    "backfill": _backfill,
    "compact": _compact,
    "archive": _archive,
    "stream": _stream,
    "sql": _sql,
    "query": _query,
    "queries": _queries,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    CommandLine("stratiform", __doc__, COMMANDS, OPTIONS).run(argv)
