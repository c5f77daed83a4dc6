"""Full-refresh curation jobs that transform the raw table into partitioned Parquet."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from stratiform.functions.clock import timestamp_literal
from stratiform.functions.links import LinkCollisionError, is_hashed, link_id
from stratiform.functions.parsing import empty_as_null, parse_as, parse_twelve_hour_time
from stratiform.plans.crawl import RAW_TABLE, read_raw_table
from stratiform.plans.documents import (
    OBSERVATION_LISTS,
    OBSERVATION_PATHS,
    curated_rows,
    fanout,
    explode_forecast_slots,
    list_length,
    rows_of_area,
    rows_of_condition,
)
from stratiform.schemas import (
    AREA_NUMERIC_FIELDS,
    CURATED_PARTITION_COLUMNS,
    DOCUMENT,
    MEASURES,
)
from stratiform.session import overriding
from stratiform.sources.catalog import register, scratch_database
from stratiform.sources.curated import (
    count_by_partition,
    get_curated_table,
    merge_partition_counts,
)
from stratiform.sources.partitioned import PartitionedTable
from stratiform.sources.storage import materialize, new_scratch_folder
from stratiform.sources.tables import read_table, table_path

# Keep one writer open per date to avoid sorting and spilling slots. A task falls back to sorting above this limit.
_FILE_PER_DATE = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

# Strings matching this pattern fit in an int, and therefore in every numeric type of the curated table.
_PLAIN_NUMBER = r"-?\d{1,9}+(?:\.\d{1,9}+)?+"


def _check_id_collisions(documents: DataFrame, rows: DataFrame) -> None:
    """Raise if two area elements share an id. ``documents`` is scanned only if ``rows`` contains a hashed id."""
    has_hashed_id = is_hashed(F.col("id"))
    if rows.filter(has_hashed_id).isEmpty():
        return
    areas = documents.select(
        "document_id",
        F.posexplode("nearest_area.population").alias("position", "population"),
    )
    ids = areas.select(
        "document_id",
        "position",
        link_id(F.col("document_id"), F.col("position")).alias("id"),
    )
    if (
        collision := ids.filter(has_hashed_id)
        .distinct()
        .groupBy("id")
        .count()
        .filter(F.col("count") > 1)
        .first()
    ):
        raise LinkCollisionError(
            f"{collision['count']} area elements have the id {collision.id}; number the documents densely"
        )


def _overwrite_curated(documents: DataFrame, output_folder: str) -> PartitionedTable:
    curated_table = get_curated_table(documents.sparkSession, output_folder)
    curated_table.overwrite(
        curated_rows(documents), partial(_check_id_collisions, documents)
    )
    return curated_table


def curate(
    spark: SparkSession, database: str, table: str, output_folder: str
) -> PartitionedTable:
    """Run the main curation job, reading a raw catalog table and writing to ``output_folder``.

    Each run overwrites the previous output, so reprocessing never creates duplicates. Partitions that no longer
    have rows are removed from the table and logged. If two hashed ids collide, the run fails before writing.
    """
    return _overwrite_curated(
        read_raw_table(spark, database, table, OBSERVATION_PATHS), output_folder
    )


def _has_unparseable_number(element: Column, fields: Mapping[str, DataType]) -> Column:
    """Check for a non-null, non-numeric field. One regex match skips parsing if all are plain numbers or null."""
    joined_values = F.array_join(F.array(*[element[name] for name in fields]), ",", "0")
    all_plain_numbers = joined_values.rlike(
        rf"\A{','.join([_PLAIN_NUMBER] * len(fields))}\z"
    )
    return ~all_plain_numbers & reduce(
        or_,
        [
            element[name].isNotNull()
            & parse_as(element[name], data_type.simpleString()).isNull()
            for name, data_type in fields.items()
        ],
    )


def verdict() -> Column:
    """Return the first validation check that a document fails, or ``ok``.

    ``no_condition`` and ``no_area`` mean that non-strict curation drops the document. ``no_name``,
    ``bad_time`` and ``bad_number`` mean that one of its rows would contain a null instead of a value.
    """
    conditions = F.filter(
        "current_condition", lambda condition: rows_of_condition(condition) > 0
    )
    areas = F.filter("nearest_area", lambda area: rows_of_area(area) > 0)
    area_names = F.flatten(areas["areaName"])["value"]
    has_bad_number = F.exists(
        conditions, lambda condition: _has_unparseable_number(condition, MEASURES)
    ) | F.exists(areas, lambda area: _has_unparseable_number(area, AREA_NUMERIC_FIELDS))
    return (
        F.when(list_length(conditions) == 0, "no_condition")
        .when(list_length(areas) == 0, "no_area")
        .when(
            F.exists(area_names, lambda name: empty_as_null(name).isNull()), "no_name"
        )
        .when(
            F.exists(
                conditions["localObsDateTime"],
                lambda text: parse_twelve_hour_time(text).isNull(),
            ),
            "bad_time",
        )
        .when(has_bad_number, "bad_number")
        .otherwise("ok")
    )


def curate_strictly(
    documents: DataFrame, output_folder: str, quarantine_folder: str
) -> DataFrame:
    """Curate valid documents and write invalid ones, unmodified, to a quarantine table partitioned by verdict.

    Each run overwrites both outputs, so a corrected document is removed from quarantine.
    Returns each document's ``verdict`` and the number of curated rows written for it.
    """
    spark = documents.sparkSession
    is_valid = F.col("verdict") == "ok"
    # Validate each document once. For valid documents, null out the arrays that curation does not read.
    array_cols = [name for name in DOCUMENT.fieldNames() if name in documents.columns]
    pruned_cols = {
        name: F.when(~is_valid, F.col(name))
        for name in array_cols
        if name not in OBSERVATION_LISTS
    }
    rows_written = F.when(is_valid, fanout()).otherwise(0)
    validated_df = materialize(
        documents.withColumn("verdict", verdict()).withColumns(
            {**pruned_cols, "rows_written": rows_written}
        ),
        "judged",
    )
    _overwrite_curated(validated_df.filter(is_valid), output_folder)
    invalid_df = validated_df.filter(~is_valid).drop("rows_written")
    PartitionedTable(
        spark, quarantine_folder, invalid_df.schema, ("verdict",)
    ).overwrite(invalid_df)
    return validated_df.select("document_id", "verdict", "rows_written")


def write_forecasts(documents: DataFrame, output_folder: str) -> PartitionedTable:
    """Flatten the forecasts into a table of hourly slots, partitioned by forecast date."""
    slots = explode_forecast_slots(documents)
    # Each task sees only a few dates, so output files are large enough without a shuffle.
    table = PartitionedTable(
        slots.sparkSession, output_folder, slots.schema, ("forecast_date",)
    )
    with overriding(slots.sparkSession, _FILE_PER_DATE):
        table.overwrite(slots)
    return table


def curate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main curation job on the raw documents and return the 26-column output table."""
    database = scratch_database(spark)
    schema = read_table(spark, data_dir, "raw_documents").schema
    register(
        PartitionedTable(spark, table_path(data_dir, "raw_documents"), schema),
        database,
        RAW_TABLE,
    )
    return curate(
        spark, database, RAW_TABLE, new_scratch_folder(spark, "curated")
    ).scan()


def curate_full_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-partition row counts after each of three full runs into one folder; the last two must match."""
    documents = read_table(spark, data_dir, "raw_documents")
    early_documents = documents.filter(
        F.col("landed_at") < timestamp_literal(datetime(2024, 3, 4, 3))
    )
    early_rows = curated_rows(early_documents)
    all_rows = curated_rows(documents)
    table = get_curated_table(spark, new_scratch_folder(spark, "curated"))
    counts = []
    for run, rows in enumerate([early_rows, all_rows, all_rows], start=1):
        table.overwrite(rows)
        counts.append(
            materialize(
                count_by_partition(
                    table.scan(*CURATED_PARTITION_COLUMNS), f"rows_run{run}"
                ),
                "counts",
            )
        )
    return merge_partition_counts(counts)


def curate_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate only the valid raw documents and return one verdict per document."""
    documents = read_table(spark, data_dir, "raw_documents")
    return curate_strictly(
        documents,
        new_scratch_folder(spark, "curated"),
        new_scratch_folder(spark, "quarantine"),
    )


def curate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forecasts in the raw documents as a table of typed slots and return it."""
    documents = read_table(spark, data_dir, "raw_documents")
    return write_forecasts(documents, new_scratch_folder(spark, "forecasts")).read()
