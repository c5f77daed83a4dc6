"""Flatten, map and prune the raw documents into alternatives to the curated view."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.functions.clock import date_of
from stratiform.functions.names import column
from stratiform.operators.flatten import flatten_structs, element_position, unnest
from stratiform.operators.mapping import FieldMapping, apply_mapping, drop_fields
from stratiform.plans.documents import OBSERVATION_FIELDS, OBSERVATION_LISTS
from stratiform.sources.partitioned import PartitionedTable
from stratiform.sources.storage import new_scratch_folder
from stratiform.sources.tables import read_table

# Mapping for a one-row-per-document summary. Gusts are mapped although the provider does not send them yet.
DIGEST_MAPPING = (
    FieldMapping("document_id", "document_id", "bigint"),
    FieldMapping("nearest_area.areaName.value", "area", "string"),
    FieldMapping("nearest_area.latitude", "lat", "float"),
    FieldMapping("nearest_area.population", "people", "bigint"),
    FieldMapping("current_condition.temp_C", "temp_whole", "int"),
    FieldMapping("current_condition.temp_C", "temp_exact", "double"),
    FieldMapping("current_condition.pressureInches", "pressure_inches", "double"),
    FieldMapping("current_condition.visibility", "visibility_km", "int"),
    FieldMapping("weather.date", "forecast_from", "date"),
    FieldMapping("current_condition.gustKmph", "gust", "int"),
)

# Document fields that curation never reads.
UNUSED_FIELDS = (
    "request",
    "weather",
    "current_condition.weatherIconUrl",
    "nearest_area.weatherUrl",
)


def flatten_all(documents: DataFrame) -> DataFrame:
    """Outer-explode the observation arrays into rows of raw strings, including the rows that curation drops.

    A null or empty array is treated as a single null element, so every document produces a row;
    ``complete`` flags the rows that have no such placeholder.
    """
    field_names = (
        "localObsTimeStamp",
        "temp_C",
        "weatherDesc",
        "areaName",
        "country",
        "region",
    )
    source_paths = [OBSERVATION_FIELDS[name].source for name in field_names]
    is_complete = reduce(
        and_, [element_position(path).isNotNull() for path in OBSERVATION_LISTS]
    )
    return unnest(documents, source_paths, ["document_id"], outer=True).select(
        "document_id",
        *[column(source).alias(source.split(".")[1]) for source in source_paths],
        is_complete.alias("complete"),
    )


def flatten_primary(documents: DataFrame) -> DataFrame:
    """Return one row per document with every field of its first condition and area as a raw string.

    Columns are derived from the schema, so new provider fields appear without a code change.
    """
    array_columns = [name for name in OBSERVATION_LISTS if name in documents.columns]
    return flatten_structs(
        documents.select("document_id", *array_columns),
        separator="_",
        first_elements=True,
    )


def archive_pruned_documents(
    documents: DataFrame, archive_folder: str
) -> PartitionedTable:
    """Archive documents with only the fields curation needs, so it can be rerun after the originals expire."""
    pruned = drop_fields(documents, UNUSED_FIELDS).withColumn(
        "fetch_date", date_of(F.col("fetched_at"))
    )
    archive = PartitionedTable(
        documents.sparkSession, archive_folder, pruned.schema, ("fetch_date",)
    )
    archive.append_unseen(pruned, ["document_id"])
    return archive


def flatten_keep_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw documents, keeping those with null or empty arrays."""
    return flatten_all(read_table(spark, data_dir, "raw_documents"))


def apply_field_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed summary row for each raw document using ``DIGEST_MAPPING``."""
    return apply_mapping(read_table(spark, data_dir, "raw_documents"), DIGEST_MAPPING)


def flatten_main_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each raw document's primary condition and area into one wide row of raw strings."""
    return flatten_primary(read_table(spark, data_dir, "raw_documents"))


def drop_unread_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw documents without the fields curation ignores, and return each pruned body as JSON."""
    archive = archive_pruned_documents(
        read_table(spark, data_dir, "raw_documents"),
        new_scratch_folder(spark, "archive"),
    )
    body_json = F.to_json(
        F.struct("current_condition", "nearest_area"), {"ignoreNullFields": "false"}
    )
    return archive.read().select("document_id", "fetch_date", body_json.alias("body"))
