"""Relationalize nested documents into linked flat tables, and query those tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.functions.json_text import with_parsed_json
from stratiform.functions.names import column, make_unique_name
from stratiform.operators.inference import infer_schema
from stratiform.operators.mapping import FieldMapping, apply_mapping
from stratiform.operators.relationalize import (
    LinkedTable,
    join_linked_tables,
    relationalize,
    write_linked_tables,
)
from stratiform.plans.documents import (
    OBSERVATION_MAPPING,
    list_length,
    with_partition_values,
)
from stratiform.plans.ingest import select_successful_bodies
from stratiform.schemas import CURATED_COLUMNS
from stratiform.session import literal_names
from stratiform.sources.storage import materialize, new_scratch_folder
from stratiform.sources.tables import read_table

OBSERVATION_TABLES = (
    "root",
    "root_current_condition",
    "root_current_condition.val.weatherDesc",
    "root_nearest_area",
    "root_nearest_area.val.areaName",
    "root_nearest_area.val.country",
    "root_nearest_area.val.region",
)
FORECAST_TABLES = (
    "root",
    "root_weather",
    "root_weather.val.hourly",
    "root_weather.val.hourly.val.weatherDesc",
)


def summarize_tables(tables: Mapping[str, LinkedTable]) -> DataFrame:
    """Return one row per table with its parent, column names, row count and number of source arrays."""

    def summarize_table(table: LinkedTable) -> DataFrame:
        # Each exploded array has exactly one row at index 0, so distinct ids can be counted without a shuffle.
        list_count = (
            F.count_if(F.col("index") == 0)
            if table.parent
            else F.lit(None).cast("bigint")
        )
        return table.frame.select(
            F.lit(table.name).alias("table_name"),
            F.lit(table.parent).cast("string").alias("parent_table"),
            F.lit(",".join(table.frame.columns)).alias("column_names"),
            F.count("*").alias("row_count"),
            list_count.alias("list_count"),
        )

    return reduce(DataFrame.union, map(summarize_table, tables.values()))


def summarize_columns(tables: Mapping[str, LinkedTable]) -> DataFrame:
    """Return the row count and non-null count for each document column of each table."""

    def count_non_nulls(table: LinkedTable) -> DataFrame:
        data_columns = table.frame.columns[2:] if table.parent else table.frame.columns
        non_null_counts = [
            F.struct(F.lit(name), F.count(column(name))) for name in data_columns
        ]
        counts = table.frame.agg(
            F.count("*").alias("row_count"),
            F.array(*non_null_counts)
            .cast("array<struct<column_name:string,filled:bigint>>")
            .alias("columns"),
        )
        return counts.select(F.inline("columns"), "row_count").select(
            F.lit(table.name).alias("table_name"), "column_name", "row_count", "filled"
        )

    return reduce(DataFrame.union, map(count_non_nulls, tables.values()))


def relationalize_json(
    bodies: DataFrame, key_column: str, json_column: str
) -> dict[str, LinkedTable]:
    """Relationalize the JSON objects in ``json_column`` into linked tables using an inferred schema.

    ``key_column`` is an integer column that identifies a body; duplicate rows are dropped. The parsed bodies
    are materialized to scratch storage, so each table reads only its own columns. Field names may differ
    only by case, so use the tables within :func:`stratiform.session.literal_names`.
    """
    schema = infer_schema(bodies, json_column)
    key_alias = make_unique_name("_key", schema.fieldNames())
    with literal_names(bodies.sparkSession):
        deduplicated = bodies.select(column(key_column), column(json_column)).distinct()
        decoded = with_parsed_json(deduplicated, json_column, "_body", schema).filter(
            F.col("_body").isNotNull()
        )
        documents = materialize(
            decoded.select(column(key_column).alias(key_alias), "_body.*"), "documents"
        )
        return relationalize(documents, key_alias, keep_key=False)


def curate_from_linked_tables(tables: Mapping[str, LinkedTable]) -> DataFrame:
    """Build curated rows from documents that were stored or corrected as linked tables.

    The result matches :func:`stratiform.plans.documents.curated_rows`, including ids.
    """
    joined = join_linked_tables({name: tables[name] for name in OBSERVATION_TABLES})
    mapping = [
        FieldMapping("nearest_area.val.region.id", "id", "bigint"),
        FieldMapping("nearest_area.val.region.index", "index", "int"),
        *(
            field._replace(source=field.source.replace(".", ".val."))
            for field in OBSERVATION_MAPPING
        ),
    ]
    return with_partition_values(apply_mapping(joined, mapping)).select(
        *CURATED_COLUMNS
    )


def _relationalize_raw_documents(
    spark: SparkSession, data_dir: str, table_names: Sequence[str] | None
) -> dict[str, LinkedTable]:
    return relationalize(
        read_table(spark, data_dir, "raw_documents"), "document_id", only=table_names
    )


def _stage_linked_tables(
    spark: SparkSession, data_dir: str, table_names: Sequence[str] | None = None
) -> dict[str, LinkedTable]:
    return write_linked_tables(
        _relationalize_raw_documents(spark, data_dir, table_names).values(),
        new_scratch_folder(spark, "linked"),
    )


def _select_renamed(df: DataFrame, source_by_alias: Mapping[str, str]) -> DataFrame:
    return df.select(
        *[column(source).alias(alias) for alias, source in source_by_alias.items()]
    )


def relationalize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationalize the raw documents into a staging folder and summarize the resulting tables."""
    return summarize_tables(_stage_linked_tables(spark, data_dir))


def relationalize_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root table of the raw documents, with the child row count for each foreign key."""
    array_by_count_column = {
        "condition_rows": "current_condition",
        "area_rows": "nearest_area",
        "request_rows": "request",
        "weather_rows": "weather",
    }
    documents = read_table(spark, data_dir, "raw_documents")
    with_counts = documents.withColumns(
        {
            name: list_length(F.col(source))
            for name, source in array_by_count_column.items()
        }
    )
    return relationalize(with_counts, "document_id")["root"].frame


def relationalize_child_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the region child table by name, with each row's source document id and area index."""
    table_name = "root_nearest_area.val.region"
    return _relationalize_raw_documents(spark, data_dir, [table_name])[
        table_name
    ].traced.select(
        F.col("origin").alias("document_id"),
        F.col("positions")[0].alias("area_index"),
        "id",
        "index",
        column("nearest_area.val.region.val.value").alias("region"),
    )


def relationalize_forecast_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every forecast description, joined to the staged root, day and hourly slot tables."""
    source_by_alias = {
        "document_id": "document_id",
        "day_index": "weather.index",
        "slot_index": "weather.val.hourly.index",
        "desc_index": "weather.val.hourly.val.weatherDesc.index",
        "date_text": "weather.val.date",
        "time_text": "weather.val.hourly.val.time",
        "temp_text": "weather.val.hourly.val.tempC",
        "weatherDesc": "weather.val.hourly.val.weatherDesc.val.value",
    }
    return _select_renamed(
        join_linked_tables(
            _stage_linked_tables(spark, data_dir, FORECAST_TABLES),
            columns=list(source_by_alias.values()),
        ),
        source_by_alias,
    )


def relationalize_rejoin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the seven staged observation tables back into flat observation rows."""
    return _select_renamed(
        join_linked_tables(_stage_linked_tables(spark, data_dir, OBSERVATION_TABLES)),
        {
            "document_id": "document_id",
            "condition_index": "current_condition.index",
            "desc_index": "current_condition.val.weatherDesc.index",
            "area_index": "nearest_area.index",
            "name_index": "nearest_area.val.areaName.index",
            "country_index": "nearest_area.val.country.index",
            "region_index": "nearest_area.val.region.index",
            "localObsDateTime": "current_condition.val.localObsDateTime",
            "temp_C": "current_condition.val.temp_C",
            "weatherDesc": "current_condition.val.weatherDesc.val.value",
            "areaName": "nearest_area.val.areaName.val.value",
            "country": "nearest_area.val.country.val.value",
            "region": "nearest_area.val.region.val.value",
        },
    )


def curate_linked_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 26 curated columns from the staged linked tables instead of the nested documents."""
    return curate_from_linked_tables(
        _stage_linked_tables(spark, data_dir, OBSERVATION_TABLES)
    )


def join_collision_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join areas to their names and countries, keeping the ``id`` and ``index`` columns of all three tables."""
    child_names = ("root_nearest_area.val.areaName", "root_nearest_area.val.country")
    tables = _relationalize_raw_documents(spark, data_dir, child_names)
    joined = tables["root_nearest_area"]
    for name in child_names:
        # Avoid a broadcast join: the size of the documents is a poor estimate of their exploded arrays' size.
        child = replace(tables[name], frame=tables[name].frame.hint("merge"))
        joined = joined.join(child, [child.link], ["id"])
    key_columns = [
        name
        for name in joined.frame.columns
        if name.rpartition(".")[2] in ("id", "index")
    ]
    return _select_renamed(
        joined.frame,
        {name.replace(".", "_"): name for name in key_columns}
        | {
            name: f"nearest_area.val.{name}.val.value"
            for name in ("areaName", "country")
        },
    )


def relationalize_drifting_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationalize the response bodies using their inferred schema and report non-null counts per column."""
    bodies = select_successful_bodies(read_table(spark, data_dir, "fetch_responses"))
    tables = relationalize_json(bodies, "response_id", "content")
    with literal_names(spark):
        staged_tables = write_linked_tables(
            tables.values(), new_scratch_folder(spark, "linked")
        )
        return materialize(summarize_columns(staged_tables), "columns")
