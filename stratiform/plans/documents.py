"""Extract flat, typed observations and forecasts from raw documents.

All transformations are per-document, require no shuffle, and work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratiform.functions.clock import date_of, hours_interval
from stratiform.functions.links import link_id
from stratiform.functions.parsing import empty_as_null, parse_date, parse_slot_time
from stratiform.operators.flatten import element_position, unnest
from stratiform.operators.mapping import (
    FieldMapping,
    with_pushdown_barrier,
    build_mapped_columns,
    extract_typed_field,
)
from stratiform.schemas import (
    AREA_NAME_FIELDS,
    AREA_NUMERIC_FIELDS,
    CURATED_COLUMNS,
    DOCUMENT,
    MEASURES,
)

OBSERVATION_MAPPING = (
    FieldMapping(
        "current_condition.localObsDateTime", "localObsTimeStamp", "timestamp_12h"
    ),
    *(
        FieldMapping(f"current_condition.{name}", name, dtype.simpleString())
        for name, dtype in MEASURES.items()
    ),
    FieldMapping("current_condition.weatherDesc.value", "weatherDesc", "string"),
    *(
        FieldMapping(f"nearest_area.{name}.value", name, "string")
        for name in AREA_NAME_FIELDS
    ),
    *(
        FieldMapping(f"nearest_area.{name}", name, dtype.simpleString())
        for name, dtype in AREA_NUMERIC_FIELDS.items()
    ),
)
OBSERVATION_FIELDS = {field.target: field for field in OBSERVATION_MAPPING}

# The source field paths that curation reads.
OBSERVATION_PATHS = tuple(field.source for field in OBSERVATION_MAPPING)

SLOT_MAPPING = (
    FieldMapping("tempC", "tempC", "int"),
    FieldMapping("humidity", "humidity", "int"),
    FieldMapping("precipMM", "precipMM", "float"),
    FieldMapping("chanceofrain", "chanceofrain", "int"),
    FieldMapping("windspeedKmph", "windspeedKmph", "int"),
    FieldMapping("weatherDesc.value", "weatherDesc", "string"),
)

# Each curated row combines one element from each of these arrays. A null or empty array yields no row.
OBSERVATION_LISTS = (
    "current_condition",
    "current_condition.weatherDesc",
    "nearest_area",
    "nearest_area.areaName",
    "nearest_area.country",
    "nearest_area.region",
)


def curated_rows(
    documents: DataFrame, columns: Sequence[str] = CURATED_COLUMNS, outer: bool = False
) -> DataFrame:
    """Explode each document into one typed row per combination of elements from its six observation arrays.

    ``columns`` may include curated columns, ``weatherDesc`` and flat columns of ``documents``; only the
    required source fields are read. ``id`` identifies the row's source area element, and ``index``
    is the position of its region. Invalid values become null and never cause a row to be dropped.

    With ``outer``, a null or empty array is treated as a single null element, so every document is kept. Two flags
    are then appended: ``is_curated`` marks rows with no such padding, and ``is_first`` exactly one row per document.
    """
    required_cols = (
        {*columns, "localObsTimeStamp"} if "localObsDate" in columns else set(columns)
    )
    fields = [field for field in OBSERVATION_MAPPING if field.target in required_cols]
    passthrough_cols = [
        name
        for name in documents.columns
        if name in required_cols or name == "document_id"
    ]
    flat_df = unnest(
        documents,
        [*OBSERVATION_LISTS, *(field.source for field in fields)],
        passthrough_cols,
        outer,
    )
    flags = _build_outer_flags() if outer else {}
    typed_df = flat_df.select(
        *passthrough_cols,
        link_id(F.col("document_id"), element_position("nearest_area")).alias("id"),
        element_position("nearest_area.region").alias("index"),
        *build_mapped_columns(flat_df.schema, fields),
        *[flag.alias(name) for name, flag in flags.items()],
    )
    return with_partition_values(typed_df).select(*columns, *flags)


def _build_outer_flags() -> dict[str, Column]:
    positions = [element_position(path) for path in OBSERVATION_LISTS]
    return {
        "is_curated": reduce(and_, [position.isNotNull() for position in positions]),
        "is_first": F.greatest(*positions, F.lit(0)) == 0,
    }


def with_partition_values(typed_df: DataFrame) -> DataFrame:
    """Add ``localObsDate`` to typed observations and replace an empty ``areaName`` with null."""
    partition_values = {}
    if "areaName" in typed_df.columns:
        partition_values["areaName"] = empty_as_null(F.col("areaName"))
    if "localObsTimeStamp" in typed_df.columns:
        partition_values["localObsDate"] = date_of(F.col("localObsTimeStamp"))
    return typed_df.withColumns(partition_values)


def primary_field(name: str) -> Column:
    """Extract a typed observation field, taking the first element of every array on its path."""
    field = OBSERVATION_FIELDS[name]
    return extract_typed_field(DOCUMENT, field.source, field.type)


def primary_fields(*names: str) -> list[Column]:
    """Extract several fields as in :func:`primary_field`, each aliased to its name."""
    return build_mapped_columns(DOCUMENT, [OBSERVATION_FIELDS[name] for name in names])


def primary_area_name() -> Column:
    """Return the first name of a document's first area, or null if it is missing or empty."""
    return empty_as_null(primary_field("areaName"))


def select_primary_observations(
    documents: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Select the primary ``areaName`` and ``localObsTimeStamp``, plus ``extra_cols``, from documents with both."""
    parsed_df = documents.select(
        primary_area_name().alias("areaName"),
        *primary_fields("localObsTimeStamp"),
        *extra_cols,
    )
    return with_pushdown_barrier(parsed_df).dropna(
        subset=["areaName", "localObsTimeStamp"]
    )


def explode_forecast_slots(documents: DataFrame) -> DataFrame:
    """Explode each document's forecast into one typed row per non-null hourly slot."""
    slot = F.col("slot")
    days = documents.select(
        "document_id",
        primary_area_name().alias("areaName"),
        "fetched_at",
        F.posexplode("weather").alias("day_index", "day"),
    ).withColumn("forecast_date", parse_date(F.col("day.date")))
    slots = days.select(
        "*", F.posexplode("day.hourly").alias("slot_index", "slot")
    ).filter(slot.isNotNull())
    return slots.select(
        "document_id",
        "day_index",
        "slot_index",
        "areaName",
        "fetched_at",
        "forecast_date",
        slot_timestamp(F.col("forecast_date"), slot["time"]).alias("valid_at"),
        *[
            extract_typed_field(slots.schema, f"slot.{source}", dtype).alias(name)
            for source, name, dtype in SLOT_MAPPING
        ],
    )


def slot_timestamp(forecast_date: Column, time: Column) -> Column:
    """Return the local timestamp of a forecast slot, or null if its date or raw ``time`` is invalid."""
    return forecast_date.cast("timestamp_ntz") + parse_slot_time(time)


def is_late() -> Column:
    """Check whether a document landed more than an hour after it was fetched."""
    return F.col("landed_at") > F.col("fetched_at") + hours_interval(1)


def list_length(values: Column) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(values), F.lit(0)).cast("bigint")


def _total(array_col: str, count_rows: Callable[[Column], Column]) -> Column:
    total = F.aggregate(
        array_col,
        F.lit(0).cast("bigint"),
        lambda acc, element: acc + count_rows(element),
    )
    return F.coalesce(total, F.lit(0))


def rows_of_condition(condition: Column) -> Column:
    """Count the rows that one ``current_condition`` element explodes into."""
    return list_length(condition["weatherDesc"])


def rows_of_area(area: Column) -> Column:
    """Count the rows that one ``nearest_area`` element explodes into."""
    return (
        list_length(area["areaName"])
        * list_length(area["country"])
        * list_length(area["region"])
    )


def condition_rows() -> Column:
    """Count the rows that all ``current_condition`` elements of a document explode into."""
    return _total("current_condition", rows_of_condition)


def fanout() -> Column:
    """Count the rows that :func:`curated_rows` would produce for a document, without exploding it."""
    return condition_rows() * _total("nearest_area", rows_of_area)
