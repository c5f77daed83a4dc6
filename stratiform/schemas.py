"""Schemas for weather documents and the curated table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def build_struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas``, followed by ``fields`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def prune_schema(data_type: DataType, paths: Iterable[str]) -> DataType:
    """Prune ``data_type`` to the fields at the dotted ``paths``, recursing into array elements."""
    if isinstance(data_type, ArrayType):
        return ArrayType(prune_schema(data_type.elementType, paths))
    subpaths: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths.setdefault(name, []).append(subpath)
    if "" in subpaths or not isinstance(data_type, StructType):
        return data_type
    selected_fields = [field for field in data_type if field.name in subpaths]
    return StructType(
        [
            StructField(field.name, prune_schema(field.dataType, subpaths[field.name]))
            for field in selected_fields
        ]
    )


# Observation measures: the provider's field names mapped to their curated types.
MEASURES = {
    "FeelsLikeC": INT,
    "FeelsLikeF": INT,
    "cloudcover": INT,
    "humidity": INT,
    "precipInches": FLOAT,
    "precipMM": FLOAT,
    "pressure": INT,
    "pressureInches": INT,
    "temp_C": INT,
    "temp_F": INT,
    "uvIndex": INT,
    "visibility": INT,
    "visibilityMiles": INT,
    "winddirDegree": INT,
    "windspeedKmph": INT,
    "windspeedMiles": INT,
}

# The provider's name fields and numeric fields for an area.
AREA_NAME_FIELDS = ("areaName", "region", "country")
AREA_NUMERIC_FIELDS = {"latitude": FLOAT, "longitude": FLOAT, "population": BIGINT}

VALUE_LIST = ArrayType(build_struct(value=TEXT))

CONDITION = build_struct(
    localObsDateTime=TEXT,
    **dict.fromkeys(MEASURES, TEXT),
    weatherDesc=VALUE_LIST,
    weatherIconUrl=VALUE_LIST,
)
AREA = build_struct(
    **dict.fromkeys(AREA_NAME_FIELDS, VALUE_LIST),
    **dict.fromkeys(AREA_NUMERIC_FIELDS, TEXT),
    weatherUrl=VALUE_LIST,
)
FORECAST_SLOT = build_struct(
    time=TEXT,
    tempC=TEXT,
    humidity=TEXT,
    precipMM=TEXT,
    chanceofrain=TEXT,
    windspeedKmph=TEXT,
    weatherDesc=VALUE_LIST,
)
FORECAST_DAY = build_struct(
    date=TEXT, maxtempC=TEXT, mintempC=TEXT, hourly=ArrayType(FORECAST_SLOT)
)

# Response body schema. All scalars are strings until they are cast during curation.
DOCUMENT = build_struct(
    current_condition=ArrayType(CONDITION),
    nearest_area=ArrayType(AREA),
    request=ArrayType(build_struct(query=TEXT, type=TEXT)),
    weather=ArrayType(FORECAST_DAY),
)

# Fetch log schema. ``content`` is the raw response body, and ``status`` is null after a timeout.
FETCH_RESPONSE = build_struct(
    response_id=BIGINT,
    feed_id=BIGINT,
    location=TEXT,
    event_time=TEXT,
    received_at=TIMESTAMP,
    status=INT,
    content=TEXT,
)

# Raw table schema: provenance columns followed by the document fields.
PROVENANCE = build_struct(
    document_id=BIGINT,
    feed_id=BIGINT,
    location=TEXT,
    fetched_at=TIMESTAMP,
    landed_at=TIMESTAMP,
)
RAW_DOCUMENT = build_struct(PROVENANCE, DOCUMENT)

CURATED = build_struct(
    id=BIGINT,
    index=INT,
    localObsTimeStamp=TIMESTAMP,
    localObsDate=DATE,
    **MEASURES,
    **dict.fromkeys(AREA_NAME_FIELDS, TEXT),
    **AREA_NUMERIC_FIELDS,
)
CURATED_COLUMNS = tuple(CURATED.fieldNames())
CURATED_PARTITION_COLUMNS = ("areaName", "localObsDate")
