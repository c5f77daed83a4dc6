"""DuckDB SQL fragments for observations, forecasts and JSON values, shared by the reference queries."""

import json

from pyspark.sql.types import ArrayType, DataType, StructType

from stratiform.functions.parsing_sql import (
    calendar_date,
    integer,
    is_json_object,
    real,
    twelve_hour_time,
)
from stratiform.schemas import DOCUMENT, FLOAT, MEASURES


def unnest_observations_sql(documents: str = "raw_documents") -> str:
    """Build a FROM clause with one row per combination of elements from the six observation arrays."""
    return f"""
    {documents} AS d,
    unnest(d.current_condition) WITH ORDINALITY AS c(element, position),
    unnest(c.element.weatherDesc) WITH ORDINALITY AS w(element, position),
    unnest(d.nearest_area) WITH ORDINALITY AS a(element, position),
    unnest(a.element.areaName) WITH ORDINALITY AS n(element, position),
    unnest(a.element.country) WITH ORDINALITY AS k(element, position),
    unnest(a.element.region) WITH ORDINALITY AS r(element, position)
    """


def curated(*extra_exprs: str, documents: str = "raw_documents") -> str:
    """Build a subquery that selects the 26 curated columns, followed by ``extra_exprs``."""
    measures = [
        f"{(real if dtype == FLOAT else integer)(f'c.element.{name}')} AS {name}"
        for name, dtype in MEASURES.items()
    ]
    return f"""(
    SELECT d.document_id * 256 + a.position - 1 AS id, (r.position - 1)::INTEGER AS "index",
           {twelve_hour_time("c.element.localObsDateTime")} AS localObsTimeStamp,
           localObsTimeStamp::DATE AS localObsDate,
           {", ".join(measures)},
           nullif(n.element.value, '') AS areaName, r.element.value AS region, k.element.value AS country,
           {real("a.element.latitude")} AS latitude, {real("a.element.longitude")} AS longitude,
           {integer("a.element.population", "BIGINT")} AS population, {", ".join(extra_exprs)}
    FROM {unnest_observations_sql(documents)})"""


def _to_json_structure(data_type: DataType) -> dict | list | str:
    if isinstance(data_type, StructType):
        return {field.name: _to_json_structure(field.dataType) for field in data_type}
    return (
        [_to_json_structure(data_type.elementType)]
        if isinstance(data_type, ArrayType)
        else "VARCHAR"
    )


def decode_responses_sql(responses: str) -> str:
    """Build a subquery that parses ``responses`` into raw documents, skipping bodies that are not JSON objects."""
    return f"""(
    SELECT response_id AS document_id, location,
           unnest(json_transform(CASE WHEN json_valid(content) THEN content END, '{json.dumps(_to_json_structure(DOCUMENT))}'))
    FROM {responses} WHERE {is_json_object("content")})"""


PRIMARY_AREA_NAME = "nearest_area[1].areaName[1].value"
PRIMARY_TIME = twelve_hour_time("current_condition[1].localObsDateTime")
PRIMARY_TEMP = integer("current_condition[1].temp_C")
PRIMARY_DESCRIPTION = "current_condition[1].weatherDesc[1].value"

STORED_HISTORY = (
    "(SELECT * REPLACE (nullif(areaName, '') AS areaName) FROM curated_history)"
)

SUCCESSFUL_RESPONSES = "(SELECT DISTINCT * FROM fetch_responses WHERE status = 200)"

FORECAST_SLOTS = rf"""(
SELECT document_id, (w.position - 1)::INTEGER AS day_index, (s.position - 1)::INTEGER AS slot_index,
       nullif({PRIMARY_AREA_NAME}, '') AS areaName, fetched_at, {calendar_date("w.element.date")} AS forecast_date,
       CASE WHEN regexp_full_match(s.element.time, '\d{{1,4}}')
            THEN try_strptime(forecast_date || ' ' || lpad(s.element.time, 4, '0'), '%Y-%m-%d %H%M') END AS valid_at,
       {integer("s.element.tempC")} AS tempC, {integer("s.element.humidity")} AS humidity,
       {real("s.element.precipMM")} AS precipMM, {integer("s.element.chanceofrain")} AS chanceofrain,
       {integer("s.element.windspeedKmph")} AS windspeedKmph, s.element.weatherDesc[1].value AS weatherDesc
FROM raw_documents AS d,
     unnest(d.weather) WITH ORDINALITY AS w(element, position),
     unnest(w.element.hourly) WITH ORDINALITY AS s(element, position)
WHERE s.element IS NOT NULL)"""

# Every value in the parseable bodies, with its indexed ``place`` (``weather[0].date``) and ``path`` (``weather[].date``).
JSON_VALUES = f"""(
WITH RECURSIVE nodes AS (
    SELECT response_id, received_at, '' AS place, '' AS path, TRY_CAST(content AS JSON) AS value
    FROM {SUCCESSFUL_RESPONSES} WHERE {is_json_object("content")}
    UNION ALL
    SELECT response_id, received_at, place || coalesce('.' || name, '[' || position || ']'),
           path || coalesce('.' || name, '[]'), coalesce(child, 'null')
    FROM (
        SELECT response_id, received_at, place, path, unnest(json_keys(value)) AS name,
               unnest(range(json_array_length(value)::BIGINT)) AS position,
               unnest(json_extract(value, '$.*') || json_extract(value, '$[*]')) AS child
        FROM nodes WHERE json_type(value) IN ('OBJECT', 'ARRAY')))
SELECT response_id, received_at, place[2:] AS place, path[2:] AS path, value, json_type(value) AS type,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS kind
FROM nodes WHERE nodes.path <> '')"""

# Every path in the merged schema with its data type, including arrays and objects.
MERGED_PATHS = f"""(
WITH merged AS (
    SELECT path,
           CASE WHEN count(DISTINCT kind) FILTER (kind <> 'null') <> 1 THEN 'string'
                WHEN bool_or(type = 'DOUBLE' OR (kind = 'number' AND TRY_CAST(value AS BIGINT) IS NULL)) THEN 'double'
                ELSE replace(min(kind) FILTER (kind <> 'null'), 'number', 'bigint') END AS data_type
    FROM {JSON_VALUES} GROUP BY path)
SELECT * FROM merged AS inner_path
WHERE NOT EXISTS (
    SELECT 1 FROM merged AS outer_path
    WHERE outer_path.data_type = 'string'
      AND (starts_with(inner_path.path, outer_path.path || '.')
           OR starts_with(inner_path.path, outer_path.path || '['))))"""
