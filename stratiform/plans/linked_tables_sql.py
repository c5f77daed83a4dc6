"""DuckDB reference SQL for the linked table queries."""

from collections.abc import Iterator

from pyspark.sql.types import ArrayType, StructType

from stratiform.functions.parsing_sql import is_json_object
from stratiform.plans.documents_sql import (
    JSON_VALUES,
    MERGED_PATHS,
    SUCCESSFUL_RESPONSES,
    unnest_observations_sql,
    curated,
)
from stratiform.schemas import RAW_DOCUMENT


def _child_tables_sql(
    parent_table: str, prefix: str, parent_sql: str, schema: StructType
) -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, ArrayType):
            path, element_type = prefix + field.name, field.dataType.elementType
            column_names = ",".join(
                [
                    "id",
                    "index",
                    *[f"{path}.val.{name}" for name in element_type.fieldNames()],
                ]
            )
            length_sql = f"len(element.{field.name})"
            yield f"""
            SELECT 'root_{path}', '{parent_table}', '{column_names}', coalesce(sum({length_sql}), 0)::BIGINT,
                   count(*) FILTER ({length_sql} > 0) FROM {parent_sql}"""
            elements_sql = (
                f"(SELECT unnest(element.{field.name}) AS element FROM {parent_sql})"
            )
            yield from _child_tables_sql(
                f"root_{path}", f"{path}.val.", elements_sql, element_type
            )


RELATIONALIZE_DOCUMENTS = " UNION ALL ".join(
    [
        f"""
        SELECT 'root' AS table_name, NULL::VARCHAR AS parent_table,
               '{",".join(RAW_DOCUMENT.fieldNames())}' AS column_names,
               count(*) AS row_count, NULL::BIGINT AS list_count FROM raw_documents""",
        *_child_tables_sql(
            "root", "", "(SELECT d AS element FROM raw_documents AS d)", RAW_DOCUMENT
        ),
    ]
)

RELATIONALIZE_ROOT = """
SELECT document_id, feed_id, location, fetched_at, landed_at,
       CASE WHEN len(d.current_condition) > 0 THEN document_id END AS current_condition,
       CASE WHEN len(d.nearest_area) > 0 THEN document_id END AS nearest_area,
       CASE WHEN len(d.request) > 0 THEN document_id END AS request,
       CASE WHEN len(d.weather) > 0 THEN document_id END AS weather,
       coalesce(len(d.current_condition), 0) AS condition_rows, coalesce(len(d.nearest_area), 0) AS area_rows,
       coalesce(len(d.request), 0) AS request_rows, coalesce(len(d.weather), 0) AS weather_rows
FROM raw_documents AS d
"""

RELATIONALIZE_CHILD_TABLE = """
SELECT document_id, (a.position - 1)::INTEGER AS area_index, document_id * 256 + area_index AS id,
       (r.position - 1)::INTEGER AS "index", r.element.value AS region
FROM raw_documents AS d,
     unnest(d.nearest_area) WITH ORDINALITY AS a(element, position),
     unnest(a.element.region) WITH ORDINALITY AS r(element, position)
"""

RELATIONALIZE_FORECAST_LEVELS = """
SELECT document_id, (w.position - 1)::INTEGER AS day_index, (s.position - 1)::INTEGER AS slot_index,
       (t.position - 1)::INTEGER AS desc_index, w.element.date AS date_text, s.element.time AS time_text,
       s.element.tempC AS temp_text, t.element.value AS weatherDesc
FROM raw_documents AS d,
     unnest(d.weather) WITH ORDINALITY AS w(element, position),
     unnest(w.element.hourly) WITH ORDINALITY AS s(element, position),
     unnest(s.element.weatherDesc) WITH ORDINALITY AS t(element, position)
"""

RELATIONALIZE_REJOIN = f"""
SELECT document_id, (c.position - 1)::INTEGER AS condition_index, (w.position - 1)::INTEGER AS desc_index,
       (a.position - 1)::INTEGER AS area_index, (n.position - 1)::INTEGER AS name_index,
       (k.position - 1)::INTEGER AS country_index, (r.position - 1)::INTEGER AS region_index,
       c.element.localObsDateTime AS localObsDateTime, c.element.temp_C AS temp_C, w.element.value AS weatherDesc,
       n.element.value AS areaName, k.element.value AS country, r.element.value AS region
FROM {unnest_observations_sql()}
"""

JOIN_COLLISION_RENAME = """
SELECT document_id AS root_nearest_area_id, (a.position - 1)::INTEGER AS root_nearest_area_index,
       document_id * 256 + a.position - 1 AS root_nearest_arearoot_nearest_area_val_areaName_id,
       (n.position - 1)::INTEGER AS root_nearest_arearoot_nearest_area_val_areaName_index,
       document_id * 256 + a.position - 1 AS id, (k.position - 1)::INTEGER AS "index",
       n.element.value AS areaName, k.element.value AS country
FROM raw_documents AS d,
     unnest(d.nearest_area) WITH ORDINALITY AS a(element, position),
     unnest(a.element.areaName) WITH ORDINALITY AS n(element, position),
     unnest(a.element.country) WITH ORDINALITY AS k(element, position)
"""

RELATIONALIZE_DRIFTING_JSON = rf"""
WITH counts AS (
    SELECT path, count(*) AS total, count(*) FILTER (kind <> 'null') AS not_null,
           count(*) FILTER (json_array_length(value) > 0) AS with_elements
    FROM {JSON_VALUES} GROUP BY path
    UNION ALL SELECT '', count(*), 0, 0 FROM {SUCCESSFUL_RESPONSES} WHERE {is_json_object("content")}),
columns_found AS (
    SELECT *, regexp_extract(path, '^.*\[\]') AS rows_path FROM {MERGED_PATHS} WHERE data_type <> 'object')
SELECT CASE WHEN rows_path = '' THEN 'root' ELSE 'root_' || replace(rows_path[:-3], '[]', '.val') END AS table_name,
       replace(columns_found.path, '[]', '.val') AS column_name, coalesce(holders.total, 0) AS row_count,
       CASE WHEN data_type = 'array' THEN counts.with_elements ELSE counts.not_null END AS filled
FROM columns_found JOIN counts USING (path) LEFT JOIN counts AS holders ON holders.path = rows_path
"""

CURATE_LINKED_TABLES = f"SELECT * FROM {curated()}"
