"""DuckDB SQL for the reshaped views of the raw documents."""

from stratiform.functions.parsing_sql import calendar_date, integer, real
from stratiform.plans.documents_sql import PRIMARY_AREA_NAME, PRIMARY_TEMP
from stratiform.schemas import AREA, CONDITION, VALUE_LIST


def _unnest_outer_sql(array_expr: str) -> str:
    return f"unnest(CASE WHEN len({array_expr}) > 0 THEN {array_expr} ELSE [NULL] END)"


FLATTEN_KEEP_INCOMPLETE = f"""
SELECT document_id, c.element.localObsDateTime AS localObsDateTime, c.element.temp_C AS temp_C,
       w.element.value AS weatherDesc, n.element.value AS areaName, k.element.value AS country,
       r.element.value AS region,
       coalesce(len(c.element.weatherDesc) * len(a.element.areaName) * len(a.element.country)
                * len(a.element.region), 0) > 0 AS complete
FROM raw_documents AS d,
     {_unnest_outer_sql("d.current_condition")} AS c(element), {_unnest_outer_sql("c.element.weatherDesc")} AS w(element),
     {_unnest_outer_sql("d.nearest_area")} AS a(element), {_unnest_outer_sql("a.element.areaName")} AS n(element),
     {_unnest_outer_sql("a.element.country")} AS k(element), {_unnest_outer_sql("a.element.region")} AS r(element)
"""

APPLY_FIELD_MAPPING = f"""
SELECT document_id, {PRIMARY_AREA_NAME} AS area, {real("nearest_area[1].latitude")} AS lat,
       {integer("nearest_area[1].population", "BIGINT")} AS people, {PRIMARY_TEMP} AS temp_whole,
       {real("current_condition[1].temp_C", "DOUBLE")} AS temp_exact,
       {real("current_condition[1].pressureInches", "DOUBLE")} AS pressure_inches,
       {integer("current_condition[1].visibility")} AS visibility_km,
       {calendar_date("weather[1].date")} AS forecast_from, NULL::INTEGER AS gust
FROM raw_documents
"""

_PRIMARY_FIELDS = [
    (
        f"{column}[1].{field.name}[1].value AS {column}_{field.name}_value"
        if field.dataType == VALUE_LIST
        else f"{column}[1].{field.name} AS {column}_{field.name}"
    )
    for column, element_schema in (
        ("current_condition", CONDITION),
        ("nearest_area", AREA),
    )
    for field in element_schema
]

FLATTEN_MAIN_FIELDS = (
    f"SELECT document_id, {', '.join(_PRIMARY_FIELDS)} FROM raw_documents"
)


def _drop_urls_sql(column: str, fields: list[str]) -> str:
    struct_args = ", ".join(
        f"{field} := element.{field}" for field in fields if not field.endswith("Url")
    )
    return f"{column} := [CASE WHEN element IS NOT NULL THEN struct_pack({struct_args}) END FOR element IN {column}]"


DROP_UNREAD_FIELDS = f"""
SELECT document_id, fetched_at::DATE AS fetch_date,
       to_json(struct_pack({_drop_urls_sql("current_condition", CONDITION.fieldNames())},
                           {_drop_urls_sql("nearest_area", AREA.fieldNames())}))::VARCHAR AS body
FROM raw_documents
"""
