"""DuckDB reference queries for the audits."""

from stratiform.functions.parsing_sql import (
    NUMBER_PATTERN,
    integer,
    real,
    twelve_hour_time,
)
from stratiform.plans.documents_sql import unnest_observations_sql, curated
from stratiform.schemas import AREA_NUMERIC_FIELDS, MEASURES


def _cast_outcomes_sql(array_col: str, field: str, type_name: str) -> str:
    return f"""
    SELECT '{field}' AS field, '{type_name}' AS target_type, count(*) AS total,
           count(*) FILTER (outcome = 1) AS missing, count(*) FILTER (outcome = 2) AS not_number,
           count(*) FILTER (outcome = 3) AS overflow, count(*) FILTER (outcome = 4) AS truncated,
           count(*) FILTER (outcome = 5) AS clean
    FROM (
        SELECT element.{field} AS raw, {real("raw") if type_name == "float" else integer("raw", type_name)} AS typed,
               CASE WHEN raw IS NULL THEN 1 WHEN NOT regexp_full_match(raw, {NUMBER_PATTERN}) THEN 2 WHEN typed IS NULL THEN 3
                    WHEN '{type_name}' <> 'float' AND typed <> TRY_CAST(raw AS DECIMAL(38, 18)) THEN 4
                    ELSE 5 END AS outcome
        FROM (SELECT unnest({array_col}) AS element FROM raw_documents) WHERE element IS NOT NULL)"""


CAST_LOSS_AUDIT = " UNION ALL ".join(
    _cast_outcomes_sql(array_col, field, dtype.simpleString())
    for array_col, fields in (
        ("current_condition", MEASURES),
        ("nearest_area", AREA_NUMERIC_FIELDS),
    )
    for field, dtype in fields.items()
)

OBSERVATION_TIME_AUDIT = f"""
WITH times AS (
    SELECT location, fetched_at, element.localObsDateTime AS raw, {twelve_hour_time("raw")} - fetched_at AS lead
    FROM raw_documents, unnest(current_condition) AS conditions(element))
SELECT location, fetched_at::DATE AS fetch_date, count(*) - count(raw) AS missing,
       count(raw) - count(lead) AS unreadable, count(*) FILTER (lead > to_hours(14)) AS in_future,
       count(*) FILTER (lead < to_hours(-36)) AS outdated, count(lead) - in_future - outdated AS credible
FROM times GROUP BY location, fetch_date
"""

DOCUMENT_FANOUT_AUDIT = f"""
WITH made AS (
    SELECT document_id, count(*) AS row_count, count(DISTINCT (a.position, r.position)) AS identities
    FROM {unnest_observations_sql()} GROUP BY ALL)
SELECT location, coalesce(row_count, 0) AS fanout, count(*) AS documents,
       coalesce(sum(row_count), 0)::BIGINT AS curated_rows,
       count(*) FILTER (identities < row_count) AS ambiguous_documents
FROM raw_documents LEFT JOIN made USING (document_id) GROUP BY ALL
"""

CURATED_QUALITY_AUDIT = """
SELECT areaName, rule_name, count(*) FILTER (holds) AS passed, count(*) FILTER (NOT holds) AS failed,
       count(*) FILTER (holds IS NULL) AS skipped
FROM curated_history, LATERAL (VALUES
    ('temp_range', temp_C BETWEEN -90 AND 60),
    ('humidity_range', humidity BETWEEN 0 AND 100),
    ('pressure_range', pressure BETWEEN 850 AND 1100),
    ('direction_range', winddirDegree BETWEEN 0 AND 360),
    ('rain_range', precipMM BETWEEN 0 AND 500),
    ('temp_units', abs(5 * temp_F::BIGINT - 9 * temp_C::BIGINT - 160) <= 10),
    ('wind_units', abs(1000 * windspeedKmph::BIGINT - 1609 * windspeedMiles::BIGINT) <= 2000)
) AS rules(rule_name, holds)
GROUP BY ALL
"""


def _distinct_temperatures_sql(relation: str) -> str:
    return f"""(
    SELECT areaName, localObsTimeStamp, list_sort(list_distinct(list(temp_C))) AS temps
    FROM {relation} WHERE areaName IS NOT NULL AND localObsTimeStamp IS NOT NULL GROUP BY ALL)"""


RECONCILE_RAW_CURATED = f"""
SELECT areaName, localObsTimeStamp::DATE AS obs_date,
       count(*) FILTER (kept.temps IS NULL) AS only_raw, count(*) FILTER (landed.temps IS NULL) AS only_curated,
       count(*) FILTER (landed.temps = kept.temps) AS agreeing,
       count(*) FILTER (landed.temps <> kept.temps) AS differing
FROM {_distinct_temperatures_sql(curated())} AS landed
FULL JOIN {_distinct_temperatures_sql("curated_history")} AS kept USING (areaName, localObsTimeStamp)
GROUP BY ALL
"""
