"""DuckDB reference SQL for the full-refresh curation jobs."""

from stratiform.plans.documents_sql import FORECAST_SLOTS, curated
from stratiform.schemas import AREA_NUMERIC_FIELDS, MEASURES

CURATE_OBSERVATIONS = f"SELECT * FROM {curated()}"

CURATE_FORECASTS = f"SELECT * FROM {FORECAST_SLOTS}"

CURATE_FULL_RERUN = f"""
SELECT areaName, localObsDate, count(*) FILTER (landed_at < TIMESTAMP '2024-03-04 03:00:00') AS rows_run1,
       count(*) AS rows_run2, count(*) AS rows_run3
FROM {curated("landed_at")} GROUP BY ALL
"""

_HAS_UNPARSEABLE_NUMBER = " OR ".join(
    [f"(raw_condition.{name} IS NOT NULL AND {name} IS NULL)" for name in MEASURES]
    + [
        f"(raw_area.{name} IS NOT NULL AND {name} IS NULL)"
        for name in AREA_NUMERIC_FIELDS
    ]
)

CURATE_WITH_QUARANTINE = f"""
WITH described AS (
    SELECT document_id FROM raw_documents, unnest(current_condition) AS c(element) WHERE len(element.weatherDesc) > 0),
judged AS (
    SELECT document_id, count(*) AS row_count,
           CASE WHEN bool_or(areaName IS NULL) THEN 'no_name'
                WHEN bool_or(localObsTimeStamp IS NULL) THEN 'bad_time'
                WHEN bool_or({_HAS_UNPARSEABLE_NUMBER}) THEN 'bad_number' ELSE 'ok' END AS finding
    FROM {curated("document_id", "c.element AS raw_condition", "a.element AS raw_area")} GROUP BY document_id)
SELECT document_id,
       CASE WHEN document_id IN (FROM described) THEN coalesce(finding, 'no_area') ELSE 'no_condition' END AS verdict,
       CASE WHEN finding = 'ok' THEN row_count ELSE 0 END AS rows_written
FROM raw_documents LEFT JOIN judged USING (document_id)
"""
