"""DuckDB reference SQL for the ingest queries."""

from stratiform.plans.documents_sql import (
    PRIMARY_AREA_NAME,
    PRIMARY_TEMP,
    PRIMARY_TIME,
    SUCCESSFUL_RESPONSES,
    decode_responses_sql,
)

REQUEST_MANIFEST = """
SELECT *, count(*) OVER (PARTITION BY bucket, path) > 1 AS collides
FROM (
    SELECT feed_id, strftime(due_at, '%Y-%m-%dT%H:%M:%SZ') AS event_time,
           'https://weather.example/' || replace(location, ' ', '+') || '?format=j1' AS url,
           bucket, raw_path || '/' || event_time || '.json' AS path
    FROM feeds
    JOIN generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-07 23:00:00', INTERVAL 1 HOUR) AS hours(due_at)
      ON due_at >= deployed_at AND (retired_at IS NULL OR due_at < retired_at))
"""

LAND_RESPONSES = """
WITH replies AS (
    SELECT DISTINCT response_id, status, received_at, coalesce(status = 200, false) AS ok,
           CASE WHEN ok THEN feeds.bucket END AS bucket,
           CASE WHEN ok THEN raw_path || '/' || event_time || '.json' END AS path,
           CASE WHEN NOT ok THEN coalesce(content, '') END AS error
    FROM fetch_responses JOIN feeds USING (feed_id))
SELECT response_id, status AS statusCode, ok::VARCHAR AS uploaded, bucket, path, error,
       CASE WHEN ok THEN json_object('uploaded', 'true', 'bucket', bucket, 'path', path)
            ELSE json_object('uploaded', 'false', 'error', error) END::VARCHAR AS body,
       ok AND row_number() OVER (PARTITION BY bucket, path ORDER BY received_at DESC, response_id DESC) = 1
           AS is_current
FROM replies
"""

SCAN_LANDED_JSON = f"""
SELECT response_id, document_id IS NOT NULL AS readable, len(current_condition)::INTEGER AS conditions,
       len(nearest_area)::INTEGER AS areas, len(weather)::INTEGER AS forecast_days,
       {PRIMARY_AREA_NAME} AS areaName, {PRIMARY_TIME} AS localObsTimeStamp, {PRIMARY_TEMP} AS temp_C
FROM {SUCCESSFUL_RESPONSES} LEFT JOIN {decode_responses_sql(SUCCESSFUL_RESPONSES)} ON document_id = response_id
"""
