"""DuckDB reference queries for the response jobs' output after the entire fetch log has been processed."""

from stratiform.functions.parsing_sql import event_time, is_json_object
from stratiform.plans.documents_sql import JSON_VALUES

STREAM_ROUTE_RESPONSES = f"""
SELECT DISTINCT response_id,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'rejected' WHEN {is_json_object("content")} THEN 'accepted'
            ELSE 'unreadable' END AS route,
       CASE WHEN route = 'accepted' THEN raw_path || '/' || event_time || '.json' END AS path,
       coalesce(strlen(content), 0) AS content_bytes
FROM fetch_responses LEFT JOIN feeds USING (feed_id)
"""

STREAM_FEED_SESSIONS = f"""
WITH successes AS (
    SELECT DISTINCT feed_id, {event_time("event_time")} AS fetched_at
    FROM fetch_responses WHERE status = 200 AND fetched_at IS NOT NULL),
marked AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY feed_id ORDER BY fetched_at) <= INTERVAL 90 MINUTE
               AS continues
    FROM successes),
runs AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY feed_id ORDER BY fetched_at) AS run
    FROM marked)
SELECT feed_id, min(fetched_at) AS first_success, max(fetched_at) AS last_success, count(*) AS successes
FROM runs GROUP BY feed_id, run
"""

STREAM_SCHEMA_DRIFT = f"""
SELECT path AS column_path, count(DISTINCT response_id) AS documents,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM {JSON_VALUES}
WHERE kind IN ('string', 'number', 'boolean') AND path NOT IN (SELECT column_path FROM catalog_columns)
GROUP BY path
"""
