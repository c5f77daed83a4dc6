"""DuckDB reference queries for the landing bucket reports."""

_VERSIONS = """(
SELECT *, row_number() OVER (PARTITION BY bucket, object_key ORDER BY modified_at DESC, version_id DESC) = 1 AS latest
FROM landing_objects)"""

LANDING_STORAGE_REPORT = f"""
SELECT bucket, count(*) FILTER (latest AND NOT is_delete_marker) AS live_objects,
       count(*) FILTER (latest AND is_delete_marker) AS deleted_objects, count(*) AS versions,
       coalesce(sum(size_bytes) FILTER (latest AND NOT is_delete_marker), 0)::BIGINT AS live_bytes,
       coalesce(sum(size_bytes) FILTER (NOT latest OR is_delete_marker), 0)::BIGINT AS reclaimable_bytes
FROM {_VERSIONS} GROUP BY bucket
"""

MISSING_LANDED_OBJECTS = f"""
WITH times AS (
    SELECT try_strptime(split_part(object_key, '/', -1), '%Y-%m-%dT%H:%M:%SZ.json') AS seen
    FROM landing_objects),
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(seen) + INTERVAL 3599 SECOND), max(seen), INTERVAL 1 HOUR))
           AS due_at
    FROM times),
due AS (
    SELECT feed_id, strftime(due_at, '%Y-%m-%dT%H:%M:%SZ') AS event_time, bucket,
           raw_path || '/' || event_time || '.json' AS path
    FROM feeds JOIN hours ON due_at >= deployed_at AND (retired_at IS NULL OR due_at < retired_at))
SELECT feed_id, event_time, due.bucket, path,
       CASE WHEN count(version_id) = 0 THEN 'absent' WHEN bool_or(latest AND is_delete_marker) THEN 'deleted'
            WHEN bool_or(latest AND size_bytes = 0) THEN 'empty' END AS state,
       count(*) FILTER (size_bytes > 0) > 0 AS restorable
FROM due LEFT JOIN {_VERSIONS} AS listed ON listed.bucket = due.bucket AND object_key = path
GROUP BY feed_id, event_time, due.bucket, path HAVING state IS NOT NULL
"""
