"""DuckDB reference SQL for the recrawl queries."""

from stratiform.plans.crawl_sql import CRAWL_CURATED_TABLE, CRAWL_RAW_SCHEMA

RECRAWL_SCHEMA_CHANGES = f"""
SELECT column_path, known.data_type AS old_type, found.data_type AS found_type,
       CASE WHEN old_type IS NULL THEN 'added' WHEN found_type IS NULL THEN 'vanished'
            WHEN old_type <> found_type THEN 'retyped' ELSE 'unchanged' END AS change,
       coalesce(found_type, old_type) AS new_type
FROM catalog_columns AS known FULL JOIN ({CRAWL_RAW_SCHEMA}) AS found USING (column_path)
"""

RECRAWL_PARTITION_CHANGES = f"""
WITH known AS (
    SELECT nullif(areaName, '') AS areaName, localObsDate, min(registered_at) AS registered_at
    FROM catalog_partitions GROUP BY ALL)
SELECT coalesce(known.areaName, found.areaName) AS areaName,
       coalesce(known.localObsDate, found.localObsDate) AS localObsDate,
       CASE WHEN registered_at IS NULL THEN 'added' WHEN found.row_count IS NULL THEN 'vanished'
            ELSE 'unchanged' END AS change,
       coalesce(found.row_count, 0) AS row_count, registered_at
FROM known FULL JOIN ({CRAWL_CURATED_TABLE}) AS found
  ON known.areaName IS NOT DISTINCT FROM found.areaName AND known.localObsDate IS NOT DISTINCT FROM found.localObsDate
"""


def _objects_as_of_sql(crawled_at: str) -> str:
    return f"""(
    SELECT * FROM landing_objects WHERE modified_at <= TIMESTAMP '{crawled_at}'
    QUALIFY row_number() OVER (PARTITION BY bucket, object_key ORDER BY modified_at DESC, version_id DESC) = 1
        AND NOT is_delete_marker)"""


RECRAWL_OBJECT_CHANGES = f"""
SELECT bucket, object_key, earlier.version_id AS old_version, later.version_id AS new_version,
       CASE WHEN old_version IS NULL THEN 'added' WHEN new_version IS NULL THEN 'vanished'
            WHEN old_version <> new_version THEN 'replaced' ELSE 'unchanged' END AS change,
       later.size_bytes
FROM {_objects_as_of_sql("2024-03-04 03:00:00")} AS earlier
FULL JOIN {_objects_as_of_sql("2024-03-05 03:00:00")} AS later USING (bucket, object_key)
"""
