"""DuckDB reference SQL for the table maintenance jobs."""

from stratiform.plans.documents_sql import STORED_HISTORY, curated

UPSERT_OBSERVATIONS = f"""
WITH winners AS (
    SELECT * EXCLUDE (document_id, landed_at) FROM {curated("document_id", "landed_at")}
    WHERE areaName IS NOT NULL AND localObsTimeStamp IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY areaName, localObsTimeStamp ORDER BY landed_at DESC, document_id DESC) = 1)
SELECT *, 'kept' AS action FROM {STORED_HISTORY} ANTI JOIN winners USING (areaName, localObsTimeStamp)
UNION ALL SELECT *, 'replaced' FROM winners SEMI JOIN curated_history USING (areaName, localObsTimeStamp)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN curated_history USING (areaName, localObsTimeStamp)
"""

BACKFILL_LATE_PARTITIONS = f"""
SELECT areaName, localObsDate, count(*) FILTER (NOT late) AS rows_before, count(*) AS rows_after,
       count(DISTINCT document_id) FILTER (late) AS late_documents, bool_or(late) AS rebuilt
FROM {curated("document_id", "landed_at > fetched_at + INTERVAL 1 HOUR AS late")} GROUP BY ALL
"""

COMPACT_CURATED_TABLE = f"""
SELECT min(id) AS id, * EXCLUDE (id), count(*) AS copies FROM {STORED_HISTORY} GROUP BY ALL
"""

EVOLVE_CURATED_SCHEMA = f"""
SELECT areaName, weatherDesc, count(*) AS row_count,
       min(localObsTimeStamp) AS first_obs, max(localObsTimeStamp) AS last_obs
FROM (FROM {STORED_HISTORY} UNION ALL BY NAME FROM {curated("w.element.value AS weatherDesc")}) GROUP BY ALL
"""
