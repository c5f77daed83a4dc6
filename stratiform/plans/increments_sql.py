"""DuckDB reference SQL for the rows added by the incremental runs."""

from stratiform.plans.documents_sql import curated

CURATE_DAILY_INCREMENTS = f"""
SELECT *, (sum(rows_added) OVER (PARTITION BY areaName, localObsDate ORDER BY run_date))::BIGINT AS rows_total
FROM (
    SELECT landed_at::DATE + (hour(landed_at) >= 3)::INTEGER AS run_date, areaName, localObsDate,
           count(DISTINCT document_id) AS documents, count(*) AS rows_added
    FROM {curated("document_id", "landed_at")} GROUP BY ALL)
"""
