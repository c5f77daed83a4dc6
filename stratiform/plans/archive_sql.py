"""DuckDB reference SQL for the contents of the live and archive tables."""

from stratiform.plans.documents_sql import STORED_HISTORY

ARCHIVE_OLD_PARTITIONS = f"""
SELECT if(localObsDate < DATE '2024-02-20', 'archive', 'live') AS tier, areaName,
       date_trunc('month', localObsDate)::DATE AS obs_month, count(*) AS row_count,
       count(DISTINCT localObsDate) AS days, min(localObsTimeStamp) AS first_obs, max(localObsTimeStamp) AS last_obs
FROM {STORED_HISTORY} GROUP BY ALL
"""
