"""DuckDB reference SQL for the crawl queries."""

from stratiform.plans.documents_sql import MERGED_PATHS, STORED_HISTORY

CRAWL_RAW_SCHEMA = f"""
SELECT path AS column_path, data_type FROM {MERGED_PATHS} WHERE data_type NOT IN ('object', 'array')
"""

CRAWL_CURATED_TABLE = f"""
SELECT areaName, localObsDate, count(*) AS row_count,
       min(localObsTimeStamp) AS first_obs, max(localObsTimeStamp) AS last_obs
FROM {STORED_HISTORY} GROUP BY ALL
"""

AREA_WEEK_LOOKUP = """
SELECT localObsDate, localObsTimeStamp, temp_C, humidity, pressure, windspeedKmph, count(*) AS copies
FROM curated_history
WHERE areaName = 'Port Ambrevale' AND localObsDate BETWEEN DATE '2024-02-23' AND DATE '2024-02-29'
GROUP BY ALL
"""
