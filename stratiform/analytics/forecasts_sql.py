"""DuckDB reference queries for the forecast reports."""

from stratiform.functions.parsing_sql import calendar_date, integer
from stratiform.plans.documents_sql import FORECAST_SLOTS, curated

MATCHED_FORECASTS = f"""(
WITH forecasts AS (
    SELECT DISTINCT areaName, day_index, valid_at, tempC FROM {FORECAST_SLOTS}
    WHERE areaName IS NOT NULL AND valid_at IS NOT NULL AND tempC BETWEEN -90 AND 60),
readings AS (SELECT DISTINCT areaName, localObsTimeStamp, temp_C FROM {curated()} WHERE temp_C BETWEEN -90 AND 60)
SELECT forecasts.*,
       first(temp_C ORDER BY abs(epoch(localObsTimeStamp - valid_at)), localObsTimeStamp, temp_C) AS temp_C
FROM forecasts LEFT JOIN readings
  ON readings.areaName = forecasts.areaName
 AND localObsTimeStamp BETWEEN valid_at - INTERVAL 1 HOUR AND valid_at + INTERVAL 1 HOUR
GROUP BY ALL)"""

FORECAST_VERIFICATION = f"""
SELECT areaName, day_index, count(*) AS forecasts, count(temp_C) AS matched, avg(tempC - temp_C) AS bias,
       avg(abs(tempC - temp_C)) AS mae, sqrt(avg(pow(tempC - temp_C, 2))) AS rmse
FROM {MATCHED_FORECASTS} GROUP BY ALL
"""

RAIN_FORECAST_RELIABILITY = f"""
WITH forecasts AS (
    SELECT DISTINCT areaName, day_index, valid_at, chanceofrain, date_trunc('hour', valid_at) AS obs_hour
    FROM {FORECAST_SLOTS} WHERE chanceofrain BETWEEN 0 AND 100),
outcomes AS (
    SELECT areaName, date_trunc('hour', localObsTimeStamp) AS obs_hour, bool_or(precipMM > 0)::INTEGER AS wet
    FROM {curated()} WHERE precipMM BETWEEN 0 AND 500 GROUP BY ALL)
SELECT day_index, least(chanceofrain // 10, 9) * 10 AS chance_from, count(*) AS forecasts,
       avg(chanceofrain) / 100 AS mean_chance, avg(wet) AS wet_share, avg(pow(chanceofrain / 100 - wet, 2)) AS brier
FROM forecasts JOIN outcomes USING (areaName, obs_hour) GROUP BY ALL
"""

FORECAST_REVISIONS = f"""
WITH issues AS (
    SELECT location, {calendar_date("element.date")} AS forecast_date, fetched_at, {integer("element.maxtempC")} AS high
    FROM raw_documents, unnest(weather) WITH ORDINALITY AS days(element, position)
    WHERE forecast_date IS NOT NULL AND high BETWEEN -90 AND 60
    QUALIFY row_number() OVER (
        PARTITION BY location, forecast_date, fetched_at ORDER BY landed_at DESC, document_id DESC, position DESC) = 1),
steps AS (
    SELECT *, abs(high - lag(high) OVER (PARTITION BY location, forecast_date ORDER BY fetched_at)) AS step FROM issues)
SELECT location, forecast_date, count(*) AS issues, arg_min(high, fetched_at) AS first_high,
       arg_max(high, fetched_at) AS last_high, count(*) FILTER (step > 0) AS revisions,
       coalesce(max(step), 0) AS largest_step
FROM steps GROUP BY ALL
"""
