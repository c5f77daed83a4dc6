"""DuckDB reference SQL for the forecast bias corrections."""

from stratiform.analytics.forecasts_sql import MATCHED_FORECASTS

FORECAST_BIAS_MODEL = f"""
WITH points AS (SELECT areaName, tempC AS x, temp_C AS y FROM {MATCHED_FORECASTS} WHERE y IS NOT NULL),
lines AS (
    SELECT areaName, count(*) AS pairs, CASE WHEN min(x) = max(x) THEN 1 ELSE regr_slope(y, x) END AS slope,
           avg(y) - slope * avg(x) AS intercept
    FROM points GROUP BY areaName HAVING pairs >= 10)
SELECT lines.*, avg(pow(y - x, 2)) AS mse_before, avg(pow(y - intercept - slope * x, 2)) AS mse_after
FROM lines JOIN points USING (areaName) GROUP BY ALL
"""
