"""DuckDB reference queries for the monitors' output after all documents have been processed."""

from stratiform.functions.parsing_sql import integer
from stratiform.plans.documents_sql import PRIMARY_TEMP, PRIMARY_TIME

STREAM_WINDOW_SUMMARY = f"""
SELECT location, window_start, window_start + INTERVAL 6 HOUR AS window_end, count(*) AS documents,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late_documents,
       min(plausible) AS min_temp, max(plausible) AS max_temp, avg(plausible) AS mean_temp
FROM (
    SELECT location, fetched_at, landed_at, {PRIMARY_TEMP} AS reading,
           CASE WHEN reading BETWEEN -90 AND 60 THEN reading END AS plausible,
           time_bucket(INTERVAL 3 HOUR, fetched_at) - to_hours(unnest([0, 3])) AS window_start
    FROM raw_documents)
GROUP BY location, window_start
"""

STREAM_PRESSURE_ALERTS = f"""
WITH hourly AS (
    SELECT location, date_trunc('hour', fetched_at) AS alert_hour, min(reading) AS pressure
    FROM (SELECT location, fetched_at, {integer("current_condition[1].pressure")} AS reading FROM raw_documents)
    WHERE reading BETWEEN 850 AND 1100 GROUP BY ALL)
SELECT later.*, earlier.pressure - later.pressure AS fall
FROM hourly AS later JOIN hourly AS earlier
  ON earlier.location = later.location AND earlier.alert_hour = later.alert_hour - INTERVAL 3 HOUR
WHERE fall >= 4
"""

STREAM_FORECAST_CHECK = f"""
WITH observations AS (
    SELECT document_id, feed_id, fetched_at, strftime({PRIMARY_TIME}, '%Y-%m-%d') AS day_text, {PRIMARY_TEMP} AS temp_C
    FROM raw_documents),
forecasts AS (
    SELECT document_id AS forecast_document_id, feed_id, d.fetched_at + INTERVAL 24 HOUR AS fetched_at,
           element.date AS day_text, {integer("element.mintempC")} AS forecast_low,
           {integer("element.maxtempC")} AS forecast_high
    FROM raw_documents AS d, unnest(weather) WITH ORDINALITY AS days(element, position)
    QUALIFY row_number() OVER (PARTITION BY document_id, day_text ORDER BY position) = 1)
SELECT document_id, forecast_document_id, temp_C, forecast_low, forecast_high,
       temp_C < forecast_low OR temp_C > forecast_high AS outside
FROM observations JOIN forecasts USING (feed_id, fetched_at, day_text)
WHERE temp_C IS NOT NULL AND forecast_low IS NOT NULL AND forecast_high IS NOT NULL
"""
