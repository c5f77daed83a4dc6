"""DuckDB SQL that defines the expected results of the time-series reports."""

from stratiform.plans.documents_sql import (
    PRIMARY_DESCRIPTION,
    PRIMARY_AREA_NAME,
    PRIMARY_TIME,
)

TEMPERATURE_READINGS = """(
SELECT DISTINCT areaName, localObsTimeStamp, temp_C FROM curated_history
WHERE areaName IS NOT NULL AND localObsTimeStamp IS NOT NULL AND temp_C BETWEEN -90 AND 60)"""

HOURLY_TEMPERATURES = f"""(
SELECT areaName, date_trunc('hour', localObsTimeStamp) AS obs_hour,
       last(temp_C ORDER BY localObsTimeStamp, temp_C) AS temp_C
FROM {TEMPERATURE_READINGS} GROUP BY ALL)"""

WET_HOURS = """(
SELECT areaName, date_trunc('hour', localObsTimeStamp) AS obs_hour, max(precipMM)::DOUBLE AS rain_mm
FROM curated_history
WHERE areaName IS NOT NULL AND localObsTimeStamp IS NOT NULL AND precipMM > 0 AND precipMM <= 500 GROUP BY ALL)"""

HOURLY_TEMPERATURE_SERIES = f"""
WITH steps AS (
    SELECT *, date_diff('hour', obs_hour, lead(obs_hour) OVER in_order) AS span,
           lead(temp_C) OVER in_order - temp_C AS rise
    FROM {HOURLY_TEMPERATURES} WINDOW in_order AS (PARTITION BY areaName ORDER BY obs_hour))
SELECT areaName, obs_hour, temp_C::DOUBLE AS temperature, false AS interpolated FROM steps
UNION ALL
SELECT areaName, obs_hour + to_hours(ahead), temp_C + rise * ahead / span, true
FROM steps JOIN range(1, 7) AS gap(ahead) ON ahead < span AND span <= 7
"""

ROLLING_DAY_TEMPERATURE = f"""
SELECT DISTINCT areaName, localObsTimeStamp, count(*) OVER past_day AS readings, min(temp_C) OVER past_day AS min_temp,
       max(temp_C) OVER past_day AS max_temp, avg(temp_C) OVER past_day AS mean_temp
FROM {TEMPERATURE_READINGS}
WINDOW past_day AS (PARTITION BY areaName ORDER BY epoch_us(localObsTimeStamp) RANGE 86399999999 PRECEDING)
"""

STUCK_SENSOR_RUNS = """
WITH states AS (
    SELECT areaName, localObsTimeStamp AS seen_at, min([temp_C, humidity, pressure, windspeedKmph]) AS state
    FROM curated_history
    WHERE areaName IS NOT NULL AND localObsTimeStamp IS NOT NULL
      AND list_count([temp_C, humidity, pressure, windspeedKmph]) = 4
    GROUP BY ALL),
marked AS (
    SELECT *, state = lag(state) OVER in_order AND seen_at <= lag(seen_at) OVER in_order + INTERVAL 3 HOUR AS continues
    FROM states WINDOW in_order AS (PARTITION BY areaName ORDER BY seen_at)),
runs AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY areaName ORDER BY seen_at) AS run FROM marked)
SELECT areaName, min(seen_at) AS first_obs, max(seen_at) AS last_obs, count(*) AS observations,
       state[1] AS temp_C, state[2] AS humidity, state[3] AS pressure, state[4] AS windspeedKmph
FROM runs GROUP BY areaName, run, state HAVING observations >= 4 AND last_obs >= first_obs + INTERVAL 5 HOUR
"""

TEMPERATURE_ANOMALIES = f"""
SELECT *, median(abs(temp_C - usual_temp)) OVER same_hour AS spread, temp_C - usual_temp AS deviation
FROM (
    SELECT *, median(temp_C::DOUBLE) OVER (PARTITION BY areaName, hour(localObsTimeStamp)) AS usual_temp
    FROM {TEMPERATURE_READINGS})
WINDOW same_hour AS (PARTITION BY areaName, hour(localObsTimeStamp))
QUALIFY count(*) OVER same_hour >= 7 AND abs(deviation) >= 5 AND abs(deviation) > 4 * spread
"""

HEAT_SPELLS = """
SELECT areaName, min(localObsDate) AS first_day, max(localObsDate) AS last_day, count(*)::INTEGER AS days,
       max(high) AS peak_temp, first(localObsDate ORDER BY high DESC, localObsDate) AS peak_day,
       sum(high - 30)::BIGINT AS excess
FROM (
    SELECT areaName, localObsDate, max(temp_C) AS high,
           localObsDate - (row_number() OVER (PARTITION BY areaName ORDER BY localObsDate))::INTEGER AS run
    FROM curated_history WHERE areaName IS NOT NULL AND localObsDate IS NOT NULL AND temp_C BETWEEN -90 AND 60
    GROUP BY areaName, localObsDate HAVING high >= 30)
GROUP BY areaName, run HAVING count(*) >= 3
"""

RAIN_EPISODES = f"""
WITH marked AS (
    SELECT *, obs_hour <= lag(obs_hour) OVER (PARTITION BY areaName ORDER BY obs_hour) + INTERVAL 3 HOUR AS continues
    FROM {WET_HOURS}),
runs AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY areaName ORDER BY obs_hour) AS run FROM marked)
SELECT areaName, min(obs_hour) AS first_hour, max(obs_hour) AS last_hour, count(*) AS wet_hours,
       sum(rain_mm) AS total_mm, max(rain_mm) AS peak_mm
FROM runs GROUP BY areaName, run
"""

CONDITION_TRANSITIONS = f"""
WITH latest AS (
    SELECT {PRIMARY_AREA_NAME} AS areaName, {PRIMARY_TIME} AS seen_at, lower(trim({PRIMARY_DESCRIPTION}, ' ')) AS label
    FROM raw_documents WHERE areaName <> '' AND seen_at IS NOT NULL AND label <> ''
    QUALIFY row_number() OVER (PARTITION BY areaName, seen_at ORDER BY landed_at DESC, document_id DESC) = 1),
steps AS (
    SELECT label AS from_condition, lead(label) OVER in_order AS to_condition FROM latest
    WINDOW in_order AS (PARTITION BY areaName ORDER BY seen_at)
    QUALIFY lead(seen_at) OVER in_order <= seen_at + INTERVAL 90 MINUTE)
SELECT from_condition, to_condition, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_condition) AS probability
FROM steps GROUP BY from_condition, to_condition
"""
