"""DuckDB reference queries for the spatial reports, using brute-force pairwise comparison of areas."""

from stratiform.analytics.timelines_sql import TEMPERATURE_READINGS, WET_HOURS

# All pairs of areas within 50 km of each other, including self-pairs.
AREAS_WITHIN_RADIUS = """(
WITH sites AS (
    SELECT areaName, latitude::DOUBLE AS north, longitude::DOUBLE AS east FROM curated_history
    WHERE areaName IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND NOT (latitude = 0 AND longitude = 0)
    GROUP BY areaName, latitude, longitude
    QUALIFY row_number() OVER (PARTITION BY areaName ORDER BY count(*) DESC, latitude, longitude) = 1)
SELECT here.areaName, there.areaName AS neighbour,
       2 * 6371 * asin(sqrt(least(1, pow(sin(radians(there.north - here.north) / 2), 2)
           + cos(radians(here.north)) * cos(radians(there.north)) * pow(sin(radians(there.east - here.east) / 2), 2))))
           AS distance_km
FROM sites AS here JOIN sites AS there ON there.north BETWEEN here.north - 1 AND here.north + 1
WHERE distance_km <= 50)"""

NEAREST_AREAS = f"""
SELECT areaName, (row_number() OVER (PARTITION BY areaName ORDER BY distance_km, neighbour))::INTEGER AS place,
       neighbour, distance_km
FROM {AREAS_WITHIN_RADIUS} WHERE neighbour <> areaName QUALIFY place <= 3
"""

STAND_IN_TEMPERATURES = f"""
WITH hourly AS (
    SELECT areaName, date_trunc('hour', localObsTimeStamp) AS obs_hour,
           last(temp_C ORDER BY localObsTimeStamp, temp_C) AS temp_C
    FROM {TEMPERATURE_READINGS} GROUP BY ALL),
gaps AS (
    SELECT areaName, unnest(generate_series(min(obs_hour), max(obs_hour), INTERVAL 1 HOUR)) AS obs_hour
    FROM hourly GROUP BY areaName
    EXCEPT SELECT areaName, obs_hour FROM hourly)
SELECT gaps.areaName, gaps.obs_hour, temp_C, neighbour, distance_km
FROM gaps JOIN ({NEAREST_AREAS}) USING (areaName)
JOIN hourly ON hourly.areaName = neighbour AND hourly.obs_hour = gaps.obs_hour
QUALIFY place = min(place) OVER (PARTITION BY gaps.areaName, gaps.obs_hour)
"""

NEIGHBOUR_TEMPERATURE_CHECK = f"""
WITH highs AS (
    SELECT areaName, date_trunc('hour', localObsTimeStamp) AS obs_hour, max(temp_C) AS temp_C
    FROM {TEMPERATURE_READINGS} GROUP BY ALL)
SELECT own.areaName, own.obs_hour, own.temp_C, count(*) AS neighbours, median(other.temp_C::DOUBLE) AS neighbour_median
FROM highs AS own
JOIN {AREAS_WITHIN_RADIUS} AS reach ON reach.areaName = own.areaName AND neighbour <> own.areaName
JOIN highs AS other ON other.areaName = neighbour AND other.obs_hour = own.obs_hour
GROUP BY ALL HAVING neighbours >= 3 AND abs(own.temp_C - neighbour_median) >= 8
"""

RAIN_SYSTEMS = f"""
WITH RECURSIVE reach AS MATERIALIZED {AREAS_WITHIN_RADIUS},
wet AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY obs_hour, areaName) AS cell
    FROM {WET_HOURS} SEMI JOIN reach USING (areaName)),
touches AS MATERIALIZED (
    SELECT own.cell, other.cell AS other_cell
    FROM wet AS own JOIN reach USING (areaName) JOIN wet AS other ON other.areaName = neighbour
    WHERE abs(date_diff('hour', own.obs_hour, other.obs_hour)) <= 1),
reached(origin, cell) AS (
    SELECT cell, cell FROM touches GROUP BY cell HAVING min(other_cell) = cell
    UNION
    SELECT origin, other_cell FROM reached JOIN touches USING (cell) WHERE other_cell > origin)
SELECT min(obs_hour) AS first_hour, arg_min(areaName, cell) AS first_area, max(obs_hour) AS last_hour,
       count(*) AS cells, count(DISTINCT areaName) AS areas, sum(rain_mm) AS total_mm
FROM wet JOIN (SELECT cell, min(origin) AS first_cell FROM reached GROUP BY cell) USING (cell) GROUP BY first_cell
"""
