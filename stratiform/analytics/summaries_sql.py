"""DuckDB reference queries for the summaries of the curated table."""

DAILY_AREA_SUMMARY = """
WITH readings AS (
    SELECT *, localObsTimeStamp::DATE AS obs_date, hour(localObsTimeStamp) AS obs_hour
    FROM curated_history WHERE areaName IS NOT NULL AND localObsTimeStamp IS NOT NULL),
coverage AS (
    SELECT areaName, obs_date, count(DISTINCT localObsTimeStamp) AS observations,
           count(DISTINCT obs_hour) AS hours_covered, max(windspeedKmph) AS max_wind
    FROM readings GROUP BY ALL),
temperatures AS (
    SELECT areaName, obs_date, min(temp_C) AS min_temp, max(temp_C) AS max_temp, avg(temp_C) AS mean_temp
    FROM (SELECT DISTINCT areaName, obs_date, localObsTimeStamp, temp_C FROM readings WHERE temp_C BETWEEN -90 AND 60)
    GROUP BY ALL),
rain AS (
    SELECT areaName, obs_date, sum(rate) AS rain_mm
    FROM (
        SELECT areaName, obs_date, obs_hour, max(precipMM)::DOUBLE AS rate
        FROM readings WHERE precipMM BETWEEN 0 AND 500 GROUP BY ALL)
    GROUP BY ALL)
SELECT areaName, obs_date, observations, hours_covered, min_temp, max_temp, mean_temp, rain_mm, max_wind
FROM coverage LEFT JOIN temperatures USING (areaName, obs_date) LEFT JOIN rain USING (areaName, obs_date)
"""

WIND_ROSE = """
SELECT areaName, sector, count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY areaName) AS share,
       avg(windspeedKmph) AS mean_speed, max(windspeedKmph) AS max_speed
FROM (
    SELECT DISTINCT areaName, localObsTimeStamp, winddirDegree, windspeedKmph,
           CASE WHEN windspeedKmph = 0 THEN 'calm'
                ELSE ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][(winddirDegree + 22) // 45 + 1] END AS sector
    FROM curated_history
    WHERE areaName IS NOT NULL AND localObsTimeStamp IS NOT NULL
      AND winddirDegree BETWEEN 0 AND 360 AND windspeedKmph >= 0)
GROUP BY areaName, sector
"""

GEOGRAPHIC_ROLLUP = """
SELECT week_start,
       CASE grouping(country, region, areaName) WHEN 0 THEN 'area' WHEN 1 THEN 'region' WHEN 3 THEN 'country'
            ELSE 'world' END AS geo_level,
       country, region, areaName, count(*) AS readings, count(DISTINCT areaName) AS areas,
       min(temp_C) AS min_temp, max(temp_C) AS max_temp, avg(temp_C) AS mean_temp
FROM (
    SELECT DISTINCT country, region, areaName, localObsTimeStamp, temp_C,
           date_trunc('week', localObsTimeStamp)::DATE AS week_start
    FROM curated_history WHERE "index" = 0 AND localObsTimeStamp IS NOT NULL AND temp_C BETWEEN -90 AND 60)
GROUP BY week_start, ROLLUP (country, region, areaName)
"""

_AREA_DAYS = """
FROM curated_history
WHERE country IS NOT NULL AND areaName IS NOT NULL AND localObsDate IS NOT NULL AND temp_C BETWEEN -90 AND 60"""

WARMEST_AREAS_PER_DAY = f"""
WITH ranked AS (
    SELECT country, localObsDate,
           (row_number() OVER (PARTITION BY country, localObsDate ORDER BY max(temp_C) DESC, areaName))::INTEGER
               AS place,
           areaName, max(temp_C) AS max_temp
    {_AREA_DAYS} GROUP BY country, localObsDate, areaName)
SELECT today.*, yesterday.place AS previous_place
FROM ranked AS today LEFT JOIN ranked AS yesterday
  ON yesterday.country = today.country AND yesterday.areaName = today.areaName
 AND yesterday.localObsDate = today.localObsDate - 1
WHERE today.place <= 3
"""

POPULATION_WEIGHTED_TEMPERATURE = f"""
SELECT country, localObsDate, count(*) AS areas, sum(people)::BIGINT AS population,
       sum(midpoint * people) / sum(people) AS weighted_temp,
       sum(greatest(18 - midpoint, 0) * people) / sum(people) AS heating_degrees,
       sum(greatest(midpoint - 18, 0) * people) / sum(people) AS cooling_degrees
FROM (
    SELECT country, localObsDate, areaName, (min(temp_C) + max(temp_C)) / 2 AS midpoint, max(population) AS people
    {_AREA_DAYS} AND population BETWEEN 1 AND 100000000 GROUP BY ALL)
GROUP BY ALL
"""
