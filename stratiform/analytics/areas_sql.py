"""DuckDB reference queries for the area reports."""

from stratiform.plans.documents_sql import PRIMARY_AREA_NAME, PRIMARY_TIME

AREA_ATTRIBUTE_HISTORY = """
WITH states AS (
    SELECT areaName, localObsTimeStamp AS seen_at,
           max({'region': region, 'country': country, 'population': population}) AS state
    FROM curated_history
    WHERE "index" = 0 AND areaName IS NOT NULL AND localObsTimeStamp IS NOT NULL
      AND region IS NOT NULL AND country IS NOT NULL AND population IS NOT NULL
    GROUP BY ALL),
starts AS (
    SELECT *, row_number() OVER in_order AS position, count(*) OVER (PARTITION BY areaName) AS total FROM states
    WINDOW in_order AS (PARTITION BY areaName ORDER BY seen_at)
    QUALIFY state IS DISTINCT FROM lag(state) OVER in_order)
SELECT areaName, (row_number() OVER in_order)::INTEGER AS version, state.*, seen_at AS valid_from,
       lead(seen_at) OVER in_order AS valid_to,
       coalesce(lead(position) OVER in_order, total + 1) - position AS observations
FROM starts WINDOW in_order AS (PARTITION BY areaName ORDER BY seen_at)
"""

AREA_DIRECTORY = """
SELECT *, documents / (SELECT count(*) FROM raw_documents WHERE location = resolved.location) AS share
FROM (
    SELECT location, n.element.value AS areaName, r.element.value AS region, k.element.value AS country,
           count(DISTINCT document_id) AS documents, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
    FROM raw_documents AS d, unnest(d.nearest_area) AS a(element), unnest(a.element.areaName) AS n(element),
         unnest(a.element.region) AS r(element), unnest(a.element.country) AS k(element)
    GROUP BY ALL) AS resolved
"""

AREA_UTC_OFFSETS = f"""
WITH leads AS (
    SELECT {PRIMARY_AREA_NAME} AS areaName, epoch({PRIMARY_TIME} - fetched_at) / 60 AS lead_minutes
    FROM raw_documents WHERE areaName <> '' AND lead_minutes IS NOT NULL),
offsets AS (
    SELECT areaName, (15 * ceil(list_sort(list(lead_minutes))[(9 * count(*) + 9) // 10] / 15))::BIGINT AS offset_minutes
    FROM leads GROUP BY areaName)
SELECT areaName, count(*) AS documents, offset_minutes,
       count(*) FILTER (offset_minutes - lead_minutes > 60) AS stale_documents,
       avg(offset_minutes - lead_minutes) AS mean_age_minutes
FROM leads JOIN offsets USING (areaName) GROUP BY ALL
"""

LOCATION_ALIAS_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT location, n.element.value AS area
    FROM raw_documents AS d, unnest(d.nearest_area) AS a(element), unnest(a.element.areaName) AS n(element)
    WHERE area <> ''),
reached(origin, location) AS (
    SELECT location, location FROM raw_documents
    UNION
    SELECT origin, onward.location FROM reached JOIN links USING (location) JOIN links AS onward USING (area))
SELECT origin AS location, min(reached.location) AS group_location, count(DISTINCT reached.location) AS locations,
       count(DISTINCT area) AS areas, count(DISTINCT feed_id) AS feeds
FROM reached LEFT JOIN links USING (location)
JOIN (SELECT DISTINCT location, feed_id FROM raw_documents) USING (location)
GROUP BY origin
"""
