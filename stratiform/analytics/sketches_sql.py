"""DuckDB reference query for the exact temperature percentiles."""

APPROX_TEMPERATURE_QUANTILES = """
SELECT country, month_start, len(temps) AS readings, temps[(5 * readings + 99) // 100] AS p05,
       temps[(50 * readings + 99) // 100] AS p50, temps[(95 * readings + 99) // 100] AS p95
FROM (
    SELECT country, date_trunc('month', localObsDate)::DATE AS month_start, list(temp_C ORDER BY temp_C) AS temps
    FROM curated_history WHERE country IS NOT NULL AND localObsDate IS NOT NULL AND temp_C BETWEEN -90 AND 60
    GROUP BY ALL)
"""
