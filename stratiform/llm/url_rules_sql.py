"""DuckDB reference SQL for ``url_rules``, using brute-force matching of every rule against every URL."""

from stratiform.llm.url_rules import PAGE_RULES

URL_VERDICTS = f"""
WITH rules(verdict, domain, prefix) AS (VALUES {", ".join(map(str, PAGE_RULES))}),
located AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), winners AS (
    SELECT host, path, domain || prefix AS rule, verdict
    FROM located JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY host, path ORDER BY length(rule) DESC, length(domain) DESC) = 1
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN winners USING (host, path)
"""
