"""DuckDB reference SQL for the reconciliation ledger."""

from stratiform.functions.parsing_sql import is_json_object
from stratiform.plans.documents_sql import curated, decode_responses_sql
from stratiform.plans.workflow_sql import LANDED_RESPONSES

INGEST_RUN_LEDGER = f"""
WITH made AS (
    SELECT document_id AS response_id, count(*) AS row_count
    FROM {curated("document_id", documents=decode_responses_sql(LANDED_RESPONSES))} GROUP BY ALL),
classed AS (
    SELECT location, row_count,
           CASE WHEN status IS DISTINCT FROM 200 THEN 'rejected'
                WHEN response_id NOT IN (SELECT response_id FROM {LANDED_RESPONSES}) THEN 'overwritten'
                WHEN NOT {is_json_object("content")} THEN 'unreadable'
                WHEN row_count IS NULL THEN 'rowless' ELSE 'curated' END AS outcome
    FROM (SELECT DISTINCT * FROM fetch_responses) LEFT JOIN made USING (response_id))
SELECT location, count(*) AS responses,
       count(*) FILTER (outcome = 'rejected') AS rejected, count(*) FILTER (outcome = 'overwritten') AS overwritten,
       count(*) FILTER (outcome = 'unreadable') AS unreadable, count(*) FILTER (outcome = 'rowless') AS rowless,
       count(*) FILTER (outcome = 'curated') AS curated, coalesce(sum(row_count), 0)::BIGINT AS curated_rows
FROM classed GROUP BY location
"""
