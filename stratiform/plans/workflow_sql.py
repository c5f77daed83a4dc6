"""DuckDB SQL for the results of the daily workflow runs."""

from stratiform.plans.documents_sql import (
    SUCCESSFUL_RESPONSES,
    curated,
    decode_responses_sql,
)

LANDED_RESPONSES = f"""(
SELECT * FROM {SUCCESSFUL_RESPONSES}
QUALIFY row_number() OVER (PARTITION BY feed_id, event_time ORDER BY received_at DESC, response_id DESC) = 1)"""

DAILY_WORKFLOW = (
    f"SELECT * FROM {curated(documents=decode_responses_sql(LANDED_RESPONSES))}"
)


def deduplicate_uploads_sql(sort_order: str) -> str:
    """Build a subquery that keeps the earliest (``ASC``) or latest (``DESC``) upload per bucket and path."""
    return f"""(
    SELECT response.*, bucket, raw_path || '/' || event_time || '.json' AS path
    FROM {SUCCESSFUL_RESPONSES} AS response JOIN feeds USING (feed_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY bucket, path ORDER BY received_at {sort_order}, response_id {sort_order}))"""


WORKFLOW_AFTER_OVERWRITES = f"""
WITH runs(run) AS (VALUES (1), (2), (3)),
made AS (
    SELECT 1 AS run, areaName, localObsDate, temp_C FROM {curated(documents=decode_responses_sql(deduplicate_uploads_sql("ASC")))}
    UNION ALL
    SELECT run, areaName, localObsDate, temp_C FROM {curated(documents=decode_responses_sql(deduplicate_uploads_sql("DESC")))} JOIN runs ON run > 1)
SELECT runs.run, areaName, localObsDate, count(*) FILTER (made.run = runs.run) AS row_count,
       sum(temp_C) FILTER (made.run = runs.run)::BIGINT AS temp_sum
FROM made JOIN runs ON made.run <= runs.run GROUP BY ALL
"""
