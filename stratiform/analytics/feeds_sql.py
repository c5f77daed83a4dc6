"""DuckDB reference queries for the feed reports."""

from stratiform.functions.parsing_sql import event_time

FETCH_COMPLETENESS = f"""
WITH attempted AS (
    SELECT feed_id, {event_time("event_time")} AS due_at, bool_or(status IS NOT DISTINCT FROM 200) AS ok
    FROM fetch_responses WHERE due_at = date_trunc('hour', due_at) GROUP BY ALL),
period AS (SELECT unnest(generate_series(min(due_at), max(due_at), INTERVAL 1 HOUR)) AS due_at FROM attempted)
SELECT feed_id, count(due_at) AS due, count(*) FILTER (ok) AS succeeded, count(*) FILTER (NOT ok) AS failed,
       count(due_at) FILTER (ok IS NULL) AS missed, succeeded / nullif(due, 0) AS success_rate
FROM feeds
LEFT JOIN period ON due_at >= deployed_at AND due_at < coalesce(retired_at, 'infinity')
LEFT JOIN attempted USING (feed_id, due_at)
GROUP BY feed_id
"""

FETCH_OUTAGES = """
WITH responses AS (SELECT DISTINCT response_id, feed_id, event_time, status FROM fetch_responses),
fetches AS (
    SELECT feed_id, event_time, bool_or(status IS NOT DISTINCT FROM 200) AS ok, count(*) AS attempts,
           count(*) FILTER (ok) OVER in_order AS run, lead(event_time) OVER in_order AS next_event
    FROM responses GROUP BY feed_id, event_time WINDOW in_order AS (PARTITION BY feed_id ORDER BY event_time)),
main_statuses AS (
    SELECT feed_id, run, status AS main_status FROM fetches JOIN responses USING (feed_id, event_time)
    WHERE NOT ok AND status IS NOT NULL GROUP BY feed_id, run, status
    QUALIFY row_number() OVER (PARTITION BY feed_id, run ORDER BY count(*) DESC, status) = 1)
SELECT feed_id, min(event_time) AS first_event, max(event_time) AS last_event, count(*) AS fetches,
       sum(attempts)::BIGINT AS attempts, last(next_event ORDER BY event_time) AS recovered_event, main_status
FROM fetches LEFT JOIN main_statuses USING (feed_id, run) WHERE NOT ok GROUP BY feed_id, run, main_status
"""
