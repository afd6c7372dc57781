SELECT run_id, id, count(*) AS events, count(DISTINCT (outcome, retry_count, ts)) AS attempts,
       CASE WHEN bool_or(outcome = 'dlq') THEN 'dead'
            WHEN bool_or(outcome IN ('hit', 'miss_ok') AND retried) THEN 'recovered'
            WHEN bool_or(outcome IN ('hit', 'miss_ok')) THEN 'answered'
            WHEN bool_or(outcome = 'retry') THEN 'pending'
            ELSE 'unknown' END AS final_state,
       max(ts) FILTER (ts > 0 AND outcome IN ('hit', 'miss_ok', 'dlq')) - min(created_at) FILTER (created_at > 0)
           AS end_to_end_s
FROM metric_events
WHERE id <> ''
GROUP BY ALL
