SELECT run_id, id, outcome, retry_count, ts, min(seq) AS seq
FROM metric_events
WHERE id <> ''
GROUP BY ALL
