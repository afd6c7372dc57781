SELECT run_id,
       100 * count(*) FILTER (outcome = 'retry') / count(*) AS retry_rate_pct,
       count(DISTINCT [id]) FILTER (outcome = 'dlq') AS dlq_count,
       100 * dlq_count / greatest(count(DISTINCT id) FILTER (id <> ''), 1) AS dlq_rate_pct
FROM metric_events
GROUP BY run_id
