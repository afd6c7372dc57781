SELECT run_id,
       count(DISTINCT [id]) FILTER (outcome = 'retry' OR (outcome IN ('hit', 'miss_ok') AND retried)) AS troubled_count,
       count(DISTINCT [id]) FILTER (outcome = 'dlq' OR (outcome IN ('hit', 'miss_ok') AND retried))
           - count(DISTINCT [id]) FILTER (outcome = 'dlq') AS recovered_count,
       coalesce(100 * recovered_count / nullif(troubled_count, 0), 0) AS recovery_rate_pct
FROM metric_events
GROUP BY run_id
