SELECT run_id, outcome, retried IS TRUE AS retried, count(*) AS events, avg(latencia_ms) AS service_avg_ms,
       avg(wait_ms) AS wait_avg_ms, quantile_cont(wait_ms, 0.5) AS wait_p50_ms,
       quantile_cont(wait_ms, 0.95) AS wait_p95_ms
FROM (SELECT *, greatest((ts - created_at) * 1000 - latencia_ms, 0) AS wait_ms FROM metric_events)
WHERE outcome IN ('hit', 'miss_ok') AND latencia_ms > 0 AND created_at > 0 AND created_at <= ts
GROUP BY 1, 2, 3
