SELECT run_id,
       coalesce(quantile_cont(latencia_ms, 0.5) FILTER (outcome IN ('hit', 'miss_ok') AND latencia_ms > 0), 0) AS p50_ms,
       coalesce(quantile_cont(latencia_ms, 0.95) FILTER (outcome IN ('hit', 'miss_ok') AND latencia_ms > 0), 0) AS p95_ms
FROM metric_events
GROUP BY run_id
